"""Segmentation lattices of words over an existing subword vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillwise.llm.batches import (
    lengths_to_offsets,
    strings_from_offsets,
    iter_chunks,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)

END = 0

_SWEEP_BYTES = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 subword pieces and their natural log weights. A leading space marks a word start.

    Piece 0 is the empty end-of-text token. Every single byte is a piece (byte fallback), so any
    word can be segmented.
    """

    pieces: list[bytes]
    log_weights: np.ndarray

    @classmethod
    def of(cls, log_weights: dict[bytes, float]) -> "Vocabulary":
        """Build a normalized vocabulary. The end token and missing bytes get the minimum weight."""
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        piece_weights = (
            dict.fromkeys(required_pieces, min(log_weights.values(), default=0.0))
            | log_weights
        )
        weights = np.array(list(piece_weights.values()), np.float64)
        return cls(list(piece_weights), weights - np.logaddexp.reduce(weights))

    @classmethod
    def from_sentencepiece(
        cls, model_file: str, scores_are_ranks: bool = False
    ) -> "Vocabulary":
        """Load a SentencePiece vocabulary, skipping special tokens and pieces that span words.

        Unigram model scores are log probabilities. BPE model scores only rank the pieces; set
        ``scores_are_ranks`` to convert them to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
            is_special = (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
            if not is_special and b" " not in piece[1:]:
                scores[piece] = model.get_score(piece_id)
        if scores_are_ranks:
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls.of(scores)


class PieceTrie:
    """A byte trie that finds all piece occurrences, vectorized over start positions."""

    def __init__(self, pieces: list[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))
        self._adjoin = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self._adjoin[pair] = True

    def must_start(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced piece starts: bytes that follow the previous byte in no piece."""
        return np.append(True, ~self._adjoin[data[:-1], data[1:]])[: len(data)]

    def occurrences(self, data: np.ndarray, before: int) -> np.ndarray:
        """Return start, stop and piece id (three rows) for matches starting below offset ``before``."""
        starts = np.arange(min(before, len(data)))
        matches = [np.zeros((3, 0), np.int64)]
        nodes = np.zeros_like(starts)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces > END)
            matches.append(
                np.stack([starts[matched], starts[matched] + length, pieces[matched]])
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < len(data)))
            starts, nodes = starts[active], nodes[active]
        return np.concatenate(matches, axis=1)


class Lattice:
    """Lattices for a batch of words, with a state per byte boundary and an arc per piece match.

    Every path passes through any boundary that no piece can cross, so the lattice splits there into
    independent *sections*. A multi-megabyte word, such as encoded data or a script without spaces,
    is therefore processed like many short words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        data, offsets = get_bytes_and_offsets(pc.binary_replace_slice(words, 0, 0, " "))
        is_section_start = trie.must_start(data)
        is_section_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_section_start)
        self._sections = pa.record_batch(
            {
                "spelling": strings_from_offsets(data, starts),
                "word": offsets_to_segment_ids(np.searchsorted(starts, offsets)),
            }
        )
        self._n_words = len(words)
        self._trie = trie
        self._log_weights = log_weights

    def log_marginals(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        marginals = np.zeros(self._n_words)
        for word_ids, sections in self._in_turn():
            np.add.at(marginals, word_ids, sections.log_marginals())
        return marginals

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        expected = np.zeros(len(self._log_weights))
        for word_ids, sections in self._in_turn():
            expected += sections.expected_counts(word_counts[word_ids])
        return expected

    def _in_turn(self) -> Iterator[tuple[np.ndarray, "_Sections"]]:
        for chunk in iter_chunks([self._sections], "spelling", _SWEEP_BYTES):
            sections = _Sections(chunk["spelling"], self._trie, self._log_weights)
            yield chunk["word"].to_numpy(), sections


class _Arcs(NamedTuple):
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    section: np.ndarray

    def backwards(self) -> "_Arcs":
        return self._replace(source=self.target, target=self.source)


class _Sections:
    """Vectorized forward-backward algorithm over a batch of lattice sections.

    A run of one repeated character has no split points and many arcs per byte. To bound memory,
    each pass proceeds block by block, caching only the arcs that start in the current byte block.
    """

    def __init__(
        self, section_texts: pa.Array, trie: PieceTrie, log_weights: np.ndarray
    ):
        self._data, self._bounds = get_bytes_and_offsets(section_texts)
        self._first = self._bounds[:-1] + np.arange(len(section_texts))
        self._last = self._bounds[1:] + np.arange(len(section_texts))
        self._stretches = range(0, len(self._data), 2 * _SWEEP_BYTES)
        self._trie, self._log_weights = trie, log_weights
        self._held: dict[int, _Arcs] = {}

    def log_marginals(self) -> np.ndarray:
        return self._forward()[self._last]

    def expected_counts(self, section_counts: np.ndarray) -> np.ndarray:
        forward = self._forward()
        backward = self._starting_at(self._last)
        expected = np.zeros(len(self._log_weights))
        for arcs in map(self._arcs, reversed(self._stretches)):
            self._sweep(backward, arcs.backwards(), self._last)
            arc_log_probs = (
                forward[arcs.source]
                + self._log_weights[arcs.piece]
                + backward[arcs.target]
            )
            arc_counts = (
                np.exp(arc_log_probs - forward[self._last][arcs.section])
                * section_counts[arcs.section]
            )
            expected += np.bincount(arcs.piece, arc_counts, len(expected))
        return expected

    def _forward(self) -> np.ndarray:
        forward = self._starting_at(self._first)
        for arcs in map(self._arcs, self._stretches):
            self._sweep(forward, arcs, self._first)
        return forward

    def _starting_at(self, start_states: np.ndarray) -> np.ndarray:
        total = np.full(len(self._data) + len(start_states), -np.inf)
        total[start_states] = 0.0
        return total

    def _arcs(self, offset: int) -> _Arcs:
        if offset not in self._held:
            suffix = self._data[offset:]
            starts, stops, pieces = self._trie.occurrences(
                suffix, before=self._stretches.step
            )
            section_ids = (
                np.searchsorted(self._bounds, starts + offset, side="right") - 1
            )
            shift = offset + section_ids
            self._held = {
                offset: _Arcs(starts + shift, stops + shift, pieces, section_ids)
            }
        return self._held[offset]

    def _sweep(self, total: np.ndarray, arcs: _Arcs, start_states: np.ndarray) -> None:
        """Accumulate in ``total`` the log weight of all paths from a start state to each state.

        Arcs whose sources are the same distance from their start states have distinct targets, so
        they are applied in one vectorized step.
        """
        distance = np.abs(arcs.source - start_states[arcs.section])
        distance -= distance.min()
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        source = arcs.source[order]
        target = arcs.target[order]
        weight = self._log_weights[arcs.piece[order]]
        for start, stop in pairwise(lengths_to_offsets(np.bincount(distance)).tolist()):
            next_states = target[start:stop]
            total[next_states] = np.logaddexp(
                total[next_states], total[source[start:stop]] + weight[start:stop]
            )
