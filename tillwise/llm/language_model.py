"""Training and inference for a language classifier over mean-pooled hashed subword embeddings."""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import (
    ALPHABETIC,
    strings_from_offsets,
    iter_passages,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    segment_sums,
    split_words,
)

_SUBWORD_BYTES = (2, 3, 4)
_MAX_WORD_BYTES = 48
_WORDS_PER_LOOKUP = 2**11
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 2 ** np.arange(7)
_BATCH_SIZE = 32
_CALIBRATION_STRIDE = 8
_CALIBRATION_EXCERPTS = 4000


@dataclass
class LanguageModel:
    """A calibrated linear softmax classifier over averaged subword embeddings.

    The last row of ``embeddings`` and ``seen`` is padding. A text's logits are scaled by
    ``sharpness * words ** length_gain``, since an average over more words is more reliable.
    ``min_familiarity`` is the minimum subword coverage (the fraction ``seen`` in training) for a
    text to be considered one of the ``languages``.
    """

    languages: list[str]
    embeddings: np.ndarray
    seen: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_gain: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language probabilities and subword coverage."""
        sums = np.zeros((len(texts), self.embeddings.shape[1] + 2))
        word_counts = np.zeros(len(texts), np.int64)
        for rows, passage in iter_passages(texts):
            words, offsets = _tokenize(passage)
            sums[rows] += self.add_up(words, offsets)
            word_counts[rows] += np.diff(offsets)
        mean_embeddings, coverage = _average_embeddings(sums)
        return self.probabilities(mean_embeddings, word_counts), coverage

    def add_up(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return one row per text: summed embeddings, seen subword count and total subword count.

        Each distinct word is looked up only once.
        """
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        word_sums = np.zeros(
            (len(unique_words), self.embeddings.shape[1] + 2), np.float32
        )
        for start in range(0, len(unique_words), _WORDS_PER_LOOKUP):
            batch_slice = slice(start, start + _WORDS_PER_LOOKUP)
            subwords, word_offsets = self.subwords(unique_words[batch_slice])
            vectors = sum(
                self.embeddings.take(bucket_ids, axis=0) for bucket_ids in subwords
            )
            counts = np.stack([self.seen[subwords], subwords >= 0], axis=-1).sum(0)
            word_sums[batch_slice, :-2] = segment_sums(vectors, word_offsets)
            word_sums[batch_slice, -2:] = segment_sums(counts, word_offsets)
        return segment_sums(word_sums.take(encoded.indices.to_numpy(), axis=0), offsets)

    def probabilities(
        self, mean_embeddings: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        length_scale = np.clip(word_counts, 1, _EXCERPT_WORDS[-1]) ** self.length_gain
        return _softmax(
            mean_embeddings @ self.output * (self.sharpness * length_scale)[:, None]
        )

    def subwords(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash the byte n-grams of each space-padded word to buckets, using -1 past the word's end."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(b"", words, b"", b" ")
        )
        remaining_bytes = offsets[offsets_to_segment_ids(offsets) + 1] - np.arange(
            len(data)
        )
        padded = np.pad(data, (0, max(_SUBWORD_BYTES)))
        packed = np.zeros(len(data), np.uint32)
        buckets = []
        for length in range(1, max(_SUBWORD_BYTES) + 1):
            packed = packed << 8 | padded[length - 1 : length - 1 + len(data)]
            if length in _SUBWORD_BYTES:
                hashed = (packed * _HASH_MULTIPLIER).astype(np.int64) * (
                    len(self.seen) - 1
                ) >> 32
                buckets.append(np.where(remaining_bytes >= length, hashed, -1))
        return np.stack(buckets), offsets


def fit(
    texts: pa.Array,
    labels: list[str],
    buckets: int = 2**18,
    dimensions: int = 16,
    steps_per_language: int = 200,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train with stochastic gradient descent, then calibrate on a holdout set.

    Each step uses excerpts of 1 to 64 words sampled from anywhere in the texts. Trained on whole
    documents, the model would rely on a few frequent words and perform poorly on short texts.
    """
    rng = np.random.default_rng(seed)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    model = LanguageModel(
        list(languages),
        np.zeros((buckets + 1, dimensions), np.float32),
        np.zeros(buckets + 1, bool),
        rng.normal(size=(dimensions, len(languages))).astype(np.float32),
    )
    if not labels:
        return model
    is_holdout = np.zeros(len(labels), bool)
    for class_id in range(len(languages)):
        class_indices = np.flatnonzero(targets == class_id)
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    train_set = _LabelledExamples(texts.filter(~is_holdout), targets[~is_holdout])
    model.seen[model.subwords(train_set.words.unique())[0]] = True
    model.seen[-1] = False
    for step_size in np.linspace(
        learning_rate, 0, steps_per_language * len(languages), endpoint=False
    ):
        _gradient_step(model, *train_set.excerpts(_BATCH_SIZE, rng), float(step_size))
    if is_holdout.any():
        _calibrate(
            model, _LabelledExamples(texts.filter(is_holdout), targets[is_holdout]), rng
        )
    return model


class _LabelledExamples:
    """Tokenized texts and their labels. Each text must contain at least one word."""

    def __init__(self, texts: pa.Array, targets: np.ndarray):
        self.words, self.bounds = _tokenize(texts)
        self._targets = targets

    def excerpts(
        self, count: int, rng: np.random.Generator
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Sample random excerpts and return their words, offsets and target languages."""
        text_indices = rng.integers(len(self._targets), size=count)
        offsets = np.append(0, np.cumsum(rng.choice(_EXCERPT_WORDS, count)))
        source_indices = text_indices[offsets_to_segment_ids(offsets)]
        word_indices = rng.integers(
            self.bounds[source_indices], self.bounds[source_indices + 1]
        )
        return self.words.take(word_indices), offsets, self._targets[text_indices]


def _gradient_step(
    model: LanguageModel,
    words: pa.Array,
    offsets: np.ndarray,
    targets: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one gradient descent update for the cross-entropy loss."""
    subwords, word_offsets = model.subwords(words)
    positions, length_indices = np.nonzero(subwords.T >= 0)
    bucket_ids, inverse_indices = np.unique(
        subwords[length_indices, positions], return_inverse=True
    )
    excerpt_ids = offsets_to_segment_ids(word_offsets[offsets])[positions]
    frequencies = np.zeros((len(targets), len(bucket_ids)), np.float32)
    np.add.at(frequencies, (excerpt_ids, inverse_indices), 1)
    frequencies /= frequencies.sum(axis=1, keepdims=True)

    mean_embeddings = frequencies @ model.embeddings[bucket_ids]
    errors = _softmax(mean_embeddings @ model.output)
    errors[np.arange(len(targets)), targets] -= 1
    model.embeddings[bucket_ids] -= (
        learning_rate * frequencies.T @ (errors @ model.output.T)
    )
    model.output -= learning_rate / len(targets) * mean_embeddings.T @ errors


def _calibrate(
    model: LanguageModel, holdout_set: _LabelledExamples, rng: np.random.Generator
) -> None:
    """Grid-search the logit scaling that minimizes holdout loss, and set the coverage threshold."""
    words, offsets, targets = holdout_set.excerpts(_CALIBRATION_EXCERPTS, rng)
    mean_embeddings, coverage = _average_embeddings(model.add_up(words, offsets))
    # Label smoothing keeps the scaling finite even if no excerpt is misclassified.
    smoothed_targets = np.eye(len(model.languages))[targets] + 1 / len(targets)

    def loss(params: tuple[float, float]) -> float:
        model.sharpness, model.length_gain = params
        return -(
            smoothed_targets
            * np.log(model.probabilities(mean_embeddings, np.diff(offsets)) + 1e-12)
        ).sum()

    param_grid = product(np.geomspace(0.125, 8, 25), np.linspace(0, 1, 5))
    model.sharpness, model.length_gain = map(float, min(param_grid, key=loss))
    model.min_familiarity = float(np.median(coverage)) / 2


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase runs of letters, chunking long runs (e.g. scripts without spaces)."""
    runs, text_offsets = split_words(pc.utf8_lower(texts), ALPHABETIC)
    run_bytes, run_offsets = get_bytes_and_offsets(runs)
    first_word_index = np.append(
        0, np.cumsum((np.diff(run_offsets) - 1) // _MAX_WORD_BYTES + 1)
    )
    run_ids = offsets_to_segment_ids(first_word_index)
    starts = (
        run_offsets[run_ids]
        + (np.arange(len(run_ids)) - first_word_index[run_ids]) * _MAX_WORD_BYTES
    )
    return strings_from_offsets(run_bytes, starts), first_word_index[text_offsets]


def _average_embeddings(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's mean embedding and subword coverage from :meth:`LanguageModel.add_up`."""
    means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return means[:, :-1], means[:, -1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
