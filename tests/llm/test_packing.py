import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)
from tests.support import collect_records
from tillwise.llm import queries, tokenizing
from tillwise.llm.packing import pack_documents


def encode_rows(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for id, text in rows
    ]


def test_query_packs_every_token_once_with_little_padding(
    spark, typical_dir, tokenizer_dir
):
    rows = read_stored_rows(typical_dir, "documents", "doc_id", "text")
    ids_by_doc = dict(encode_rows(f"{tokenizer_dir}/word_bpe_49k.json", rows))
    pieces = collect_records(queries.packed_pieces(spark, typical_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + piece["length"]], "<u4")
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.98


@pytest.mark.parametrize(
    ("name", "by_word", "memo_bytes"),
    [
        ("word_bpe_49k", True, 2**26),
        ("word_bpe_49k", True, 0),
        ("byte_bpe_50k", False, 0),
    ],
)
def test_edge_case_rows_round_trip(
    odd_docs, tokenizer_dir, monkeypatch, name, by_word, memo_bytes
):
    monkeypatch.setattr(tokenizing, "_MAX_MEMO_BYTES", memo_bytes)
    tokenizer_file = f"{tokenizer_dir}/{name}.json"
    sequences = collect_records(
        pack_documents(
            odd_docs, tokenizer_file, capacity=100, pad_id=7, by_word=by_word
        )
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    unpacked = []
    for sequence in sequences:
        ids, n_tokens = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        for piece in sequence["pieces"]:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            unpacked += [
                (piece["doc_id"], *token)
                for token in enumerate(piece_ids, piece["start"])
            ]
    expected = [
        (id, *token)
        for id, ids in encode_rows(tokenizer_file, edge_case_rows())
        for token in enumerate(ids)
    ]
    assert sort_rows(unpacked) == sort_rows(expected)


def test_each_size_class_packs_a_fixed_number_of_pieces_per_sequence(
    spark, tokenizer_dir
):
    lengths = [60, 39, 30, 58, 40, 29, 39, 30, 30, 90, 59, 16]
    docs_df = make_documents_df(
        spark, [(n, "a " * (length - 1)) for n, length in enumerate(lengths)]
    )
    sequences = collect_records(
        pack_documents(docs_df.coalesce(1), f"{tokenizer_dir}/word_bpe_49k.json", 120)
    )
    assert [
        [piece["length"] for piece in sequence["pieces"]] for sequence in sequences
    ] == [
        [60, 58],
        [39, 40, 39],
        [30, 29, 30, 30],
        [60, 59],
        [1, 30, 15],
    ]


def test_power_of_two_length_sequence_is_not_padded(spark, tokenizer_dir):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a a a")]), f"{tokenizer_dir}/word_bpe_49k.json"
    )
    assert [len(sequence["token_ids"]) for sequence in collect_records(packed_df)] == [
        4 * 4
    ]


def test_empty_input_returns_no_sequences(no_docs, tokenizer_dir):
    assert pack_documents(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
