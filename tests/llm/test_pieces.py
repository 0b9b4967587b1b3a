"""Test that chunked encoding matches whole-text SentencePiece encoding and decodes back to the input."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_results,
    with_edge_case_rows,
)
from tests.support import frame
from txnrisk.llm.files import resolve_tokenizer_file
from txnrisk.llm.jobs import PIECE_MODEL
from txnrisk.llm.piece_lattice import PieceLattice, find_best_states, max_plus_product
from txnrisk.llm.pieces import decode_pieces, encode_pieces

REPETITIVE_TEXTS = [
    " " * 300,
    "a" * 257,
    "=" * 301,
    "ab" * 150,
    "internationalization" * 20,
    "\n" * 100,
]
REPETITIVE_TEXTS += ["漢字🙂\U000e0041" * 60]


def generate_mixed_texts(parts, count):
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(count)]


def encode_in_chunks(lattice, text, chunk_chars):
    chunks = list(lattice.chunks(text, chunk_chars))
    states = find_best_states(list(map(lattice.transfer_matrix, chunks)))
    return np.concatenate(
        list(map(lattice.backtrace, chunks, states, states[1:]))
    ).tolist()


def build_unigram_model(scores):
    """Manually serialize a model protobuf with three special pieces, then the given synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + np.float32(score).tobytes()
            + bytes([0x18, piece_type]),
        )

    special_pieces = (
        serialize_piece("<unk>", 0, 2)
        + serialize_piece("<s>", 0, 3)
        + serialize_piece("</s>", 0, 3)
    )
    return (
        special_pieces
        + b"".join(serialize_piece(text, score, 1) for text, score in scores.items())
        + encode_field(2, b"\x18\x01")
    )


@pytest.mark.parametrize("chunk_chars", [32, 45, 100])
def test_scan_matches_bpe_regardless_of_chunk_boundaries(chunk_chars):
    model_proto = resolve_tokenizer_file(PIECE_MODEL).read_bytes()
    lattice = PieceLattice(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    parts = [" ", "   ", "the", "re", "tion", "e", "s", "é", "--", "1", "\n", "🙂", "▁"]
    for text in [*REPETITIVE_TEXTS, *generate_mixed_texts(parts, 40)]:
        assert encode_in_chunks(lattice, text, chunk_chars) == processor.encode(text)


@pytest.mark.parametrize("chunk_chars", [8, 9, 40])
def test_scan_finds_optimal_unigram_segmentation(chunk_chars):
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "ab", "ba", "aa", "aba", "▁b", "bbab", "ac"]
    model_proto = build_unigram_model({text: -rng.uniform(2, 6) for text in pieces})
    lattice = PieceLattice(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    for text in [
        "ab" * 100 + "a",
        " " * 50,
        "?" * 50,
        *generate_mixed_texts("aaaabbbb c?", 60),
    ]:
        actual = encode_in_chunks(lattice, text, chunk_chars)
        expected = processor.encode(text)
        assert sorted(actual) == sorted(expected) and processor.decode(
            actual
        ) == processor.decode(expected)


def test_transfer_matrices_compose_associatively():
    a, b, c = (
        np.random.default_rng(n_rows).integers(-9, 0, (n_rows, n_rows + 1))
        for n_rows in (2, 3, 4)
    )
    assert np.array_equal(
        max_plus_product(max_plus_product(a, b), c),
        max_plus_product(a, max_plus_product(b, c)),
    )


def assert_round_trip(spark, rows, **options):
    model_path = resolve_tokenizer_file(PIECE_MODEL)
    reference_encode = SentencePieceProcessor(model_file=str(model_path)).encode
    result_df = decode_pieces(
        encode_pieces(documents(spark, rows), model_path, **options), model_path
    )
    expected = (
        (doc_id, reference_encode(text or ""), text or "") for doc_id, text in rows
    )
    assert collect_results(result_df, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )


def test_every_row_round_trips(spark, either_join):
    texts = [
        generate_text(1, 900),
        generate_text(2, 300),
        "short",
        "  <s> two  spaces\t\x00",
        *REPETITIVE_TEXTS,
    ]
    assert_round_trip(
        spark, with_edge_case_rows(list(enumerate(texts))), chunk_chars=128
    )


def test_very_long_texts_round_trip(spark):
    assert_round_trip(spark, [(1, generate_text(1, 300_000)), (2, "a" * 1_000_001)])


def test_verify_flags_round_trip_failures(spark):
    rows = list(enumerate([None, "", "a b", "a▁b", "a b" * 100, "a▁b" * 100]))
    result_df = encode_pieces(
        documents(spark, rows),
        resolve_tokenizer_file(PIECE_MODEL),
        chunk_chars=64,
        verify=True,
    )
    assert collect_results(result_df, "doc_id", "round_trip") == list(
        enumerate([True, True, True, False, True, False])
    )


def test_invalid_token_ids_decode_to_null(spark):
    tokens_df = frame(
        spark,
        "no int, token_ids array<int>",
        enumerate([None, [1, None], [-1], [32_000], [], [1, 2]]),
    )
    decoded_rows = (
        decode_pieces(tokens_df, resolve_tokenizer_file(PIECE_MODEL))
        .orderBy("no")
        .collect()
    )
    assert [row["decoded"] for row in decoded_rows] == [None, None, None, None, "", ""]
