"""Test substring deduplication against a brute-force index of all word n-grams."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    positions_to_spans,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    split_words,
    with_edge_case_rows,
)
from txnrisk.llm import substring_dedup
from txnrisk.llm.packing import pack_deltas, unpack_steps
from txnrisk.llm.substring_dedup import dedupe_substrings, compute_rolling_hashes


def brute_force(rows, width=13):
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    def doc_rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_rank_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(text):
            min_rank_by_ngram[ngram] = min(
                doc_rank(doc_id), min_rank_by_ngram.get(ngram, math.inf)
            )
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if min_rank_by_ngram[ngram] < doc_rank(doc_id)
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(width)
        }, split_words(text)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(
            removed_positions
        ), positions_to_spans(removed_positions)


def run_dedupe(spark, rows, width=13):
    columns = ("doc_id", "text", "n_words", "n_removed", "removed_spans")
    results = collect_results(
        dedupe_substrings(documents(spark, rows), width), *columns
    )
    return sort_rows(
        (doc_id, split_words(text), *stats) for doc_id, text, *stats in results
    )


def make_shared_passage_rows():
    rng = random.Random(0)
    passages = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([12, 13, 14, 26, 60])
    ]

    def make_text(doc_id):
        parts = (
            rng.choice(
                [*passages, generate_text(100 * doc_id + i + 10, rng.randint(1, 9))]
            )
            for i in range(4)
        )
        return rng.choice([" ", "\n", "\t \r"]).join(parts)

    return with_edge_case_rows([(doc_id, make_text(doc_id)) for doc_id in range(60)])


def test_removes_ngrams_seen_in_earlier_documents(spark, either_join):
    assert run_dedupe(spark, make_shared_passage_rows()) == sort_rows(
        brute_force(make_shared_passage_rows())
    )


@pytest.mark.parametrize("width", [1, 50])
def test_non_default_widths_match_brute_force(spark, width):
    assert run_dedupe(spark, make_shared_passage_rows(), width) == sort_rows(
        brute_force(make_shared_passage_rows(), width)
    )


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_FAN_OUT", 3)
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", 3000)
    assert run_dedupe(spark, make_shared_passage_rows()) == sort_rows(
        brute_force(make_shared_passage_rows())
    )


def test_handles_very_long_and_repetitive_texts(spark):
    long_text = generate_text(1, 250_000)
    repetitive_text = "la " * 3000
    rows = [
        (1, long_text),
        (2, f"new {long_text} end"),
        (3, repetitive_text),
        (4, repetitive_text),
    ]
    deduped_df = dedupe_substrings(documents(spark, rows))
    expected = [
        (1, long_text, 0),
        (2, "new end", 250_000),
        (3, repetitive_text, 0),
        (4, "", 3000),
    ]
    assert collect_results(deduped_df, "doc_id", "text", "n_removed") == expected


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "\n x\ty\na b c\n z z "), (3, None)]
    deduped_df = dedupe_substrings(documents(spark, rows), 3)
    assert collect_results(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "\n x\ty\nz z "),
        rows[2],
    ]


def test_rolling_hashes_match_per_window_hashes():
    words = generate_text(3, 200).encode().split()
    assert list(compute_rolling_hashes(words, 13)) == [
        compute_rolling_hashes(words[i : i + 13], 13)[0] for i in range(188)
    ]


def test_delta_encoding_round_trips():
    values = np.array([0, 5, 5, -(2**63), 2**63 - 1, -1, 7])
    assert np.array_equal(unpack_steps(pack_deltas(values)), values)
