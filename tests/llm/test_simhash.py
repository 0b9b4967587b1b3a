"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    sort_rows,
    generate_text,
    collect_results,
    split_words,
    with_edge_case_rows,
)
from tests.support import frame
from txnrisk.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_similar_fingerprints,
)
from txnrisk.scratch import ScratchSpace


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    value = sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )
    return value - (value >> 63 << 64)


def find_component_roots(fingerprints):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 2
    roots = np.arange(len(values))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots
    return roots


def make_near_duplicates():
    rng, texts = random.Random(0), []
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return with_edge_case_rows(
        list(
            enumerate(
                [*texts, "One", "one", "one two", "ONE\nTWO", "É", "é", "a b c a b c"]
            )
        )
    )


def test_groups_and_deduplicated_rows_match_brute_force(spark, either_join):
    rows = sort_in_corpus_order(spark, make_near_duplicates())
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_component_roots(fingerprints)
    assert len(set(roots)) < len(set(fingerprints)) < len(rows)
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    expected = (
        (row[0], value, rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    )
    assert sort_rows(map(tuple, groups_df.collect())) == sort_rows(expected)
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_results(deduped_df, "doc_id", "text") == sort_rows(
        rows[root] for root in set(roots)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_finds_all_similar_pairs_in_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_neighbors(center, bit_positions, count):
        return [
            center
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 6)))
            for _ in range(count)
        ]

    dense_cluster = generate_neighbors(rng.getrandbits(64), range(36, 64), 700)
    values = np.unique(
        np.array(
            [*dense_cluster, *generate_neighbors(rng.getrandbits(64), range(64), 200)],
            np.uint64,
        )
    )
    signed = values.view(np.int64).tolist()
    similar_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    with ScratchSpace(spark) as scratch:
        actual = find_similar_fingerprints(
            frame(spark, "fingerprint long", zip(signed)), max_distance, scratch
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (signed[a], signed[b]) for a, b in similar_pairs if signed[a] < signed[b]
    )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 400_000), f"one{' ' * 3_000_000}two", "x" * 3_000_000],
    ids=len,
)
def test_hashes_very_long_text_without_truncation(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)
