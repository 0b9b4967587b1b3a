"""Test decontamination against a brute-force search for every benchmark n-gram in every document."""

import random
import re

import pytest

from tests.llm.corpora import (
    positions_to_spans,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    with_edge_case_rows,
)
from tests.support import frame, get_physical_plan
from txnrisk.llm.decontamination import decontaminate, find_contamination
from txnrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txnrisk.session import session_options

COLUMNS = ("doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
# Synthetic benchmark items.
LONG = generate_text(1, 30)
EXACT = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (2, LONG),
    (10, LONG),
    (2, LONG),
    (3, EXACT),
    (4, "Zed, zed?"),
    (5, "Ünique"),
]
BENCHMARK_ITEMS += [(6, None), (7, "?!"), (None, "qq")]


def normalize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items):
    ids_by_ngram = {}
    for item_id, words in ((item_id, normalize_words(text)) for item_id, text in items):
        for start in range(max(1, len(words) - 12) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in ids_by_ngram:
                    hit_positions = hit_positions | set(range(start, start + width))
                    matched_ids = matched_ids | ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), sorted(matched_ids - {None}), 20 * len(hit_positions) >= max(1, len(words))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id long, text string", items)


def make_contaminated_rows():
    rng, words = random.Random(0), LONG.split()
    passages = [
        LONG,
        EXACT,
        EXACT.title().replace(" ", "_-\n"),
        "ZED zed (zed)",
        "zed",
        "Ünique",
        "ünique",
        "QQ",
    ]
    passages += [
        " ".join(words[5:18]),
        " ".join(words[5:17]),
        " ".join([*words[:15], "other", *words[16:]]),
    ]
    fillers = (generate_text(seed, rng.choice([0, 20, 600])) for seed in range(10, 90))
    texts = [
        " ".join(rng.sample([*rng.sample(passages, 2), filler], 3))
        for filler in fillers
    ]
    boundary_texts = [
        f"{EXACT} {generate_text(5, 247)}",
        f"{EXACT} {generate_text(5, 248)}",
        f"{generate_text(6, 200_000)} {LONG}",
    ]
    return with_edge_case_rows(list(enumerate([*texts, *boundary_texts])))


@pytest.mark.parametrize("broadcast_limit", ["1000000", "1500"])
def test_matches_brute_force_regardless_of_benchmark_block_count(
    spark, broadcast_limit
):
    with session_options(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result_df = find_contamination(
            documents(spark, make_contaminated_rows()), benchmark(spark)
        )
        assert collect_results(result_df, *COLUMNS) == sort_rows(
            brute_force_contamination(make_contaminated_rows(), BENCHMARK_ITEMS)
        )


def test_short_item_at_end_of_text_matches_only_its_own_words(spark):
    items = [(1, "what now"), (2, f"what {LONG}"), (3, "what now then")]
    rows = [
        (1, f"{generate_text(8, 100)} what now"),
        (2, "What now?"),
        (3, "what now then"),
        (4, "what"),
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_results(result_df, *COLUMNS) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_drops_contaminated_documents_and_strips_remaining_matches(spark):
    filler = generate_text(7, 400)
    rows = [
        (1, f"Answer: {EXACT}."),
        (2, f"« {filler}\n{EXACT}. The end."),
        (3, filler),
        (4, None),
        (5, ""),
    ]
    cleaned_df = decontaminate(documents(spark, rows), benchmark(spark))
    assert collect_results(cleaned_df, "doc_id", "text") == [
        (2, f"« {filler}\nThe end."),
        *rows[2:],
    ]
    assert "Python" not in get_physical_plan(cleaned_df)


def test_empty_benchmark_matches_nothing(spark):
    rows = with_edge_case_rows([(1, LONG), (2, EXACT)])
    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))
    assert collect_results(result_df, *COLUMNS) == sort_rows(
        brute_force_contamination(rows, [])
    )
