"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    sort_rows,
    generate_text,
    collect_results,
    split_words,
    with_edge_case_rows,
)
from tests.support import get_physical_plan
from txnrisk.llm import line_dedup
from txnrisk.llm.line_dedup import dedupe_lines, drop_duplicate_lines

COLUMNS = ("doc_id", "text", "n_lines", "removed_lines")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedupe(spark, rows, max_edits, min_chars=1):
    seen_lines, result_by_row = [], {}
    for doc_id, text in dict.fromkeys(sort_in_corpus_order(spark, rows)):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if split_words(line) and len(line) >= min_chars:
                removed_lines += [line_no] * any(
                    is_within_edit_distance(line, earlier, max_edits)
                    for earlier in seen_lines
                )
                seen_lines.append(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        result_by_row[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            removed_lines,
        )
    return sort_rows(result_by_row[row] for row in rows)


def make_near_duplicate_lines(seed: int, lengths: list[int]) -> list[tuple[int, str]]:
    """Generate documents from copies of a few base lines, each with up to three random edits."""
    rng, alphabet = random.Random(seed), "aab é𝔘"
    lines = []
    for base_line in ("".join(rng.choices(alphabet, k=length)) for length in lengths):
        for n_edits in (0, 0, 1, 1, 1, 1, 2, 3):
            line = base_line
            for _ in range(n_edits):
                pos = rng.choice(
                    [
                        0,
                        len(line) // 2,
                        len(line),
                        rng.randint(0, len(line)),
                        rng.randint(0, len(line)),
                    ]
                )
                line = (
                    line[:pos]
                    + rng.choice(["", *alphabet])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line)
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::20])) for doc_id in range(20)]


def test_deduplicates_lines_of_any_length_within_one_edit(spark, either_join):
    rows = with_edge_case_rows(
        make_near_duplicate_lines(
            1, [*range(1, 35), 63, 64, 65, 127, 128, 129, 136, 511, 512, 1024, 5000]
        )
    )
    assert collect_results(
        dedupe_lines(documents(spark, rows)), *COLUMNS
    ) == brute_force_dedupe(spark, rows, 1)


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (2, 1), (1, 9)])
def test_matches_brute_force_with_custom_thresholds(spark, max_edits, min_chars):
    rows = with_edge_case_rows(make_near_duplicate_lines(2, [2, 5, 8, 9, 16, 30]))
    result_df = dedupe_lines(documents(spark, rows), max_edits, min_chars)
    assert collect_results(result_df, *COLUMNS) == brute_force_dedupe(
        spark, rows, max_edits, min_chars
    )


@pytest.mark.parametrize(
    ("max_edits", "either_join"),
    [(2, "salted"), (3, "broadcast")],
    indirect=["either_join"],
)
def test_long_lines_match_at_larger_edit_distances_without_generating_variants(
    spark, monkeypatch, max_edits, either_join
):
    def variants_with_length_check(
        cores, edits, original_variants=line_dedup._variants
    ):
        assert cores.filter("length(core) > 64").isEmpty()
        return original_variants(cores, edits)

    monkeypatch.setattr(line_dedup, "_variants", variants_with_length_check)
    rng = random.Random(3)
    shared_prefix_text = "\n".join(
        "no" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4))
        for _ in range(80)
    )
    rows = with_edge_case_rows(
        [
            *make_near_duplicate_lines(3, [1, 2, 3, 4, 7, 16, 33, 65, 162, 609, 2000]),
            (20, shared_prefix_text),
        ]
    )
    assert collect_results(
        dedupe_lines(documents(spark, rows), max_edits), *COLUMNS
    ) == brute_force_dedupe(spark, rows, max_edits)


def test_handles_very_long_lines_and_many_near_duplicates(spark):
    line = generate_text(1, 40_000)
    repeated_chars = "a" * 100_000
    near_duplicates = [
        (10 + i, f"posted by user {chr(0x4E00 + i)} yesterday") for i in range(2000)
    ]
    rows = [
        (0, line),
        (1, f"{line[:99_999]}#{line[100_000:]}"),
        (2, f"#{line}#"),
        (3, repeated_chars),
        (4, f"{repeated_chars}a"),
        *near_duplicates,
    ]
    deduped_df = drop_duplicate_lines(documents(spark, rows))
    assert collect_results(deduped_df, "doc_id") == sort_rows([(0,), (2,), (3,), (10,)])


def test_drops_only_documents_with_all_words_removed(spark):
    rows = [
        (1, "same line\n\nown"),
        (2, "same line\n"),
        (3, "same lime\nother"),
        (4, None),
        (5, " "),
    ]
    deduped_df = drop_duplicate_lines(documents(spark, rows))
    assert collect_results(deduped_df, "doc_id", "text") == [
        rows[0],
        (3, "other"),
        *rows[3:],
    ]
    assert "Python" not in get_physical_plan(deduped_df)


def test_output_column_overwrites_input_column_with_same_name(spark):
    result_df = dedupe_lines(
        documents(spark, [(1, "a\nb c d", "stale")], ", N_LINES string")
    )
    assert collect_results(result_df, "N_LINES") == [(2,)]
