"""Test that quality signals match their definitions and calibrated cutoffs meet their statistical guarantee."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_results,
    split_words,
    with_edge_case_rows,
)
from tests.support import frame
from txnrisk.llm.quality import (
    binomial_upper_bound,
    calibrate_quality,
    choose_cutoff_level,
    filter_quality,
    evaluate_quality,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, rows):
    return frame(spark, "doc_id long, quality int", rows)


def test_signals_match_reference_and_only_base_rules_apply_without_labels(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "a a a a",
        "a b c",
        "x\n \nx\n \nx\r\n#<é>| \x1c",
        generate_text(2, 200_000),
    ]
    texts += [
        f"{generate_text(3, 15)} {generate_text(4, n_filler_words)} {generate_text(3, 15)}"
        for n_filler_words in (29, 30)
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs = documents(spark, [(*row, None) for row in rows], ", lang string")
    result_df = evaluate_quality(docs, calibrate_quality(docs, labels(spark, [])))
    expected = (
        (doc_id, *compute_base_signals(text), not compute_base_signals(text)[-1])
        for doc_id, text in rows
    )
    assert collect_results(result_df, "doc_id", *BASE_COLUMNS, "kept") == sort_rows(
        expected
    )


def test_drops_low_quality_documents_in_strata_with_enough_labels(spark, either_join):
    # Deliberately corrupt some of the synthetic texts.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    strata = ["big"] * 400 + [None] * 400 + ["small"] * 30
    corrupt_flags = [doc_id % 10 == 0 for doc_id in range(len(strata))]
    texts = [
        (corruptions[doc_id % 3] if is_corrupt else str)(generate_text(doc_id, 120))
        for doc_id, is_corrupt in enumerate(corrupt_flags)
    ]
    duplicates = [(5000 + i, texts[-1], "small") for i in range(300)]
    docs = documents(
        spark, [*zip(range(len(strata)), texts, strata), *duplicates], ", lang string"
    )
    label_rows = [
        (doc_id, int(not is_corrupt))
        for doc_id, is_corrupt in enumerate(corrupt_flags)
        if doc_id % 7
    ]
    edge_case_labels = [(None, 1), (7, None), label_rows[0], (99_999, 0)]
    cutoffs = calibrate_quality(
        docs,
        labels(
            spark,
            [*label_rows, *edge_case_labels, *((row[0], 1) for row in duplicates)],
        ),
    )

    cutoffs_by_stratum = {row["stratum"]: row for row in cutoffs.strata.collect()}
    assert cutoffs_by_stratum["small"]["rung"] == -1
    assert all(
        cutoffs_by_stratum[stratum]["rung"] >= 0
        and 0 < cutoffs_by_stratum[stratum]["bound"] <= 0.05
        for stratum in ("big", None)
    )
    expected = [
        doc_id
        for doc_id, is_corrupt in enumerate(corrupt_flags)
        if not is_corrupt or strata[doc_id] == "small"
    ]
    assert collect_results(filter_quality(docs, cutoffs), "doc_id") == sort_rows(
        zip([*expected, *(row[0] for row in duplicates)])
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 90), (3, 200), (40, 500)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.0125)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.0125)


def test_cutoff_violation_rate_is_within_significance_level():
    rng = np.random.default_rng(0)
    probabilities = [0.0051] * 20 + [0.898]
    adversarial_bad_counts = np.array([10**level for level in range(18)] + [0] * 3)
    levels = np.array(
        [
            choose_cutoff_level(
                rng.multinomial(400, probabilities), adversarial_bad_counts, 0.05, 0.1
            )[0]
            for _ in range(300)
        ]
    )
    true_rates = 0.0051 * (levels + 1)
    assert np.mean(true_rates > 0.05) <= 0.1 and np.median(true_rates) > 0.02
