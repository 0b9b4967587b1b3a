"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled documents is used to fit a grid of
increasingly strict cutoff levels covering all rules. The rest form the holdout set: each stratum tests successive
levels while an exact binomial bound on its false rejection rate stays within the limit. Fixed-sequence testing needs
no multiple-testing correction across levels, and the risk is split across strata with a Bonferroni correction.
"""

import math
import operator
from functools import reduce
from itertools import count, takewhile
from string import ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    col,
    get,
    least,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from txnrisk.llm.corpus import Corpus, draw, with_labels
from txnrisk.llm.texts import iter_utf8
from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_REPEAT_WINDOW = 3
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_CUTOFF_FIT_FRACTION = 1 / 3
_GRID_STEPS = 1000
_HIGH_QUANTILE = 0.995
# Each level's cutoffs are this many spreads above the medians of good documents, from 16 down to 0.5.
_SPREAD_MULTIPLIERS = [2 ** (4 - level / 4) for level in range(21)]
_NO_LEVEL = -1


class QualityCutoffs(NamedTuple):
    """Quality cutoffs certified on a holdout set.

    `ladder` maps each rule to its cutoff at every level. `strata` has one row per value of the `stratum` column, with
    the chosen level (`rung`, -1 if none is certified), the holdout counts of `good` and `junk` documents, and the upper
    `bound` on the false rejection rate.
    """

    stratum: str
    ladder: dict[str, list[float]]
    strata: DataFrame


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) <= _REPEAT_WINDOW:
        return 0
    ngrams = zip(*(words[offset:] for offset in range(_REPEAT_WINDOW)))
    first_seen = np.fromiter(map({}.setdefault, ngrams, count()), np.intp)
    is_repeated = np.bincount(first_seen)[first_seen] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW)))


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = text.translate(None, _NON_WORD_BYTES)
    n_symbols, n_capitals, n_punctuation = (
        len(characters) - len(characters.translate(None, char_class.encode()))
        for char_class in (SYMBOLS, ascii_uppercase, punctuation)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(characters),
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_punctuation,
    )


def _with_signals(df: DataFrame, text: Column) -> DataFrame:
    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_compute_signals, iter_utf8(texts))),
            pa.struct([(name, pa.int64()) for name in SIGNALS]),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    return df.withColumn(
        "signals", compute_batch_signals.asNondeterministic()(text)
    ).select(*df.columns, "signals.*")


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _rule_metrics() -> dict[str, Column]:
    """Return each rule's metric: a ratio from 0 to 1, where higher is worse."""
    words_per_character = try_divide("n_words", "word_chars")
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "punctuation": try_divide("n_marks", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
        "short_words": words_per_character,
        "long_words": 1 - words_per_character,
    }


def _build_cutoff_grid(good_docs: DataFrame) -> dict[str, list[float]]:
    """Build each rule's descending cutoffs from the spread between its median and high quantile in `good_docs`."""
    metrics = _rule_metrics()
    buckets = array(*(ceil(metric * _GRID_STEPS) for metric in metrics.values()))
    histograms = np.zeros((len(metrics), _GRID_STEPS + 1))
    for rule_index, bucket, doc_count in (
        good_docs.select(posexplode(buckets)).groupBy("pos", "col").count().collect()
    ):
        histograms[rule_index, bucket] = doc_count
    cutoff_grid = {}
    for name, cum_counts in zip(metrics, histograms.cumsum(axis=1)):
        median, high_quantile = (
            np.searchsorted(
                cum_counts, [cum_counts[-1] / 2, cum_counts[-1] * _HIGH_QUANTILE]
            )
            / _GRID_STEPS
        )
        spread = (
            high_quantile - median + 10 / _GRID_STEPS if cum_counts[-1] else math.inf
        )
        cutoff_grid[name] = [
            float(min(1, median + multiplier * spread))
            for multiplier in _SPREAD_MULTIPLIERS
        ]
    return cutoff_grid


def binomial_upper_bound(failures: int, trials: int, risk: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate where at most `failures` in `trials` has probability `risk`."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binom_coeffs = np.append(0.0, np.cumsum(np.log((trials - k[:-1]) / k[1:])))
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > math.log(risk) else (low, rate)
    return high


def choose_cutoff_level(
    good_counts: np.ndarray,
    junk_counts: np.ndarray,
    max_false_rejection: float,
    risk: float,
) -> tuple[int, float]:
    """Return a certified cutoff level and its bound, given holdout document counts indexed by number of levels passed.

    The guarantee holds for all certified levels simultaneously. Of those with the fewest misclassifications, the middle
    one is chosen, so the false rejection budget is spent only where it removes junk.
    """
    false_rejections = np.cumsum(good_counts)[:-1]
    true_rejections = np.cumsum(junk_counts)[:-1]
    bounds = (
        binomial_upper_bound(failures, good_counts.sum(), risk)
        for failures in false_rejections
    )
    certified_bounds = list(
        takewhile(lambda bound: bound <= max_false_rejection, bounds)
    )
    if not certified_bounds:
        return _NO_LEVEL, 0.0
    gains = (true_rejections - false_rejections)[: len(certified_bounds)]
    best_levels = np.flatnonzero(gains == gains.max())
    return int(level := best_levels[len(best_levels) // 2]), certified_bounds[level]


def _certify_cutoffs(
    holdout: DataFrame,
    cutoff_grid: dict[str, list[float]],
    max_false_rejection: float,
    risk: float,
) -> DataFrame:
    def count_levels_passed(metric: Column, cutoffs: list[float]) -> Column:
        return reduce(
            operator.add, ((metric <= cutoff).cast("int") for cutoff in cutoffs)
        )

    levels_passed = least(
        *(
            count_levels_passed(col(name), cutoffs)
            for name, cutoffs in cutoff_grid.items()
        )
    )
    risk_per_stratum = risk / max(1, holdout.select("stratum").distinct().count())

    def choose_stratum_level(histogram: pa.Table) -> pa.Table:
        junk_counts, good_counts = counts = np.zeros(
            (2, len(_SPREAD_MULTIPLIERS) + 1), np.int64
        )
        counts[histogram["label"].to_numpy(), histogram["passed"].to_numpy()] = (
            histogram["count"].to_numpy()
        )
        level, bound = choose_cutoff_level(
            good_counts, junk_counts, max_false_rejection, risk_per_stratum
        )
        result = {
            "rung": [level],
            "good": [good_counts.sum()],
            "junk": [junk_counts.sum()],
            "bound": [bound],
        }
        return pa.table({"stratum": histogram["stratum"][:1], **result})

    histograms = (
        holdout.withColumns(_rule_metrics())
        .groupBy("stratum", "label", levels_passed.alias("passed"))
        .count()
    )
    schema = "stratum string, rung long, good long, junk long, bound double"
    return histograms.groupBy("stratum").applyInArrow(choose_stratum_level, schema)


def calibrate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> QualityCutoffs:
    """Calibrate cutoffs on all documents that `labels` (`doc_id`, `quality`) marks as good (1) or junk (0).

    If the labelled documents are a random sample, then with probability at least 1 - `risk` no stratum rejects more
    than `max_false_rejection` of the good documents that pass the base rules. A stratum with too few labels to certify
    this gets no cutoffs. Null is treated as a regular stratum, null labels are ignored, and duplicate texts count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError("max_false_rejection and risk must lie between 0 and 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = docs.select(
            "doc_id", "text", col(stratum).cast("string").alias("stratum")
        )
        labelled = scratch.save(
            _with_signals(with_labels(texts, labels, "quality", scratch), col("text"))
            .filter(~_fails_base_rules())
            .groupBy("stratum", draw("text").alias("draw"), *SIGNALS)
            .agg(F.max("label").alias("label"))
        )
        in_fit_split = col("draw") < _CUTOFF_FIT_FRACTION
        cutoff_grid = _build_cutoff_grid(
            labelled.filter(in_fit_split & (col("label") == 1))
        )
        strata = materialize(
            _certify_cutoffs(
                labelled.filter(~in_fit_split), cutoff_grid, max_false_rejection, risk
            )
        )
    return QualityCutoffs(stratum, cutoff_grid, strata)


def _apply_quality_rules(corpus: Corpus, cutoffs: QualityCutoffs) -> DataFrame:
    stratum_levels = cutoffs.strata.select(
        array("stratum").alias("stratum"), col("rung").cast("int")
    )
    docs = corpus.rows.withColumn(
        "stratum", array(corpus[cutoffs.stratum].cast("string"))
    )
    failures = (
        when(metric > get(lit(cutoffs.ladder[name]), "rung"), name)
        for name, metric in _rule_metrics().items()
    )
    return (
        _with_signals(
            join_lookup(docs, stratum_levels, ["stratum"], "left"), corpus["text"]
        )
        .withColumns(
            {
                "base_failed": _fails_base_rules(),
                "failed_rules": array_compact(array(*failures)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def evaluate_quality(docs: DataFrame, cutoffs: QualityCutoffs) -> DataFrame:
    """Add the `SIGNALS` of each full text, `base_failed`, `kept`, and the `failed_rules` at its stratum's cutoff level.

    Words are split on ASCII whitespace. The base rules reject texts with fewer than 50 words (including null and empty
    texts) and texts with over half of their words in repeated trigrams. Strata without cutoffs use only the base rules.

    A metric equal to its cutoff passes. Each row is evaluated independently, even if its id is null or duplicated.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    corpus = Corpus(docs)
    output_columns = (*SIGNALS, "base_failed", "kept", "failed_rules")
    return corpus.finish(
        _apply_quality_rules(corpus, cutoffs),
        **{name: col(name) for name in output_columns},
    )


def filter_quality(docs: DataFrame, cutoffs: QualityCutoffs) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, unchanged."""
    corpus = Corpus(docs)
    return corpus.finish(_apply_quality_rules(corpus, cutoffs).filter("kept"))
