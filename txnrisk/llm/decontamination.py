"""Detect and remove benchmark contamination in training documents using only built-in Spark expressions.

The benchmark's normalized word windows (n-grams) are broadcast as a hash table. Document windows probe it
map-side and each match is verified word by word, so only the matches are shuffled.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from txnrisk.llm import spans
from txnrisk.llm.corpus import DOC_KEY, Corpus
from txnrisk.operators.joins import fits_broadcast, join_lookup
from txnrisk.scratch import ScratchSpace, materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# All non-alphanumeric ASCII characters.
SEPARATORS = spans.character_class(
    chr(code) for code in range(128) if not chr(code).isalnum()
)


def _normalize_words(text: Column) -> Column:
    return spans.words(translate(text, ascii_uppercase, ascii_lowercase), SEPARATORS)


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct `window`, the `items` containing it, and a `window_no` that is stable once materialized."""
    return (
        benchmark.select("item_id", _normalize_words(col("text")).alias("words"))
        .withColumn("width", least(size("words"), lit(width)))
        .filter(col("width") > 0)
        .withColumn("start", explode(sequence(lit(0), size("words") - col("width"))))
        .groupBy(_window_words().alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("window_no", monotonically_increasing_id())
    )


def _split_for_broadcast(windows: DataFrame, depth: int = 0) -> list[DataFrame]:
    """Recursively split `windows` into blocks small enough to broadcast. A typical benchmark needs only one."""
    if fits_broadcast(windows) or windows.count() == 1:
        return [windows]
    hash_bit = getbit(xxhash64("window_no"), lit(depth))
    return [
        block
        for bit in (0, 1)
        for block in _split_for_broadcast(windows.filter(hash_bit == bit), depth + 1)
    ]


def _find_window_matches(texts: DataFrame, block: DataFrame) -> DataFrame:
    """Find all occurrences of a block's windows, prefiltering on the first word to select the widths to hash.

    A probe can be truncated at the end of a text, so each match takes its width from the benchmark window.
    """
    prefixes = block.select(
        xxhash64(col("window")[0]).alias("opening"), size("window").alias("width")
    )
    hashed_windows = block.withColumn("hash", xxhash64("window"))
    # With an equality predicate, Spark would use the words as a second join key and copy them for every probe.
    is_exact_match = array_contains(array("window"), _window_words())
    return (
        texts.select(*DOC_KEY, _normalize_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(prefixes.distinct()), xxhash64("word") == col("opening"))
        .join(
            broadcast(hashed_windows),
            (xxhash64(_window_words()) == col("hash")) & is_exact_match,
        )
        .select(*DOC_KEY, "start", size("window").alias("width"), "window_no")
    )


def _match_benchmark(corpus: Corpus, benchmark: DataFrame, width: int) -> DataFrame:
    """Add the matched `spans` and `items` to each corpus row. Both are null if the row has no matches."""
    if width < 1:
        raise ValueError("width must be at least 1")
    occurrences = collect_set(struct("start", "width"))
    hit_positions = flatten(
        transform(
            occurrences, lambda hit: sequence(hit.start, hit.start + hit.width - 1)
        )
    )
    with ScratchSpace(benchmark.sparkSession) as scratch:
        windows = scratch.save(_build_benchmark_windows(benchmark, width))
        blocks = _split_for_broadcast(windows.drop("items"))
        # Run one job per block so that executors only need one block in memory at a time.
        hits = reduce(
            DataFrame.union,
            (
                scratch.save(_find_window_matches(corpus.texts(), block))
                for block in blocks
            ),
        )
        doc_hits = materialize(
            join_lookup(hits, windows.drop("window"), ["window_no"])
            .groupBy(*DOC_KEY)
            .agg(
                spans.merge_windows(array_distinct(hit_positions), 1).alias("spans"),
                sort_array(array_distinct(flatten(collect_set("items")))).alias(
                    "items"
                ),
            )
        )
    return corpus.with_findings(doc_hits)


def _word_count(text: Column) -> Column:
    return size(spans.words(text, SEPARATORS)).cast("long")


def _is_contaminated(n_words: Column, threshold_pct: float) -> Column:
    n_hit = spans.count_covered_words(col("spans"))
    return when(n_hit > 0, 100 * n_hit >= threshold_pct * n_words).otherwise(False)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    threshold_pct: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `width` consecutive
    words of an item, or the whole item if shorter. Adds `n_words`, `n_hit` (words covered by a matched window),
    `hit_spans`, the sorted `item_ids`, and `contaminated` (`n_hit` is nonzero and at least `threshold_pct` percent
    of `n_words`). Null and empty texts have no words in either input. Items with a null id still match but are
    omitted from `item_ids`, and duplicate items count once.

    Texts are never truncated. Each row is evaluated on its own text, even if its id is null or duplicated. Empty
    input produces empty output. Other columns pass through unless an output column has the same name.
    """
    corpus, hit_spans = Corpus(docs), col("spans")
    return corpus.finish(
        _match_benchmark(corpus, benchmark, width).withColumn(
            "n_words", _word_count(corpus["text"])
        ),
        n_words=col("n_words"),
        n_hit=spans.count_covered_words(hit_spans),
        hit_spans=spans.empty_spans_if_null(hit_spans),
        item_ids=coalesce("items", array()),
        contaminated=_is_contaminated(col("n_words"), threshold_pct),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    threshold_pct: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and remove matched spans from the rest.

    A `threshold_pct` of 0 drops every document with a match; a value above 100 only removes spans. Null and empty
    texts are kept, duplicate rows get the same result, and empty input produces empty output. No columns are added,
    and only `text` is modified.
    """
    corpus = Corpus(docs)
    df = _match_benchmark(corpus, benchmark, width).filter(
        ~_is_contaminated(_word_count(corpus["text"]), threshold_pct)
    )
    return corpus.finish(
        df, text=spans.remove_spans(corpus["text"], col("spans"), SEPARATORS)
    )
