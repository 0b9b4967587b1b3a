"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within k edits of each other become equal when at most k characters are deleted from each (Bocek, Hunt and
Stiller, 2007). The hashed deletion variants serve as join keys, and candidate pairs are verified by edit distance.
For k > 1 the number of variants is large, so lines are first blocked on k + 1 segments, at least one of which k edits
leave intact (Li, Deng, Wang and Feng, 2011). Everything runs as built-in Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from txnrisk.llm.corpus import DOC_KEY, Corpus
from txnrisk.llm.spans import WHITE_SPACE, once
from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace, materialize

_LINE_KEY = ["hash_a", "hash_b"]
_LENGTH_STEP = 8
_STRETCH_CHARS = 16
_MOST_STRETCHES = 32
_LONGEST_CORE = 64


def _place() -> Column:
    return struct(*DOC_KEY, "line_no").alias("place")


def _split_segments(cores: DataFrame, count: Column) -> DataFrame:
    """Split each `core` into `count` segments, hashing the text around each segment into `context`.

    A single edit changes only one segment, so cores within one edit share a context in which their segments are also
    within one edit. Segment boundaries depend on `measure`, the rounded length of the shorter core in such a pair.
    """
    core = col("core")
    length = col("length")
    rounded_length = col("measure")
    min_bucket, max_bucket = (
        floor(size / _LENGTH_STEP) * _LENGTH_STEP
        for size in (greatest(length - 1, lit(0)), length)
    )
    prefix_length = floor(rounded_length * col("stretch") / count)
    suffix_length = rounded_length - floor(
        rounded_length * (col("stretch") + 1) / count
    )
    return (
        cores.withColumn("length", F.length(core))
        .withColumn(
            "measure", explode(sequence(min_bucket, max_bucket, lit(_LENGTH_STEP)))
        )
        .withColumn("stretch", explode(sequence(lit(0), count - 1)))
        .withColumns(
            {
                "context": xxhash64(
                    "context",
                    rounded_length,
                    "stretch",
                    left(core, prefix_length),
                    right(core, suffix_length),
                ),
                "core": substr(
                    core, prefix_length + 1, length - prefix_length - suffix_length
                ),
            }
        )
        .select(cores.columns)
    )


def _split_halves(lines: DataFrame) -> DataFrame:
    return _split_segments(lines, lit(2))


def _filter_shared_contexts(cores: DataFrame, scratch: ScratchSpace) -> DataFrame:
    shared_contexts = (
        cores.groupBy("context").count().filter(col("count") > 1).select("context")
    )
    return join_lookup(cores, scratch.save(shared_contexts), ["context"], "left_semi")


def _shorten_cores(cores: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split cores until their deletion variants are cheap to generate, preserving every pair within one edit."""
    num_segments = least(
        lit(_MOST_STRETCHES), floor(col("measure") / _STRETCH_CHARS) + 1
    )
    max_length = cores.select(F.max(F.length("core"))).first()[0] or 0
    while max_length > _LONGEST_CORE:
        cores = _filter_shared_contexts(
            scratch.save(_split_segments(cores, num_segments)), scratch
        )
        max_length = max_length // _MOST_STRETCHES + _LENGTH_STEP
    return cores


def _variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Emit a hashed `variant` for each way to delete up to `max_edits` characters; deleting past the end is a no-op."""
    variants = cores.withColumns({"rest": col("core"), "cut": lit(1), "cuts": lit(0)})
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", explode(sequence("cut", F.length("rest") + 1))
        ).withColumns(
            {
                "rest": overlay("rest", lit(""), "cut", 1),
                "cuts": xxhash64("cuts", "cut", F.length("rest")),
            }
        )
    return variants.select(
        xxhash64("context", "rest").alias("variant"), "cuts", "place", "core"
    )


def _find_near_duplicate_cores(
    cores: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the position (`place`) of each core within `max_edits` of an earlier core in the same context.

    Cores that produce a variant through the same deletions have the same edit distance to any other core with that
    variant. Joining only the earliest of them therefore loses no matches and avoids a join explosion on similar lines.
    """
    variants = scratch.save(_variants(cores, max_edits))
    earliest = variants.groupBy("variant", "cuts").agg(
        F.min(struct("place", "core")).alias("other")
    )
    is_match = levenshtein("core", "other.core", max_edits) >= 0
    return (
        variants.join(earliest, "variant")
        .filter((col("other.place") < col("place")) & is_match)
        .select("place")
    )


def _extract_lines(corpus: Corpus, min_chars: int) -> DataFrame:
    lines = corpus.texts().select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "core")
    )
    is_eligible = col("core").rlike(f"[^{WHITE_SPACE}]") & (
        substring("core", min_chars, 1) != ""
    )
    return lines.filter(is_eligible).select(_place(), "core", lit(0).alias("context"))


def _fetch_lines(
    corpus: Corpus, positions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Look up the line at each distinct position and return it as a `core` with an empty `context`."""
    line_numbers = (
        positions.select("place.*")
        .groupBy(*DOC_KEY)
        .agg(collect_set("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("core")
            ),
        )

    return (
        join_lookup(corpus.texts(), scratch.save(line_numbers), DOC_KEY)
        .select(*DOC_KEY, inline(once(split("text", "\n"), select_lines)))
        .distinct()
        .select(_place(), "core", lit(0).alias("context"))
    )


def _hash_candidate_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash each segment (`stretch`) that a line could share with a near duplicate of `measure` characters.

    Each line is indexed by its own `max_edits` + 1 segments, flagged `is_own`. In a near duplicate, some segment i is
    intact, with at most i edits before it and `max_edits` - i after it, which bounds how far it can shift.
    """
    length, target_length, segment_no, shift = map(
        col, ("length", "measure", "number", "shift")
    )
    start, end = (
        floor(target_length.cast("long") * boundary / (max_edits + 1)) + shift
        for boundary in (segment_no, segment_no + 1)
    )
    length_diff = length - target_length
    edits_after = max_edits - segment_no
    shifts = sequence(
        greatest(-segment_no, length_diff - edits_after),
        least(segment_no, length_diff + edits_after),
    )
    return (
        lines.withColumn("length", F.length("core"))
        .withColumn(
            "measure",
            explode(sequence(greatest(length - max_edits, lit(1)), length + max_edits)),
        )
        .withColumn("number", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .filter((start >= 0) & (end <= length))
        .withColumn(
            "stretch",
            xxhash64(target_length, segment_no, substr("core", start + 1, end - start)),
        )
        .select(
            "place",
            "measure",
            "stretch",
            ((length_diff == 0) & (shift == 0)).alias("is_own"),
        )
    )


def _find_shared_segments(
    segments: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep segments that index one line and occur in a later one, adding the position of the `first` indexed line.

    `is_crowded` flags hot keys: segments that index more lines than each of those lines has deletion variants.
    """
    num_variants = F.pow(F.max("measure"), max_edits) / float(math.factorial(max_edits))
    segment_stats = segments.groupBy("stretch").agg(
        F.min(when(col("is_own"), col("place"))).alias("first"),
        F.max("place").alias("last"),
        (count_if("is_own") > num_variants).alias("is_crowded"),
    )
    shared_segments = scratch.save(
        segment_stats.filter(col("first") < col("last")).drop("last")
    )
    return scratch.save(
        join_lookup(segments.drop("measure"), shared_segments, ["stretch"])
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the `place` of each pair whose `other` line is earlier and within `max_edits`."""
    candidates = scratch.save(
        pairs.filter(col("other") < col("place")).select("place", "other").distinct()
    )
    other_lines = lines.select(
        col("place").alias("other"), col("core").alias("other_core")
    )
    line_pairs = join_lookup(
        join_lookup(candidates, lines, ["place"]), other_lines, ["other"]
    )
    return line_pairs.filter(levenshtein("core", "other_core", max_edits) >= 0).select(
        "place"
    )


def _find_near_duplicates_by_segment(
    corpus: Corpus, distinct_lines: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the position (`place`) of each line in `distinct_lines` that is within `max_edits` of an earlier one.

    Each line is compared with the first line indexed by each of its segments, which resolves large near-duplicate
    clusters. Only unmatched lines are then compared with the other indexed lines. Hot segments use deletion variants
    instead, which find the same matches at lower cost.
    """
    shared_segments = _find_shared_segments(
        scratch.save(_hash_candidate_segments(distinct_lines, max_edits)),
        max_edits,
        scratch,
    )
    lines = scratch.save(_fetch_lines(corpus, shared_segments, scratch))
    initial_matches = scratch.save(
        _verify_candidate_pairs(
            shared_segments.withColumnRenamed("first", "other"),
            lines,
            max_edits,
            scratch,
        )
    )
    cold_segments = shared_segments.filter(~col("is_crowded"))
    unmatched = join_lookup(
        cold_segments.select("stretch", "place"),
        initial_matches,
        ["place"],
        "left_anti",
    )
    segment_index = scratch.save(
        cold_segments.filter("is_own").select("stretch", col("place").alias("other"))
    )
    pairwise_matches = _verify_candidate_pairs(
        join_lookup(unmatched, segment_index, ["stretch"]), lines, max_edits, scratch
    )
    hot_lines = join_lookup(
        lines,
        scratch.save(shared_segments.filter("is_crowded").select("place").distinct()),
        ["place"],
        "left_semi",
    )
    return initial_matches.union(pairwise_matches).union(
        _find_near_duplicate_cores(hot_lines, max_edits, scratch)
    )


def _find_duplicate_positions(
    corpus: Corpus, max_edits: int, min_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the position (`place`) of every line to remove. Lines with no candidate match shuffle only hashes."""
    hashed_lines = _extract_lines(corpus, min_chars).withColumns(
        {name: xxhash64(lit(name), "core") for name in _LINE_KEY}
    )
    all_halves = scratch.save(_split_halves(hashed_lines).drop("core"))
    scratch.limit_files_to(all_halves)
    shared_halves = scratch.save(_filter_shared_contexts(all_halves, scratch))
    first_occurrences = scratch.save(
        shared_halves.groupBy("context", *_LINE_KEY).agg(F.min("place").alias("place"))
    )
    first_positions = scratch.save(first_occurrences.select("place").distinct())
    exact_duplicates = join_lookup(
        shared_halves.select("place"), first_positions, ["place"], "left_anti"
    )
    if max_edits == 0:
        return exact_duplicates
    if max_edits == 1:
        candidates = scratch.save(
            _filter_shared_contexts(first_occurrences, scratch).select(
                "place", "context"
            )
        )
        candidate_halves = _split_halves(
            scratch.save(_fetch_lines(corpus, candidates, scratch))
        )
        cores = _shorten_cores(
            scratch.save(
                join_lookup(
                    candidate_halves, candidates, ["place", "context"], "left_semi"
                )
            ),
            scratch,
        )
        return exact_duplicates.union(
            _find_near_duplicate_cores(cores, max_edits, scratch)
        )
    exact_duplicates = scratch.save(exact_duplicates.distinct())
    distinct_lines = join_lookup(
        _extract_lines(corpus, min_chars), exact_duplicates, ["place"], "left_anti"
    )
    return exact_duplicates.union(
        _find_near_duplicates_by_segment(corpus, distinct_lines, max_edits, scratch)
    )


def _remove_duplicate_lines(
    corpus: Corpus, max_edits: int, min_chars: int
) -> DataFrame:
    """Add the deduplicated `kept_text` and the `removed` line numbers (null if there are none) to every row."""
    if max_edits < 0 or min_chars < 1:
        raise ValueError("max_edits must be at least 0 and min_chars at least 1")
    with ScratchSpace(corpus.rows.sparkSession) as scratch:
        positions = _find_duplicate_positions(
            corpus, max_edits, min_chars, scratch
        ).select("place.*")
        removals = materialize(
            positions.groupBy(*DOC_KEY).agg(
                sort_array(collect_set("line_no")).alias("removed")
            )
        )

    def rebuild_text(lines: Column) -> Column:
        kept_line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return concat_ws(
            "\n", transform(kept_line_numbers, lambda line_no: lines[line_no])
        )

    text = corpus["text"]
    kept_text = when(col("removed").isNull(), text).otherwise(
        once(split(text, "\n"), rebuild_text)
    )
    return corpus.with_findings(removals).withColumn("kept_text", kept_text)


def dedupe_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove from `text` each line within `max_edits` character edits of an earlier line in any document.

    Lines are split on line feeds and ordered by document, then by line number. An earlier line counts as a match even
    if it is itself removed. Whitespace-only lines and lines shorter than `min_chars` are kept and never matched.
    Adds `n_lines` and the zero-based `removed_lines`. A null text stays null and has no lines; a text with every line
    removed becomes empty. Rows with the same id and text count as one document and are not matched against each other.

    For one edit, lines of any length are first pruned to segments that could be their only difference from another
    line, so the cost is linear in text size. For more, only lines sharing one of `max_edits` + 1 segments are compared:
    pairwise, or through the roughly n^`max_edits` deletion variants of an n-character line when those are fewer.

    Null ids sort last, and different texts with the same id are ordered by hash. Empty input returns no rows. Other
    columns pass through unless an output column has the same name.
    """
    corpus = Corpus(docs)
    return corpus.finish(
        _remove_duplicate_lines(corpus, max_edits, min_chars),
        text=col("kept_text"),
        n_lines=coalesce(array_size(split(corpus["text"], "\n")), lit(0)).cast("long"),
        removed_lines=coalesce("removed", array()),
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Deduplicate like `dedupe_lines`, but add no columns and drop documents that become blank as a result."""
    corpus = Corpus(docs)
    should_keep = col("removed").isNull() | col("kept_text").rlike(f"[^{WHITE_SPACE}]")
    deduplicated = _remove_duplicate_lines(corpus, max_edits, min_chars).filter(
        should_keep
    )
    return corpus.finish(deduplicated, text=col("kept_text"))
