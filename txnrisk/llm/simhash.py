"""Near-duplicate document clustering using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most one
bit (Zhang et al., 2013). Each segment is indexed once per bit, with that bit as a wildcard. A self-join on these
signatures yields candidate pairs, which are verified against the full Hamming distance. Fingerprints are
deduplicated first, so exact duplicates add no join cost.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.llm.corpus import DOC_KEY, Corpus, sort_key_to_id
from txnrisk.llm.texts import iter_utf8, iter_word_blocks
from txnrisk.operators.components import connected_components
from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace, materialize
from txnrisk.session import shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_MAX_BUCKET_SIZE = 256


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of `text`: the bitwise strict majority of its shingles' XXH64 hashes."""
    text = text.lower()
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for _, words in iter_word_blocks(text, width):
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if not n_shingles and (words := text.split()):
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), _SEED), signed=True)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _bitmask(bits: range | list[int]) -> Column:
    return lit(
        int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
    ).cast("long")


def _build_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per bit, where `bucket` hashes the bit's segment with that bit masked out.

    Fingerprints with an identical segment collide in all of its buckets. To compare them only in the first, the
    other buckets set `must_differ` to the bit in which a pair has to differ.
    """
    n_segments = max_distance // 2 + 1
    variants = [
        struct(
            _bitmask([bit for bit in segment if bit != wildcard]).alias("shown"),
            _bitmask([] if wildcard == segment[0] else [wildcard]).alias("must_differ"),
        )
        for segment in (
            range(_BITS * i // n_segments, _BITS * (i + 1) // n_segments)
            for i in range(n_segments)
        )
        for wildcard in segment
    ]
    bucket = xxhash64(
        "shown", "must_differ", col("fingerprint").bitwiseAND(col("shown"))
    )
    return fingerprints.select("fingerprint", inline(array(*variants))).select(
        bucket.alias("bucket"), "fingerprint", "must_differ"
    )


def _has_all_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(mask) == mask


def _find_candidate_buckets(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets that may contain a pair. If oversized, `parts` splits their varying bits into k + 1 masks."""
    varying_bits = col("varying")
    n_masks = max_distance + 1
    one = lit(1).cast("long")

    def build_mask(mask_index: Column) -> Column:
        def add_bit(mask: Column, position: Column) -> Column:
            belongs_to_mask = (
                bit_count(call_function("shiftrightunsigned", varying_bits, position))
                % n_masks
                == mask_index
            )
            bit = varying_bits.bitwiseAND(call_function("shiftleft", one, position))
            return when(belongs_to_mask, mask.bitwiseOR(bit)).otherwise(mask)

        return aggregate(sequence(lit(0), lit(_BITS - 1)), one - 1, add_bit)

    is_oversized = (col("size") > _MAX_BUCKET_SIZE) & (
        bit_count(varying_bits) >= n_masks
    )
    return (
        signatures.groupBy("bucket", "must_differ")
        .agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        .filter((varying_bits != 0) & _has_all_bits(varying_bits, col("must_differ")))
        .select(
            "bucket",
            when(
                is_oversized, transform(sequence(lit(0), lit(n_masks - 1)), build_mask)
            ).alias("parts"),
        )
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all fingerprint pairs `a` < `b` within Hamming distance `max_distance`.

    The input must be materialized and distinct on `fingerprint`. Oversized buckets are never compared pairwise:
    any matching pair agrees on one of the bucket's k + 1 masks, so it is split recursively by each mask until the
    sub-buckets are small.
    """
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    signatures = _build_signatures(repartitioned, max_distance)
    split_masks = col("parts")
    small_buckets = []
    while not small_buckets or not signatures.isEmpty():
        candidates = scratch.save(
            join_lookup(
                signatures,
                scratch.save(_find_candidate_buckets(signatures, max_distance)),
                ["bucket"],
            )
        )
        small_buckets.append(candidates.filter(split_masks.isNull()))
        sub_bucket = xxhash64(
            "bucket", "part", col("fingerprint").bitwiseAND(col("part"))
        ).alias("bucket")
        signatures = candidates.withColumn("part", explode(split_masks)).select(
            sub_bucket, "fingerprint", "must_differ"
        )
    members = reduce(DataFrame.union, small_buckets)
    differing_bits = col("a").bitwiseXOR(col("b"))
    is_match = (bit_count(differing_bits) <= max_distance) & _has_all_bits(
        differing_bits, col("must_differ")
    )
    return (
        members.select("bucket", "must_differ", col("fingerprint").alias("a"))
        .join(members.select("bucket", col("fingerprint").alias("b")), "bucket")
        .filter((col("a") < col("b")) & is_match)
        .select("a", "b")
        .distinct()
    )


def _assign_components(corpus: Corpus, width: int, max_distance: int) -> DataFrame:
    """Return each row's `DOC_KEY` and `fingerprint`, plus `first`, the minimum key in its connected component."""
    if width < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"width must be at least 1 and max_distance from 0 to {_BITS - 1}"
        )

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, width) for text in iter_utf8(texts)], pa.int64()
        )

    rows = materialize(
        corpus.texts().select(*DOC_KEY, fingerprint_udf("text").alias("fingerprint"))
    )
    with ScratchSpace(rows.sparkSession) as scratch:
        scratch.limit_files_to(rows)
        distinct_fingerprints = scratch.save(
            rows.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY)).alias("own"), count("*").alias("rows")
            )
        )
        edges = scratch.save(
            find_similar_fingerprints(distinct_fingerprints, max_distance, scratch)
        )
        components = connected_components(edges, scratch).toDF("fingerprint", "leader")
        members = scratch.save(
            join_lookup(distinct_fingerprints, components, ["fingerprint"], "left")
            .filter((col("rows") > 1) | col("leader").isNotNull())
            .withColumn("leader", coalesce("leader", "fingerprint"))
        )
        min_keys = scratch.save(
            members.groupBy("leader").agg(F.min("own").alias("first"))
        )
        groups = materialize(
            join_lookup(members, min_keys, ["leader"]).select("fingerprint", "first")
        )
    return join_lookup(rows, groups, ["fingerprint"], "left").withColumn(
        "first", coalesce("first", struct(*DOC_KEY))
    )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    ASCII letters are lowercased and text is split on ASCII whitespace into shingles of `width` words, including
    repeated shingles. A shorter text is a single shingle. Null or blank text has fingerprint 0 and is matched like
    any other. Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is null
    only if every id in the component is null.

    Texts are never truncated, and a bit set in exactly half of the shingles is 0. Duplicate rows each get a result,
    empty input returns no rows, and other columns are ignored.
    """
    grouped = _assign_components(Corpus(docs), width, max_distance)
    return grouped.select(
        sort_key_to_id("doc").alias("doc_id"),
        "fingerprint",
        sort_key_to_id("first.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Exactly one row per group is kept, even if that row is duplicated. Null ids sort last, and ties between texts
    with the same id are broken by text hash. All columns are returned unchanged.
    """
    corpus = Corpus(docs)
    is_canonical = col("stays")
    grouped_by_key = _assign_components(corpus, width, max_distance).groupBy(
        *DOC_KEY, (struct(*DOC_KEY) == col("first")).alias("stays")
    )
    duplicate_keys = materialize(
        grouped_by_key.count().filter(~is_canonical | (col("count") > 1))
    )
    unique_rows = join_lookup(
        corpus.rows, duplicate_keys.select(DOC_KEY), DOC_KEY, "left_anti"
    )
    canonical_copies = join_lookup(
        corpus.rows,
        duplicate_keys.filter(is_canonical).select(DOC_KEY),
        DOC_KEY,
        "left_semi",
    )
    return corpus.finish(
        unique_rows.unionByName(canonical_copies.dropDuplicates(DOC_KEY))
    )
