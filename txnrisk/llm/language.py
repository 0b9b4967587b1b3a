"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams over its letters. Spherical k-means
fits several centroids per language to cover different scripts or styles. Texts too far from their nearest centroid
are rejected.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    when,
)

from txnrisk.llm.corpus import Corpus, draw
from txnrisk.llm.texts import to_code_points, iter_texts, hash_ngrams

NGRAM_ORDERS = range(1, 4)
UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 14
_DIMENSIONS = 1 << _HASH_BITS
_DISTANCE_STEPS = 1000
_KMEANS_ITERATIONS = 15


class LanguageModel(NamedTuple):
    """IDF weights per n-gram bucket, one `centroids` column per `languages` entry, and per-language rejection radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[str, float]


def _term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and their counts. Runs of non-letters are collapsed to a single space."""
    code_points = to_code_points(text)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    normalized = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    counts = np.zeros(_DIMENSIONS, np.int32)
    for hashes in hash_ngrams(normalized, NGRAM_ORDERS, _HASH_BITS):
        np.add.at(counts, hashes, np.int32(1))
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets]


def _tfidf_unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalized TF-IDF vector as (buckets, weights).

    Uses raw counts rather than sublinear TF scaling so that a text's dominant language outweighs foreign passages.
    """
    buckets, counts = _term_counts(text)
    weights = counts.astype(np.float32) * idf[buckets]
    return buckets, weights / (np.linalg.norm(weights) or 1)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for text in iter_texts(batch["text"]):
            doc_freqs[_term_counts(text)[0]] += 1
    yield pa.record_batch(
        [buckets := np.flatnonzero(doc_freqs), doc_freqs[buckets]], ["bucket", "texts"]
    )


def _compute_idf(train_docs: DataFrame, n_docs: int) -> np.ndarray:
    doc_freqs = np.zeros(_DIMENSIONS)
    partial_counts = train_docs.select("text").mapInArrow(
        _count_document_frequencies, "bucket long, texts long"
    )
    for bucket, doc_count in partial_counts.groupBy("bucket").sum("texts").collect():
        doc_freqs[bucket] = doc_count
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` unit centroids, initialized from the first `k` vectors. Expects unit `vectors` in random order."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.argmax(vectors @ centroids.T, axis=1)
        cluster_sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    return centroids


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int, max_rows: int
) -> list[tuple[str, np.ndarray]]:
    """Cluster each language in its own task. Texts are vectorized before the shuffle to bound the row size."""

    @arrow_udf("buckets binary, weights binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (_tfidf_unit_vector(text, idf) for text in iter_texts(texts))
        serialized = [
            (buckets.astype(np.uint16).tobytes(), weights.tobytes())
            for buckets, weights in vectors
        ]
        return pa.array(
            serialized, pa.struct([("buckets", pa.binary()), ("weights", pa.binary())])
        )

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = np.zeros((len(group), _DIMENSIONS), np.float32)
        for row in group.to_pylist():
            buckets = np.frombuffer(row["buckets"], np.uint16)
            vectors[row["rank"] - 1, buckets] = np.frombuffer(
                row["weights"], np.float32
            )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": [_spherical_k_means(vectors, k).tobytes()],
            }
        )

    lang_centroids = (
        sample.select(
            "lang", "draw", vectorize.asNondeterministic()("text").alias("vector")
        )
        .filter(octet_length("vector.buckets") > 0)
        .groupBy("lang", "vector")
        .agg(F.min("draw").alias("draw"))
        .select(
            "lang",
            "vector.*",
            row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("rank"),
        )
        .filter(col("rank") <= max_rows)
        .groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroids binary")
    )
    return [
        (lang, centroid)
        for lang, centroid_bytes in sorted(lang_centroids.collect())
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(
            -1, _DIMENSIONS
        )
    ]


def _find_nearest_language(model: LanguageModel, text_col: Column) -> Column:
    def predict(text: str) -> tuple[str, float, bool]:
        buckets, weights = _tfidf_unit_vector(text, model.idf)
        if not len(buckets) or not model.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ model.centroids[buckets]
        lang = model.languages[similarities.argmax()]
        similarity = min(1.0, float(similarities.max()))
        return lang, similarity, 1 - similarity > model.radii.get(lang, 1)

    @arrow_udf("lang string, cosine double, rejected boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        fields = [
            ("lang", pa.string()),
            ("cosine", pa.float64()),
            ("rejected", pa.bool_()),
        ]
        return pa.array(list(map(predict, iter_texts(texts))), pa.struct(fields))

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again when filtering on its result.
    return predict_batch.asNondeterministic()(text_col)


def _compute_rejection_radii(
    train_docs: DataFrame, model: LanguageModel, coverage: float
) -> dict[str, float]:
    """Return each language's `coverage` quantile of cosine distance over its correctly classified training texts."""
    histogram = (
        train_docs.select(
            "lang", _find_nearest_language(model, col("text")).alias("nearest")
        )
        .filter(col("nearest.lang") == col("lang"))
        .groupBy("lang", ceil((1 - col("nearest.cosine")) * _DISTANCE_STEPS))
        .count()
        .collect()
    )
    totals = Counter()
    cumulative_counts = Counter()
    radii = {}
    for lang, _, doc_count in histogram:
        totals[lang] += doc_count
    for lang, distance_bin, doc_count in sorted(histogram):
        cumulative_counts[lang] += doc_count
        if cumulative_counts[lang] >= coverage * totals[lang]:
            radii.setdefault(lang, distance_bin / _DISTANCE_STEPS)
    return radii


def train_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_fit_rows: int = 1000,
    coverage: float = 0.999,
) -> LanguageModel:
    """Train a language identifier using `lang` as the label. Rows with a null `lang` or `text` are ignored.

    Document frequencies and rejection radii are computed from all remaining rows; each radius covers the `coverage`
    fraction of a language's texts. Only the centroids are fitted on a deterministic, deduplicated sample of at most
    `max_fit_rows` texts per language. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    train_docs = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    lang_counts = dict(train_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(train_docs, sum(lang_counts.values()))
    rates = (
        when(col("lang") == lang, max_fit_rows / doc_count)
        for lang, doc_count in lang_counts.items()
    )
    sample = train_docs.withColumn("draw", draw("doc_id", "text")).filter(
        col("draw") < coalesce(*rates, lit(0.0))
    )
    lang_centroids = _fit_centroids(sample, idf, centroids_per_language, max_fit_rows)
    centroids = (
        np.array([centroid for _, centroid in lang_centroids], np.float32)
        .reshape(-1, _DIMENSIONS)
        .T.copy()
    )
    model = LanguageModel(idf, centroids, [lang for lang, _ in lang_centroids], {})
    return model._replace(radii=_compute_rejection_radii(train_docs, model, coverage))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_lang`, its cosine similarity as `score`, `rejected`, and the final prediction as `language`.

    A text outside the radius of its nearest language is rejected, and its `language` is "und". If the text is null
    or has no letters, or the model is empty, both language columns are "und" and the score is 0. Ties are broken by
    language name in ascending order.

    Each row is classified independently on its full text, even if its id is null or duplicated. Empty input produces
    empty output. Other columns pass through unless an output column has the same name.
    """
    corpus = Corpus(docs)
    prediction = col("nearest")
    return corpus.finish(
        corpus.rows.withColumn(
            "nearest", _find_nearest_language(model, corpus["text"])
        ),
        nearest_lang=prediction.lang,
        score=prediction.cosine,
        rejected=prediction.rejected,
        language=when(prediction.rejected, UNDETERMINED).otherwise(prediction.lang),
    )
