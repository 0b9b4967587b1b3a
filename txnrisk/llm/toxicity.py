"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark counts n-grams across all labelled texts. Every discriminative n-gram becomes a feature whose value is its
level (quantized log count) times its log-count ratio. A class-balanced logistic regression is fitted on these
features. The sparse training rows stay on the executors, and model size is bounded by the number of hash buckets.
"""

import operator
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, log, when

from txnrisk.llm.corpus import Corpus, distinct_rows, draw, with_labels
from txnrisk.llm.texts import to_code_points, iter_texts, hash_ngrams
from txnrisk.scratch import ScratchSpace
from txnrisk.session import core_count

NGRAM_ORDERS = range(3, 7)
THRESHOLD = 0.5

_HASH_BITS = 21
# Sentinel bucket outside the n-gram hash range, added to every text to count documents.
_DOC_COUNT_BUCKET = 1 << _HASH_BITS
# Per class and bucket: document frequency (`once`), documents with multiple occurrences (`again`), and sum of levels.
_COUNT_COLUMNS = [
    f"{label}_{stat}"
    for label in ("benign", "toxic")
    for stat in ("once", "again", "levels")
]
_LEVELS_PER_DOUBLING = 4
# G-test critical value at p = 0.001.
_MIN_G_STATISTIC = 10.83
_BIAS_PENALTY = 0.01
_LBFGS_HISTORY_SIZE = 20
# Convergence tolerance: stop when the total loss reduction over the L-BFGS history falls below this.
_MIN_IMPROVEMENT = 1e-3
# Multiples of a power of two sum exactly in floating point, so the fit does not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-26


class ToxicityModel(NamedTuple):
    """The hash `buckets` of the selected n-grams, their `weights` in log-odds per level, and the `bias`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _extract_ngrams(text: str) -> Iterator[np.ndarray]:
    return hash_ngrams(to_code_points(text), NGRAM_ORDERS, _HASH_BITS)


def _log_quantize(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to log-scale levels. Integer levels make sums independent of aggregation order."""
    return np.rint(_LEVELS_PER_DOUBLING * np.log2(1 + counts, dtype=np.float32)).astype(
        np.uint8
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bucket_stats = np.zeros((2, 3, _DOC_COUNT_BUCKET + 1), np.int32)
    for batch in batches:
        for label, text in zip(batch["label"].to_numpy(), iter_texts(batch["text"])):
            hashes = np.concatenate(
                [[_DOC_COUNT_BUCKET], *_extract_ngrams(text)], dtype=np.int32
            )
            buckets, counts = np.unique(hashes, return_counts=True)
            doc_freq, repeat_doc_freq, level_sums = bucket_stats[label]
            doc_freq[buckets] += 1
            repeat_doc_freq[buckets[counts > 1]] += 1
            level_sums[buckets] += _log_quantize(counts)
    columns = bucket_stats.reshape(len(_COUNT_COLUMNS), -1)
    for nonempty_buckets in np.array_split(np.flatnonzero(columns.any(axis=0)), 8):
        yield pa.record_batch(
            [nonempty_buckets, *columns[:, nonempty_buckets]],
            ["bucket", *_COUNT_COLUMNS],
        )


def _g_statistic(stat: str, n_benign: int, n_toxic: int) -> Column:
    """Return the G statistic for the null hypothesis that `stat` has the same rate in toxic and benign texts."""

    def log_likelihood(n_matches: Column, n_docs: int) -> Column:
        return sum(
            when(count > 0, count * log(count / n_docs)).otherwise(0.0)
            for count in (n_matches, n_docs - n_matches)
        )

    benign = col(f"benign_{stat}")
    toxic = col(f"toxic_{stat}")
    alt_log_likelihood = log_likelihood(benign, n_benign) + log_likelihood(
        toxic, n_toxic
    )
    return 2 * (alt_log_likelihood - log_likelihood(benign + toxic, n_benign + n_toxic))


def _select_ngram_features(
    ngrams: DataFrame, class_sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significant under the G-test, and their smoothed log-count ratios."""
    benign = col("benign_levels") + _LEVELS_PER_DOUBLING
    toxic = col("toxic_levels") + _LEVELS_PER_DOUBLING
    benign_total, toxic_total = ngrams.select(F.sum(benign), F.sum(toxic)).first()
    selected = (
        ngrams.withColumn(
            "evidence",
            greatest(
                _g_statistic("once", *class_sizes), _g_statistic("again", *class_sizes)
            ),
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .select(
            "bucket",
            (log(toxic / toxic_total) - log(benign / benign_total)).alias("ratio"),
        )
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _make_featurizer(
    buckets: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps a text to a sparse vector: indices into `buckets` and their levels."""
    bucket_to_feature = np.full(
        _DOC_COUNT_BUCKET, len(buckets), np.min_scalar_type(len(buckets))
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))

    def featurize(text: str) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate(
            [bucket_to_feature.take(hashes) for hashes in _extract_ngrams(text)]
        )
        indices, counts = np.unique(
            features[features < len(buckets)].astype(np.int32), return_counts=True
        )
        return indices, _log_quantize(counts)

    return featurize


def _sampling_fraction(class_sizes: tuple[int, int], max_rows: int) -> Column:
    """Return the sampling fraction for a row's class. Each gets half of `max_rows` plus the other's unused quota."""
    quota = max(max_rows / 2, max_rows - min(class_sizes))
    return lit([min(1.0, quota / size) for size in class_sizes])[col("label")]


def _sample_training_rows(
    labelled: DataFrame,
    buckets: np.ndarray,
    fraction: Column,
    max_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample labelled texts, returning each one's `label` with its `features` and `levels` as packed arrays."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        featurize = _make_featurizer(buckets)
        for batch in batches:
            vectors = [featurize(text) for text in iter_texts(batch["text"])]
            packed = (
                pa.array([vector[i].tobytes() for vector in vectors], pa.binary())
                for i in range(2)
            )
            yield pa.record_batch(
                [batch["draw"], batch["label"], *packed],
                ["draw", "label", "features", "levels"],
            )

    sampled = labelled.withColumn("draw", draw("label", "text") / fraction).filter(
        col("draw") < 1
    )
    rows = scratch.save(
        sampled.mapInArrow(
            featurize_batches, "draw double, label int, features binary, levels binary"
        )
    )
    cutoff = (
        rows.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return rows.filter(col("draw") <= lit(cutoff)).drop("draw")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_gradient_and_loss(
    rows: Iterable[tuple], weights: np.ndarray, balance: dict[int, float]
) -> Iterator[np.ndarray]:
    """Yield one array summed over `rows`: the per-level weight gradients, the bias gradient, then the log loss."""
    sums = np.zeros(len(weights) + 1)
    bias = weights[-1]
    for label, packed_features, packed_levels in rows:
        features = np.frombuffer(packed_features, np.int32).astype(np.intp)
        levels = np.frombuffer(packed_levels, np.uint8).astype(float)
        sign = 1 - 2 * label
        loss = np.logaddexp(0, sign * ((weights.take(features) * levels).sum() + bias))
        logit_gradient = (
            round(-sign * balance[label] * np.expm1(-loss) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        np.add.at(sums, features, logit_gradient * levels)
        sums[-2] += logit_gradient
        sums[-1] += (
            round(balance[label] * loss / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        )
    yield sums


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian using the L-BFGS two-loop recursion.

    `history` holds the (parameter delta, gradient delta) pairs of previous iterations.
    """
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Find the minimizer of a strictly convex `objective` with L-BFGS. `objective` returns (value, gradient)."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while losses[0] - loss >= _MIN_IMPROVEMENT:
        step = _quasi_newton_step(gradient, history)
        while gradient @ step > _QUANTIZATION_STEP:
            next_loss, next_gradient = objective(params - step)
            if next_loss <= loss - 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        history.append(
            (step.astype(np.float32), (gradient - next_gradient).astype(np.float32))
        )
        losses.append(loss)
        params = params - step
        loss = next_loss
        gradient = next_gradient
    return params


def _fit_logistic(sample: DataFrame, scales: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a class-balanced L2 logistic regression on levels times `scales`. Return per-level weights, bias last."""
    class_sizes = dict(sample.groupBy("label").count().collect())
    class_weights = {
        label: sum(class_sizes.values()) / 2 / size
        for label, size in class_sizes.items()
    }
    penalties, scales = np.append(
        np.full(len(scales), penalty), _BIAS_PENALTY
    ), np.append(scales, 1.0)
    rows = (
        sample.repartition(core_count(sample.sparkSession))
        .rdd.map(tuple)
        .persist(StorageLevel.DISK_ONLY)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partition_sums = rows.mapPartitions(
            partial(
                _compute_gradient_and_loss,
                weights=weights * scales,
                balance=class_weights,
            )
        )
        sums = partition_sums.treeReduce(
            operator.add, depth=1 if rows.getNumPartitions() <= 8 else 3
        )
        return (
            sums[-1] + penalties @ weights**2 / 2,
            sums[:-1] * scales + penalties * weights,
        )

    try:
        return (
            _minimize(objective, len(scales)) * scales
            if class_sizes
            else np.zeros(len(scales))
        )
    finally:
        rows.unpersist()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 10_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`); other and null labels are ignored.

    Counts and ratios use all labelled documents. Every statistically significant n-gram gets a weight, so n-grams
    from a cluster of similar texts cannot displace others. Rows are deduplicated by label and text. Only the
    regression is fitted on a sample: deterministic, at most `max_fit_rows` rows, and stratified so that a rare class
    is represented. If no n-gram is significant, for example with no labels or a single class, every text scores the
    smoothed fraction of toxic labels.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        raw_labelled = with_labels(
            docs.select("doc_id", "text"), labels, "toxic", scratch
        )
        labelled = distinct_rows(raw_labelled.select("label", "text"), scratch)
        bucket_stats = scratch.save(
            labelled.mapInArrow(
                _count_ngrams,
                ", ".join(["bucket long", *(f"{name} int" for name in _COUNT_COLUMNS)]),
            )
            .groupBy("bucket")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        is_ngram = col("bucket") < _DOC_COUNT_BUCKET
        n_benign, n_toxic = bucket_stats.filter(~is_ngram).select(
            "benign_once", "toxic_once"
        ).first() or (0, 0)
        buckets, ratios = _select_ngram_features(
            bucket_stats.filter(is_ngram), (n_benign, n_toxic)
        )
        if not len(buckets):
            return ToxicityModel(
                buckets, np.zeros(0), float(np.log((n_toxic + 1) / (n_benign + 2)))
            )
        sample = _sample_training_rows(
            labelled,
            buckets,
            _sampling_fraction((n_benign, n_toxic), max_fit_rows),
            max_fit_rows,
            scratch,
        )
        weights = _fit_logistic(sample, ratios / _LEVELS_PER_DOUBLING, penalty)
    return ToxicityModel(buckets, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, and `predicted`, which is 1 when the score is at least 0.5.

    Null or empty text has no n-grams and is scored from the model's bias alone.

    Each row is scored independently on its full text, even if its id is null or duplicated. Empty input returns no
    rows, and other columns pass through unless overwritten by an output column of the same name.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        featurize = _make_featurizer(model.buckets)
        weighted_sums = [
            (model.weights.take(features) * levels).sum()
            for features, levels in map(featurize, iter_texts(texts))
        ]
        return pa.array(_sigmoid(np.array(weighted_sums) + model.bias))

    corpus = Corpus(docs)
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    scored = corpus.rows.withColumn(
        "score", score_udf.asNondeterministic()(corpus["text"])
    )
    return corpus.finish(
        scored, score=col("score"), predicted=(col("score") >= THRESHOLD).cast("int")
    )
