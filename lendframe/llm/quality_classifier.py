"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel as an inner
product. Fitting then needs only sums over rows, which each partition computes independently. Every
labelled row is used, and the driver collects only a small matrix and a histogram at any data size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lendframe.llm.document_statistics import STATISTIC_NAMES
from lendframe.operators.joins import lookup_join, summarize
from lendframe.session import get_max_task_rows
from lendframe.sources.scratch import materialize

_NUM_STATISTICS = len(STATISTIC_NAMES)
# Floor on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.05
# For calibration, ridge scores are clipped to [-1, 2] and grouped into bins of width 0.001.
_SCORE_BIN_SQL = "floor(1000 * least(greatest(score, -1), 2))"


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner product approximates ``exp(-|(x - y) / scale|² / 2)``."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scale: np.ndarray, n_frequencies: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            np.random.default_rng(seed).normal(size=(len(scale), n_frequencies))
            / scale[:, None]
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept ``base_rate`` and ``knots`` that map scores to probabilities."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.base_rate + self.features(statistics) @ self.weights

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_scores(statistics), *self.knots) * statistics.any(
            axis=1
        )


def fit_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 5.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``statistics`` of every ``doc_id`` with ``quality`` 0 or 1 in ``labels``.

    The kernel ``bandwidth`` is measured in standard deviations. Calibration uses leave-one-out
    scores, which ridge regression provides in closed form.

    Null ids and labels, labels without a matching document, and texts without words are ignored.
    Conflicting labels for a document are averaged, and duplicate documents are each counted. With
    only one class, the model always predicts that class; with no labels, it predicts 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS label").filter(
        "label IN (0, 1)"
    )
    non_empty_df = statistics_df.select("doc_id", "statistics").filter(
        "statistics[0] > 0"
    )
    train_df = lookup_join(
        non_empty_df,
        summarize(valid_labels, ["doc_id"], label="avg(label)"),
        ["doc_id"],
        "inner",
    )
    train_df = materialize(train_df.drop("doc_id"))
    stddev_exprs = (
        f"greatest(stddev_pop(statistics[{i}]), {_MIN_STDDEV}D)"
        for i in range(_NUM_STATISTICS)
    )
    n_rows, base_rate, *stddevs = train_df.selectExpr(
        "count(*)", "avg(label)", *stddev_exprs
    ).first()
    features = FourierFeatures.draw(bandwidth * np.array(stddevs), n_frequencies, seed)
    if not n_rows:
        return QualityModel(
            features, 0.5, np.zeros(2 * n_frequencies), (np.array([0.5]),) * 2
        )

    # Coalesce small partitions, since each one emits partial sums as large as thousands of rows.
    train_df = train_df.coalesce(
        n_rows // get_max_task_rows(statistics_df.sparkSession) + 1
    )
    gram, moments = _normal_equations(train_df, features, base_rate)
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = inverse @ moments

    def compute_loo_scores(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        feature_matrix = features(statistics)
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        return label - (label - base_rate - feature_matrix @ weights) / (1 - leverage)

    scored_df = train_df.select(
        _apply_statistics_udf(compute_loo_scores, "label").alias("score"), "label"
    )
    return QualityModel(
        features,
        base_rate,
        weights,
        fit_isotonic_knots(_collect_score_histogram(scored_df)),
    )


def score_quality(
    statistics_df: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Add the probability that each row is high quality, based only on its ``statistics``.

    Identical texts get the same score, and texts that are null or have no words score 0. An
    existing ``output`` column is overwritten, other columns pass through, and empty input returns
    an empty DataFrame.
    """
    return statistics_df.withColumn(output, _apply_statistics_udf(model.probabilities))


def fit_isotonic_knots(
    bins: Iterable[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (count, score sum, label sum) bins sorted by score.

    Returns the mean score and mean label of each pool, both monotonically increasing.
    """
    pools: list[np.ndarray] = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the vector ``X.T @ y``, with centered labels ``y``."""
    size = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            feature_matrix = features(_to_matrix(batch["statistics"]))
            augmented = np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - base_rate]
            )
            products += augmented.T @ augmented
        row, column = np.triu_indices(size)
        yield pa.record_batch(
            {"row": row, "column": column, "product": products[row, column]}
        )

    partial_sums = train_df.mapInArrow(
        sum_partition, "row long, column long, product double"
    )
    totals = summarize(
        partial_sums, ["row", "column"], product="sum(product)"
    ).toArrow()
    row, column, product = (values.to_numpy() for values in totals.columns)
    products = np.zeros((size, size))
    products[row, column] = products[column, row] = product
    return products[:-1, :-1], products[:-1, -1]


def _collect_score_histogram(scored_df: DataFrame) -> list[tuple[int, float, float]]:
    aggregations = {"n": "count(*)", "scores": "sum(score)", "labels": "sum(label)"}
    bins = summarize(
        scored_df.selectExpr("*", f"{_SCORE_BIN_SQL} AS step"), ["step"], **aggregations
    )
    return [row[1:] for row in sorted(bins.collect())]


def _apply_statistics_udf(func: Callable[..., np.ndarray], *extra_cols: str) -> Column:
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            func(_to_matrix(columns[0]), *(column.to_numpy() for column in columns[1:]))
        )

    return arrow_udf(apply_to_batch, "double").asNondeterministic()(
        "statistics", *extra_cols
    )


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
