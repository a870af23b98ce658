"""Least-squares regression on numeric and high-cardinality categorical features, such as routes or stations.

MLlib would encode every level in one vector, and solves exactly only up to 4,096 features. Here the
largest category is absorbed (the Frisch-Waugh-Lovell theorem), and its effects stay in a DataFrame. The rows are
aggregated once, and the equations for the other terms are solved on those aggregates by enlarged conjugate
gradients: each pass splits the gradient into `PARTS` directions and takes their best combination with recent
steps. No matrix of all levels is ever materialized, and with up to `PARTS` levels the first pass is exact.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.columns import quoted_col
from headway.models.line import read_model
from headway.schemas import DOUBLE, TEXT, record
from headway.sources.workspace import ScratchTables, create_small_dataframe, spool

PARTS = 96
REMEMBERED_STEPS = 8

# A direction that retains less than this fraction of its variance is treated as collinear and gets zero weight.
COLLINEAR_SHARE = 1e-10

# The fit has converged when a step can explain no more than this fraction of the label's variance.
CONVERGED_SHARE = 1e-22

# Single-level placeholder category for models with no categorical features.
INTERCEPT = "(intercept)"

# Every term has a row with a null level, whose coefficient is the slope if numeric and null if categorical.
COEFFICIENT = record(term=TEXT, level=TEXT, coefficient=DOUBLE)


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model with one effect per categorical level and one slope per numeric feature."""

    categories: Sequence[str]
    effects: DataFrame
    slopes: Mapping[str, float]

    @property
    def numbers(self) -> list[str]:
        """The names of the numeric features."""
        return list(self.slopes)

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the prediction as column ``output``; it is null for levels not seen in training."""
        scored = rows.withColumn(
            output,
            sum(
                (slope * quoted_col(name) for name, slope in self.slopes.items()),
                F.lit(0.0),
            ),
        )
        level_col = f"{output}_level"
        effect_col = f"{output}_effect"
        for name in self.categories or [INTERCEPT]:
            effects = (
                self.effects.filter(F.col("term") == name)
                .select("level", "coefficient")
                .toDF(level_col, effect_col)
            )
            joined = scored.join(effects, _level(name) == F.col(level_col), "left")
            scored = joined.withColumn(output, F.col(output) + F.col(effect_col)).drop(
                level_col, effect_col
            )
        return scored

    def save(self, path: str) -> None:
        """Write the model to ``path`` as a single coefficient table, overwriting any existing model."""
        terms = [
            (name, None, self.slopes.get(name))
            for name in (*(self.categories or [INTERCEPT]), *self.slopes)
        ]
        table = self.effects.unionByName(
            create_small_dataframe(self.effects.sparkSession, terms, COEFFICIENT)
        )
        table.hint("rebalance").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the model saved at ``path``."""
        table = read_model(spark, path, COEFFICIENT)
        is_term = F.col("level").isNull()
        terms = dict(
            sorted(table.filter(is_term).select("term", "coefficient").collect())
        )
        slopes = {term: slope for term, slope in terms.items() if slope is not None}
        if len(slopes) == len(terms):
            raise ValueError(
                f"The model at {path} does not list its categories; train it again"
            )
        return cls(
            [term for term in terms if term not in (*slopes, INTERCEPT)],
            table.filter(~is_term),
            slopes,
        )

    @classmethod
    def untrained(
        cls, spark: SparkSession, categories: Sequence[str], numbers: Sequence[str]
    ) -> "AdditiveModel":
        """Create an untrained model. It has no levels, so all its predictions are null."""
        return cls(
            categories,
            create_small_dataframe(spark, [], COEFFICIENT),
            dict.fromkeys(numbers, 0.0),
        )


def fit_additive(
    rows: DataFrame, label: str, categories: Sequence[str], numbers: Sequence[str] = ()
) -> AdditiveModel | None:
    """Fit an unregularized least-squares model of ``label``, or return None if the input is empty.

    The first of ``categories`` should have the highest cardinality; its effects include the intercept. The levels
    of the others are collected to the driver, at a few kilobytes each. Values must not be null. ``rows`` is
    scanned three times, so cache it if it is expensive to compute.
    """
    terms = categories or [INTERCEPT]
    with ScratchTables() as scratch:
        group_stats = scratch.store(
            _aggregate_group_means(rows, terms, [*numbers, label])
        )
        keys = (
            group_stats.filter(F.col("weight") > 0)
            .select(F.explode_outer("mix.key"))
            .distinct()
            .toArrow()
            .column(0)
        )
        if not len(keys):
            return None
        keys = keys.drop_null().sort().combine_chunks()
        solution = _solve_coefficients(group_stats, keys, len(numbers))
        slopes = solution[len(keys) :].tolist()
        absorbed_effects = spool(
            _compute_absorbed_effects(group_stats, keys, solution[: len(keys)], slopes)
        )
    term_levels = (key.split(":", 1) for key in keys.to_pylist())
    other_effects = [
        (terms[int(term_index)], level, float(solution[i]))
        for i, (term_index, level) in enumerate(term_levels)
    ]
    effects = create_small_dataframe(
        rows.sparkSession, other_effects, COEFFICIENT
    ).union(absorbed_effects.select(F.lit(terms[0]), "*"))
    return AdditiveModel(categories, effects, dict(zip(numbers, slopes, strict=True)))


def _level(category: str) -> Column:
    return F.lit("") if category == INTERCEPT else quoted_col(category).cast("string")


def _aggregate_group_means(
    rows: DataFrame, categories: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by absorbed ``level``, and separately by each combination of the other categories' levels.

    Each group has the ``means`` of the numeric columns and the counts of non-absorbed levels in ``mix``. Its
    ``weight`` is its row count, negated for absorbed levels. The weighted outer products sum to the scatter
    matrix within absorbed levels, except for the numeric block, which comes from ``covariances``.
    """
    term_cols = [f"term_{i}" for i in range(1, len(categories))]
    value_cols = [f"value_{i}" for i in range(len(numeric_cols))]
    df = rows.select(
        *map(_level, categories),
        *(quoted_col(name).cast("double") for name in numeric_cols),
    )
    df = df.toDF("level", *term_cols, *value_cols)
    count = F.count("*")
    means = F.array(*map(F.avg, value_cols)).alias("means")
    keys = F.array(
        *(F.concat(F.lit(f"{i}:"), term) for i, term in enumerate(term_cols, 1))
    ).cast("array<string>")

    cell_key_counts = F.transform(
        keys, lambda key: F.struct(key.alias("key"), F.col("weight").alias("count"))
    )
    cell_stats = (
        df.groupBy(*term_cols)
        .agg(count.alias("weight"), means)
        .withColumn("mix", cell_key_counts)
        .drop(*term_cols)
    )
    covariances = F.array(
        *(
            F.covar_pop(*sorted((left, right)))
            for left in value_cols
            for right in value_cols
        )
    )
    absorbed_stats = df.groupBy("level").agg(
        (-count).alias("weight"), means, covariances.alias("covariances")
    )
    key_counts = (
        df.select("level", F.explode(keys).alias("key")).groupBy("level", "key").count()
    )
    key_counts = key_counts.groupBy("level").agg(
        F.collect_list(F.struct("key", "count")).alias("mix")
    )
    return absorbed_stats.join(key_counts, "level", "left").unionByName(
        cell_stats, allowMissingColumns=True
    )


def _solve_coefficients(
    group_stats: DataFrame, keys: pa.Array, numbers: int
) -> np.ndarray:
    """Solve for the effects of the levels in ``keys``, followed by the slopes. Each slope gets its own block."""
    block_ids = np.append(
        np.arange(len(keys)) * PARTS // max(len(keys), 1), PARTS + np.arange(numbers)
    )
    block_mask = block_ids[:, None] == np.unique(block_ids)
    solution = np.zeros(len(block_ids))
    history = deque(maxlen=REMEMBERED_STEPS)
    directions = block_mask.astype(float)
    products, residual, scale, variance = _compute_scatter_products(
        group_stats, keys, directions
    )
    while True:
        basis = np.column_stack([directions, *(step for step, _ in history)])
        products = np.column_stack(
            [products, *(step_product for _, step_product in history)]
        )
        basis_weights = _solve_normal_equations(
            basis.T @ products, basis.T @ residual, scale @ basis**2
        )
        step, step_product = basis @ basis_weights, products @ basis_weights
        gain = step @ residual
        solution = solution + step
        residual = residual - step_product
        gradient = residual / np.where(scale > 0, scale, 1.0)
        if not min(gain, gradient @ residual) > CONVERGED_SHARE * variance:
            return solution
        history.append((step, step_product))
        directions = block_mask * gradient[:, None]
        products = _compute_scatter_products(group_stats, keys, directions)[0]


def _compute_scatter_products(
    group_stats: DataFrame, keys: pa.Array, directions: np.ndarray
) -> tuple:
    """Compute the within-group ``X'X @ directions`` and ``X'y``, and the feature and label scales, in one pass."""
    num_levels = len(keys)
    size = len(directions) + 1
    width = directions.shape[1] + 1
    basis = np.zeros((size, width), order="F")
    basis[:-1, :-1], basis[-1, -1] = directions, 1.0

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, width + 1))
        for batch in batches:
            weights = batch["weight"].to_numpy()
            key_counts = batch["mix"].flatten()
            row_indices = batch["mix"].value_parent_indices().to_numpy()
            key_indices = pc.index_in(key_counts.field("key"), keys)
            key_indices = key_indices.to_numpy()
            fractions = (
                key_counts.field("count").to_numpy() / np.abs(weights)[row_indices]
            )
            means = batch["means"].flatten().to_numpy().reshape(len(batch), -1)
            for column, direction in enumerate(basis.T):
                level_projection = np.bincount(
                    row_indices, fractions * direction[key_indices], len(batch)
                )
                projection = level_projection + means @ direction[num_levels:]
                sums[:num_levels, column] += np.bincount(
                    key_indices,
                    fractions * (weights * projection)[row_indices],
                    num_levels,
                )
                sums[num_levels:, column] += weights * level_projection @ means
            group_sizes = -weights[weights < 0]
            covariances = (
                batch["covariances"]
                .flatten()
                .to_numpy()
                .reshape(len(group_sizes), size - num_levels, size - num_levels)
            )
            within_scatter = np.tensordot(group_sizes, covariances, 1)
            sums[num_levels:, :-1] += within_scatter @ basis[num_levels:]
            sums[:num_levels, -1] += np.bincount(
                key_indices, np.maximum(weights, 0)[row_indices], num_levels
            )
            # Floor the scale using the squared means, so a feature that is constant within groups stays negligible.
            sums[num_levels:, -1] += (
                within_scatter.diagonal() + 1e-8 * group_sizes @ means[weights < 0] ** 2
            )
        yield pa.record_batch(
            {"position": np.flatnonzero(sums), "value": sums[sums != 0]}
        )

    partial_sums = group_stats.drop("level").mapInArrow(
        accumulate, "position long, value double"
    )
    totals = (
        partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.bincount(
        totals["position"].to_numpy(), totals["value"].to_numpy(), size * (width + 1)
    ).reshape(size, -1)
    return sums[:-1, :-2], sums[:-1, -2], sums[:-1, -1], sums[-1, -1]


def _solve_normal_equations(
    gram: np.ndarray, target: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve the normal equations, ignoring collinear directions."""
    norms = np.sqrt(np.where(scale > 0, scale, 1.0))
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    above_cutoff = eigvals > COLLINEAR_SHARE
    return (
        eigvecs[:, above_cutoff]
        @ (eigvecs[:, above_cutoff].T @ (target / norms) / eigvals[above_cutoff])
        / norms
    )


def _compute_absorbed_effects(
    group_stats: DataFrame, keys: pa.Array, effects: np.ndarray, slopes: Sequence[float]
) -> DataFrame:
    """Compute the effect of each absorbed ``level`` as its mean label minus the contribution of the other terms."""
    effects_df = group_stats.sparkSession.createDataFrame(
        pa.table({"key": keys, "effect": effects})
    )
    means = F.col("means")
    residual = means[len(slopes)] - sum(
        slope * means[i] for i, slope in enumerate(slopes)
    )
    key_counts = group_stats.filter(F.col("weight") < 0).select(
        "level", "weight", residual.alias("rest"), F.inline_outer("mix")
    )
    mean_effect = F.zeroifnull(
        F.sum(F.col("effect") * F.col("count") / -F.col("weight"))
    )
    return (
        key_counts.join(effects_df, "key", "left")
        .groupBy("level")
        .agg((F.max("rest") - mean_effect).alias("coefficient"))
    )
