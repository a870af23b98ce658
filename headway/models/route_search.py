"""Model selection for the route delay model across feature sets, penalties and MLlib model families.

The maximum delay is excluded from every feature set to prevent label leakage.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.times import parse_date
from headway.models.additive import AdditiveModel
from headway.models.features import Features
from headway.models.line import ols_slope, require_model
from headway.models.parallel import fit_in_parallel
from headway.models.route_model import (
    BASELINE_CATEGORICAL_FEATURES,
    COUNT_FEATURES,
    LABEL,
)
from headway.sources import filesystem
from headway.sources.workspace import cached, materialize

# Per-route estimates are shrunk toward 0, as if each route had this many extra rows with zero effect.
PRIOR_ROWS = 10

_HOUR_FEATURES = [f"hour_{hour}" for hour in range(24)]
_CALENDAR_FEATURES = ["route_offset", "weekend", *_HOUR_FEATURES]
_ALL_FEATURES = [*_CALENDAR_FEATURES, *COUNT_FEATURES, "route_alert_effect"]

# Each feature set extends the previous one.
FEATURE_SETS = {
    "calendar": _CALENDAR_FEATURES,
    "traffic": [*_CALENDAR_FEATURES, *COUNT_FEATURES],
    "route_sensitivity": _ALL_FEATURES,
}

# Estimator factory for each model family. For trees, the penalty is the minimum number of rows per leaf.
MODEL_FAMILIES: dict[str, Callable[[float], Estimator]] = {
    "ridge": lambda penalty: LinearRegression(regParam=penalty),
    "lasso": lambda penalty: LinearRegression(regParam=penalty, elasticNetParam=1.0),
    "forest": lambda penalty: RandomForestRegressor(
        minInstancesPerNode=int(penalty), numTrees=10, seed=0
    ),
}


@dataclass(frozen=True)
class ModelCandidate:
    """A combination of model family, feature set and penalty to evaluate."""

    family: str
    features: str
    penalty: float

    def pipeline(self) -> Pipeline:
        """Build a pipeline that selects this candidate's features from ``inputs`` and fits its estimator."""
        feature_indices = [
            _ALL_FEATURES.index(name) for name in FEATURE_SETS[self.features]
        ]
        slicer = VectorSlicer(
            inputCol="inputs", outputCol="features", indices=feature_indices
        )
        return Pipeline(
            stages=[
                slicer,
                MODEL_FAMILIES[self.family](self.penalty).setLabelCol(LABEL),
            ]
        )


DEFAULT_CANDIDATES = (
    *(
        ModelCandidate("ridge", features, penalty)
        for features in FEATURE_SETS
        for penalty in (0.1, 20.0)
    ),
    ModelCandidate("lasso", "route_sensitivity", 1.0),
    ModelCandidate("forest", "route_sensitivity", 20.0),
)


@dataclass(frozen=True)
class FittedCandidate:
    """A fitted candidate. Routes are encoded through the ``traits`` lookup table, so any cardinality is supported."""

    traits: DataFrame
    regressor: PipelineModel

    categories = BASELINE_CATEGORICAL_FEATURES
    numbers = ("event_hour", *COUNT_FEATURES)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions for imputed features as ``output_col``. Unseen routes are treated as average."""
        scored = self.regressor.transform(assemble_inputs(df, self.traits))
        return scored.select(*df.columns, F.col("prediction").alias(output_col))

    def save(self, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        self.traits.write.parquet(f"{path}/traits")
        self.regressor.save(f"{path}/regressor")


def load_route_model(spark: SparkSession, path: str) -> AdditiveModel | FittedCandidate:
    """Load the route model at ``path``, either a baseline or the best candidate from a search."""
    require_model(spark, path)
    if not filesystem.exists(spark, f"{path}/regressor"):
        return AdditiveModel.load(spark, path)
    return FittedCandidate(
        spark.read.parquet(f"{path}/traits"), PipelineModel.load(f"{path}/regressor")
    )


def add_prediction(
    model: AdditiveModel | FittedCandidate, df: DataFrame, output_col: str
) -> DataFrame:
    """Impute missing model inputs in ``df`` and add the prediction as ``output_col``."""
    return model.predict(Features(model.categories, model.numbers).fill(df), output_col)


def compute_route_stats(train_df: DataFrame) -> DataFrame:
    """Compute each route's offset from the global mean delay and its slope of delay against alert count."""
    shrinkage_weight = F.count("*") / (F.count("*") + PRIOR_ROWS)
    route_stats = train_df.groupBy("route_id").agg(
        shrinkage_weight.alias("trust"),
        F.avg(LABEL).alias("usual_delay"),
        F.avg("alerts_count").alias("usual_alerts"),
        (shrinkage_weight * ols_slope("alerts_count", LABEL)).alias("alert_slope"),
    )
    offset = F.col("trust") * (
        F.col("usual_delay") - train_df.agg(F.avg(LABEL)).scalar()
    )
    return materialize(
        route_stats.select(
            "route_id", offset.alias("route_offset"), "usual_alerts", "alert_slope"
        )
    )


def assemble_inputs(df: DataFrame, route_stats: DataFrame) -> DataFrame:
    """Add ``inputs``, the full feature vector from which each candidate selects its subset."""
    feature_exprs = {
        "route_offset": F.zeroifnull("route_offset"),
        "route_alert_effect": F.zeroifnull(
            F.col("alert_slope") * (F.col("alerts_count") - F.col("usual_alerts"))
        ),
        "weekend": (F.weekday(parse_date(F.col("event_date"))) >= 5).eqNullSafe(True),
        **{
            name: F.col("event_hour") == hour
            for hour, name in enumerate(_HOUR_FEATURES)
        },
        **{name: F.col(name) for name in COUNT_FEATURES},
    }
    vector = array_to_vector(
        F.array(*(feature_exprs[name].cast("double") for name in _ALL_FEATURES))
    )
    return df.join(route_stats, "route_id", "left").withColumn("inputs", vector)


def fit_candidate(candidate: ModelCandidate, train_df: DataFrame) -> FittedCandidate:
    """Fit ``candidate`` on imputed training data."""
    route_stats = compute_route_stats(train_df)
    with cached(
        assemble_inputs(train_df, route_stats).select("inputs", LABEL)
    ) as train_inputs:
        return FittedCandidate(route_stats, candidate.pipeline().fit(train_inputs))


def rank_candidates(
    candidates: Sequence[ModelCandidate], train_df: DataFrame, validation_df: DataFrame
) -> list[tuple[ModelCandidate, float]]:
    """Fit each candidate on ``train_df`` and return (candidate, validation MAE) pairs, best first."""
    route_stats = compute_route_stats(train_df)
    evaluator = RegressionEvaluator(labelCol=LABEL, metricName="mae")
    with (
        cached(
            assemble_inputs(train_df, route_stats).select("inputs", LABEL)
        ) as train_inputs,
        cached(
            assemble_inputs(validation_df, route_stats).select("inputs", LABEL)
        ) as validation_inputs,
    ):

        def evaluate_candidate(
            candidate: ModelCandidate,
        ) -> tuple[ModelCandidate, float]:
            return candidate, evaluator.evaluate(
                candidate.pipeline().fit(train_inputs).transform(validation_inputs)
            )

        return sorted(
            fit_in_parallel(train_df.sparkSession, evaluate_candidate, candidates),
            key=lambda result: result[1],
        )


def mean_absolute_error(
    model: AdditiveModel | FittedCandidate, df: DataFrame, fallback: float
) -> float:
    """Compute the MAE of ``model`` over all rows of ``df``, replacing null predictions with ``fallback``."""
    predicted = F.coalesce("predicted", F.lit(fallback))
    return (
        add_prediction(model, df, "predicted")
        .agg(F.avg(F.abs(F.col(LABEL) - predicted)))
        .first()[0]
    )
