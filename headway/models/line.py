"""Simple linear regression by ordinary least squares (OLS), fitted globally or per group in one aggregation."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.operators.merging import join_summary
from headway.schemas import DOUBLE, LONG, record
from headway.sources import filesystem
from headway.sources.workspace import create_small_dataframe

LINEAR_MODEL_SCHEMA = record(rows_seen=LONG, slope=DOUBLE, intercept=DOUBLE)


@dataclass(frozen=True)
class Line:
    """A fitted regression line and its training row count."""

    rows_seen: int
    slope: float
    intercept: float

    def at(self, x: str) -> Column:
        """Return the prediction for column ``x``."""
        return self.intercept + self.slope * F.col(x)

    def mean_absolute_error(self, df: DataFrame, x: str, y: str) -> float:
        """Compute the mean absolute error of the predictions against ``y``."""
        return df.agg(F.avg(F.abs(F.col(y) - self.at(x)))).first()[0]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return create_small_dataframe(spark, [astuple(self)], LINEAR_MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing model."""
        self.to_frame(spark).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Line":
        """Load the model saved at ``path``."""
        return cls(*read_model(spark, path, LINEAR_MODEL_SCHEMA).first())


def require_model(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if there is no saved model at ``path``."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no saved model at {path}; train one first")


def read_model(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved model table and validate that its column names match ``schema``."""
    require_model(spark, path)
    table = spark.read.parquet(path)
    if table.columns != schema.names:
        raise ValueError(
            f"{path} holds another kind of model, with the columns {table.columns}"
        )
    return table


def ols_slope(x: str, y: str) -> Column:
    """Return an aggregate expression for the OLS slope of ``y`` on ``x``, which is 0 if ``x`` is constant."""
    feature = F.col(x).cast("double")
    return F.when(F.min(feature) < F.max(feature), F.regr_slope(y, feature)).otherwise(
        0.0
    )


def fit_ols_by_group(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` per group of ``keys``. If ``x`` is constant, the model predicts the mean of ``y``."""
    slope = ols_slope(x, y)
    intercept = F.avg(y) - slope * F.avg(x)
    models_df = (
        df.groupBy(*keys)
        .agg(F.count("*"), slope, intercept)
        .toDF(*keys, *LINEAR_MODEL_SCHEMA.names)
    )
    return models_df.filter(F.col("rows_seen") > 0)


def fit_ols(df: DataFrame, x: str, y: str) -> Line | None:
    """Regress ``y`` on ``x`` over all rows, or return None if ``df`` is empty."""
    model_row = fit_ols_by_group(df, x, y).first()
    return Line(*model_row) if model_row else None


def fit_ols_by_group_with_mae(
    df: DataFrame, x: str, y: str, keys: Sequence[str]
) -> DataFrame:
    """Run `fit_ols_by_group` and add ``mae``, the mean absolute error of each model on its own group."""
    error = F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x))
    return (
        join_summary(df, fit_ols_by_group(df, x, y, keys), keys)
        .groupBy(*keys, *LINEAR_MODEL_SCHEMA.names)
        .agg(F.avg(F.abs(error)).alias("mae"))
    )
