"""Feature selection and preprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from headway.functions.columns import is_finite, full_match, quoted_col
from headway.functions.csv_fields import parse_decimal, parse_integer


@dataclass(frozen=True)
class Features:
    """A model's categorical features (``categories``, one effect per level) and numeric features (``numbers``)."""

    categories: Sequence[str]
    numbers: Sequence[str]

    @classmethod
    def choose(
        cls, df: DataFrame, label: str, columns: Sequence[str] | None = None
    ) -> "Features":
        """Select ``columns`` as features, by default all except ``label``. Non-numeric columns are categorical."""
        columns = (
            [name for name in df.columns if name != label]
            if columns is None
            else list(dict.fromkeys(columns))
        )
        if label in columns:
            raise ValueError(f"The label {label} cannot be a feature")
        _require_columns(df, [*columns, label])
        numeric_cols = [
            name
            for name in columns
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        return cls([name for name in columns if name not in numeric_cols], numeric_cols)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute 0 for null or non-finite numeric values and "0" for null categorical values.

        Numeric features stored as strings are parsed, and unparseable values become null.
        """
        _require_columns(df, [*self.categories, *self.numbers])
        filled = {
            name: F.coalesce(quoted_col(name).cast("string"), F.lit("0"))
            for name in self.categories
        }
        for name in self.numbers:
            if isinstance(df.schema[name].dataType, NumericType):
                filled[name] = F.when(
                    is_finite(quoted_col(name)), quoted_col(name)
                ).otherwise(0)
            else:
                filled[name] = parse_decimal(
                    F.coalesce(quoted_col(name).cast("string"), F.lit("0"))
                )
        return df.withColumns(filled)

    def vector(self) -> Column:
        """Assemble the numeric features into an array of doubles."""
        return F.array(*(quoted_col(name).cast("double") for name in self.numbers))


def infer_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the string ``columns`` to long, or else double, if all its non-null values parse as that type."""

    def infer_narrowest_type(text: Column) -> Column:
        fits_long = text.isNull() | parse_integer(text).isNotNull()
        fits_double = (
            fits_long
            | parse_decimal(text).isNotNull()
            | full_match(text, "[+-]?[Ii]nf(?:inity)?")
        )
        return (
            F.when(F.count_if(~fits_long) == 0, "long")
            .when(F.every(fits_double), "double")
            .otherwise("string")
        )

    types = (
        df.agg(*(infer_narrowest_type(quoted_col(name)) for name in columns)).first()
        if columns
        else ()
    )
    return df.withColumns(
        {
            name: quoted_col(name).try_cast(dtype)
            for name, dtype in zip(columns, types, strict=True)
        }
    )


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise ValueError(f"The input lacks the columns {', '.join(missing_cols)}")
