"""Unicode handling that Spark has no built-in function for."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.schemas import TEXT


def normalize_name(name: Column) -> Column:
    """Trim ``name``, normalize it to NFC and convert it to lowercase.

    This runs as a pandas UDF, so apply it to distinct names rather than to every event.
    """

    @F.pandas_udf(TEXT)
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_udf(F.trim(name))
