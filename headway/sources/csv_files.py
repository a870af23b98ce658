"""Read feature exports and write scored rows as CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.columns import quoted_col
from headway.functions.csv_fields import NULL_VALUES, field_text, split_fields
from headway.sources.workspace import spool

# Use standard quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_lines(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    numbered: bool = True,
) -> DataFrame:
    """Return the ``file_id``, ``line_no`` and ``line_text`` of every line in the CSV files at ``path``.

    Spark's CSV reader drops blank lines and line positions, which are needed to trace malformed lines and give
    later lines precedence. Numbering materializes the lines; if ``numbered`` is false, ``line_no`` is null and the
    files are only scanned. ``file_id`` is the file path. Each header is parsed once into ``width`` (its column
    count) and ``places`` (a struct with the 1-based position of every column found in any file). Raises
    ``ValueError`` if a header is missing any of ``required_columns``.

    A ``path`` ending in ``.parquet`` is read as an archive of pre-split lines with numeric file IDs.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.CSV_LINE).parquet(path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = spool(lines) if numbered else lines
    splits = spool(_get_split_metadata(lines))
    column_names = F.col("names")
    missing_columns = F.array_except(
        F.lit(list(required_columns)).cast("array<string>"), column_names
    ).alias("lacking")
    if (
        invalid_file := splits.select("file_id", missing_columns)
        .filter(F.size("lacking") > 0)
        .first()
    ):
        raise ValueError(
            f"The header of {invalid_file.file_id} lacks {', '.join(invalid_file.lacking)}"
        )
    min_positions = (
        splits.select(F.posexplode(column_names))
        .dropna()
        .groupBy("col")
        .agg(F.min("pos"))
        .collect()
    )
    positions = [
        F.array_position(column_names, name).alias(name)
        for name, _ in sorted(min_positions, key=lambda row: row[::-1])
    ]
    split_metadata = splits.withColumns(
        {"width": F.size(column_names), "places": F.struct(*positions)}
    )
    line_no = F.when(F.lit(numbered), F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(split_metadata, ["file_id", "split"]).select(
        "file_id", line_no, "line_text", "width", "places"
    )


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each file split's header columns (``names``) and offset from ``serial`` to line number (``shift``)."""
    file_window = Window.partitionBy("file_id").orderBy("split")
    header = F.ltrim(F.first("first_line").over(file_window), F.lit("\ufeff"))
    split_aggs = F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    return (
        lines.groupBy("file_id", "split")
        .agg(*split_aggs, F.min_by("line_text", "serial").alias("first_line"))
        .withColumns(
            {
                "shift": F.sum("lines").over(file_window) - F.col("last_serial"),
                "header": header,
            }
        )
        .withColumn(
            "names",
            F.coalesce(
                F.transform(split_fields(F.col("header")), field_text), F.array()
            ),
        )
        .select("file_id", "split", "shift", "names")
    )


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files that share a header as string columns.

    Missing values become null, and multiline fields are supported.
    """
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    return df.select(
        *(
            F.when(~quoted_col(name).isin(*NULL_VALUES), quoted_col(name)).alias(name)
            for name in df.columns
        )
    )


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory ``path`` with CSV files that have a header, and read the written rows back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    # With the default nullValue, the reader would also convert quoted empty strings to null.
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(path)
    )
