"""Lossless CSV import and export of the source tables.

The files are standard CSV with a header row. An unquoted empty field is null and a quoted empty field is an
empty string. No other value is parsed as null, so Namibia's country code `NA` is preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.operators.joins import union_all
from deskmart.session import run_together
from deskmart.sources.schemas import SCHEMAS, TEXT
from deskmart.storage.warehouse import Warehouse

CSV_SOURCES = (
    "tickets",
    "investors",
    "entities",
    "partners",
    "relationship_managers",
    "fund_closes",
    "countries",
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable across tasks, so files are kept small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of CSV files."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one source with its declared schema. A header mismatch or malformed value fails the job."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "enableDateTimeParsingFallback": False,
    }
    # Spark maps an empty field to `nullValue` and then to null. A unique sentinel keeps "" distinct from null.
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict_options, multiLine=True, nullValue=uuid4().hex
    )
    return reader.schema(SCHEMAS[name]).csv(path)


def load_csv_sources(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str | None = None,
    names: Sequence[str] = CSV_SOURCES,
) -> DataFrame:
    """Load each `<name>.csv` file or directory into the raw layer, and profile the stored tables.

    The raw layer can then serve as the source directory for every other job.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def load_table(name: str) -> DataFrame:
        return warehouse.table("raw", name).replace(
            read_csv(spark, name, f"{csv_dir}/{name}.csv")
        )

    return profile_columns(
        dict(
            zip(
                names,
                run_together(spark, *(partial(load_table, name) for name in names)),
            )
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and character counts for every column in one scan per table."""
    grouped_values = union_all(
        _unpivot_columns(name, df) for name, df in tables.items()
    ).groupBy("table_name", "column_name", "is_text", "value")
    value, row_count = F.col("value"), F.col("rows")
    return (
        grouped_values.agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(
                F.max("is_text"), coalesce_zero(F.sum(F.length(value) * row_count))
            ).alias("total_chars"),
        )
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value. A zero-weight row of nulls keeps an empty table's columns in the profile."""
    placeholder = df.sparkSession.range(1).select(F.lit(0).alias("rows"))
    weighted_df = df.withColumn("rows", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    string_casts = [F.col(name).cast("string").alias(name) for name in df.columns]
    text_cols = [field.name for field in df.schema if field.dataType == TEXT]
    return weighted_df.unpivot(
        "rows", string_casts, "column_name", "value"
    ).withColumns(
        {
            "table_name": F.lit(table_name),
            "is_text": F.col("column_name").isin(text_cols),
        }
    )
