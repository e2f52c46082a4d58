"""Line-by-line ingestion of the help desk's CSV exports, quarantining lines that violate the schema.

Spark's CSV reader silently repairs stray quotes and short records, which can shift a value into the
wrong column. Each line is therefore validated against a strict CSV grammar instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.session import run_together
from deskmart.sources.schemas import SCHEMAS, TICKET_COLUMNS
from deskmart.sources.tables import Sources
from deskmart.storage.scratch import materialize
from deskmart.storage.warehouse import Warehouse

# Declared maximum length of each text column, in characters.
MAX_LENGTHS = {
    "requester_email": 255,
    "requester_name": 255,
    "subject": 500,
    "status": 50,
    "priority": 50,
    "tags": 500,
    "partner_label": 255,
}

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(TICKET_COLUMNS) - 1}}}\z"
)
_TICKET_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, then add `reject_reason` and the typed ticket columns."""
    text = F.col("line_text")
    fields = F.when(
        text.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )
    records = (
        lines.where(~text.isin("", ",".join(TICKET_COLUMNS)))
        .withColumn("fields", fields)
        .withColumns(
            {
                name: _unquote(F.get("fields", index))
                for index, name in enumerate(TICKET_COLUMNS)
            }
        )
    )
    exceeds_max_length = F.greatest(
        *(F.length(name) > limit for name, limit in MAX_LENGTHS.items())
    )
    reject_reason = (
        F.when(F.col("fields").isNull(), "shape")
        .when(
            F.col("ticket_id").isNull() | ~F.col("ticket_id").rlike(_TICKET_ID_PATTERN),
            "ticket_id",
        )
        .when(
            _is_invalid_timestamp("created_at") | _is_invalid_timestamp("resolved_at"),
            "timestamp",
        )
        .when(exceeds_max_length, "length")
    )
    is_valid = F.col("reject_reason").isNull()
    typed_columns = (
        F.when(is_valid, F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in SCHEMAS["tickets"]
    )
    return records.withColumn("reject_reason", reject_reason).select(
        *lines.columns, "reject_reason", *typed_columns
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _is_invalid_timestamp(column_name: str) -> Column:
    text = F.col(column_name)
    return text.isNotNull() & (
        ~text.rlike(_TIMESTAMP_PATTERN) | text.try_cast("timestamp_ntz").isNull()
    )


def load_ticket_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid export lines as typed tickets, quarantine the rest with a reject reason, and return both."""
    warehouse = Warehouse(spark, warehouse_dir)
    parsed = materialize(
        parse_export_lines(Sources(spark, source_dir)["ticket_export_lines"])
    )
    is_valid = F.col("reject_reason").isNull()
    valid = parsed.where(is_valid).select("line_id", *TICKET_COLUMNS)
    invalid = parsed.where(~is_valid).select(
        "line_id", "file_name", "line_text", "reject_reason"
    )
    accepted, rejected = run_together(
        spark,
        lambda: warehouse.table("raw", "exported_tickets").replace(valid),
        lambda: warehouse.table("quarantine", "export_lines").replace(invalid),
    )
    return rejected.select("line_id", "reject_reason").unionByName(
        accepted, allowMissingColumns=True
    )
