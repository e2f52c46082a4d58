"""Detect data-quality issues that must be fixed in the source systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.functions.topics import OTHER
from deskmart.models import staging
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import union_all
from deskmart.quality.column_checks import MAX_RESOLUTION_HOURS
from deskmart.sources.schemas import ENTITY_TYPES, PRIORITIES, STATUSES


def failing_ticket_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per ticket and violated row-level rule, and write the violations with their raw columns."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    rules = {
        "missing_created_at": F.col("created_at").isNull(),
        "resolved_before_created": F.col("resolved_at") < F.col("created_at"),
        "hours_out_of_range": ~F.col("resolution_hours").between(
            0, MAX_RESOLUTION_HOURS
        ),
        "unknown_priority": ~F.col("priority").isin(*PRIORITIES),
        "unknown_status": ~F.col("status").isin(*STATUSES),
        "unknown_topic": F.col("topic_category") == OTHER,
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(is_invalid, rule) for rule, is_invalid in rules.items()))
    )
    violations = (
        staging.tickets(models.sources["tickets"].withColumn("raw", F.struct("*")))
        .where(F.greatest(*rules.values()))
        .select("raw", violated_rules.alias("broken"))
        .select(
            "raw.*",
            F.explode("broken").alias("rule"),
            F.size("broken").alias("rules_broken"),
        )
    )
    stored_violations = models.warehouse.table("quality", "failing_tickets").replace(
        violations
    )
    return stored_violations.select("ticket_id", "rule", "rules_broken")


def source_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check foreign keys, country code lengths and accepted values across the source tables."""
    models = ModelCatalog(spark, source_dir)
    countries = models.sources["countries"]
    tables = {
        "tickets": models.tickets,
        "investors": models.investors,
        "entities": models.entities,
        "partners": models.partners,
        "relationship_managers": models.managers,
        "fund_closes": models.closes,
        "countries": countries.withColumns(
            {code: F.trim(code) for code in ("cca2", "cca3")}
        ),
    }

    def check_foreign_key(
        table: str, column_name: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        parent_df = tables[parent_table].select(F.col(parent_key).alias("parent"))
        counts = _tally(tables[table], column_name).join(
            parent_df, F.col("value") == F.col("parent"), "left"
        )
        return _aggregate_check_result(
            counts, table, column_name, "relationship", F.col("parent").isNull()
        )

    def check_length(table: str, column_name: str, length: int) -> DataFrame:
        return _aggregate_check_result(
            _tally(tables[table], column_name),
            table,
            column_name,
            "length",
            F.length("value") != length,
        )

    def check_accepted_values(
        table: str, column_name: str, accepted_values: Sequence[str]
    ) -> DataFrame:
        is_invalid = ~F.col("value").isin(*accepted_values)
        return _aggregate_check_result(
            _tally(tables[table], column_name),
            table,
            column_name,
            "accepted_values",
            is_invalid,
        )

    return union_all(
        [
            check_foreign_key("investors", "entity_id", "entities", "entity_id"),
            check_foreign_key(
                "investors", "relationship_manager_id", "relationship_managers", "rm_id"
            ),
            check_foreign_key("entities", "partner_id", "partners", "partner_id"),
            check_foreign_key(
                "relationship_managers", "partner_id", "partners", "partner_id"
            ),
            check_foreign_key("fund_closes", "partner_id", "partners", "partner_id"),
            check_length("countries", "cca2", 2),
            check_length("countries", "cca3", 3),
            check_accepted_values("tickets", "status", STATUSES),
            check_accepted_values("entities", "entity_type", ENTITY_TYPES),
        ]
    )


def _tally(df: DataFrame, column_name: str) -> DataFrame:
    """Count rows per distinct non-null value, so that each value is checked only once."""
    values = df.select(F.col(column_name).alias("value")).where(
        F.col("value").isNotNull()
    )
    return values.groupBy("value").agg(F.count("*").alias("rows"))


def _aggregate_check_result(
    counts: DataFrame, table: str, column_name: str, rule: str, is_invalid: Column
) -> DataFrame:
    return counts.agg(
        F.lit(table).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.lit(rule).alias("rule"),
        coalesce_zero(F.sum("rows")).alias("checked_rows"),
        coalesce_zero(F.sum(F.when(is_invalid, F.col("rows")))).alias("failing_rows"),
        F.count_if(is_invalid).alias("failing_values"),
        (F.count_if(is_invalid) == 0).alias("passed"),
    )
