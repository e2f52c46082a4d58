"""Paging alerts for warehouse build failures and blocked releases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import union_all
from deskmart.plans.build import build_and_validate, release_if_valid
from deskmart.plans.incremental import FIRST_RUN_DATE
from deskmart.quality.column_checks import ERROR
from deskmart.storage.warehouse import PAGE, Warehouse


def build_failure_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Build and validate the marts, attempt the release, and write a paging alert for each failure.

    The new analysis table is released only if the country coverage check passes. Warnings never page. `run_date` only
    labels the run: a rerun overwrites that date's alerts, which are returned. If the run fails with an exception, an
    alert is written and the exception is re-raised.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    # Unlike `models.warehouse`, this instance is writable even when the sources are invalid.
    alerts_table = Warehouse(spark, models.warehouse.folder).table(
        "alerts", "build_failures", "run_date"
    )

    def write_alerts(alerts: DataFrame) -> None:
        alerts_table.replace_dates(
            alerts.select(F.lit(run_date).cast("date").alias("run_date"), "*"),
            [run_date],
        )

    try:
        write_alerts(_build_alerts(models))
    except Exception as error:
        null_col = F.lit(None)
        message = F.lit(f"{type(error).__name__}: {error}")
        write_alerts(
            _format_alerts(
                spark.range(1),
                "error",
                F.lit("build_warehouse"),
                null_col,
                null_col,
                message,
            )
        )
        raise
    return alerts_table.read([run_date])


def _build_alerts(models: ModelCatalog) -> DataFrame:
    outcome = build_and_validate(models, models.warehouse.analysis.candidate())
    unresolved_count = release_if_valid(models).groupBy().count().where("count > 0")
    return union_all(
        [
            _format_alerts(
                outcome.checks.where(~F.col("passed") & (F.col("severity") == ERROR)),
                "schema_check",
                F.concat_ws(".", "model", "column_name", "rule"),
                F.col("failures"),
                F.lit(0),
                F.format_string(
                    "%s failures among %s rows", "failures", "checked_rows"
                ),
            ),
            _format_alerts(
                outcome.assertions.where(~F.col("passed")),
                "assertion",
                F.col("assertion"),
                F.col("observed"),
                F.col("expected"),
                F.format_string(
                    "observed %s where %s is expected", "observed", "expected"
                ),
            ),
            _format_alerts(
                unresolved_count,
                "release",
                F.lit("country_coverage_gate"),
                F.col("count"),
                F.lit(0),
                F.format_string(
                    "%s spellings of countries need an alias before the release",
                    "count",
                ),
            ),
        ]
    )


def _format_alerts(
    df: DataFrame,
    kind: str,
    name: Column,
    observed: Column,
    expected: Column,
    message: Column,
) -> DataFrame:
    alert_cols = (
        F.lit(kind),
        name,
        F.lit(PAGE),
        observed.cast("double"),
        expected.cast("double"),
        message,
    )
    return df.select(*alert_cols).toDF(
        "kind", "name", "tier", "observed", "expected", "message"
    )
