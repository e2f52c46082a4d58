"""Warehouse-level assertions: coverage, grain and timestamp order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import rounded_percentage
from deskmart.models.analysis import KEY_FACT_COLUMNS
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import union_all

# About 95 percent of tickets normally match an investor. A rate below this threshold indicates an upstream problem.
MIN_MATCHED_PERCENT = 90


def run_assertions(
    models: ModelCatalog, fact: DataFrame, analysis: DataFrame
) -> DataFrame:
    """Return one row per assertion with its `observed` and `expected` values. Each model is scanned once."""

    def measure(df: DataFrame, **aggregates: Column) -> DataFrame:
        aggregated_df = df.agg(
            *(
                aggregate.cast("double").alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        return aggregated_df.unpivot([], list(aggregates), "name", "figure")

    def build_assertion(
        name: str, observed: Column, expected: Column | int, at_least: bool = False
    ) -> Column:
        passed = observed >= expected if at_least else observed == expected
        return F.struct(
            F.lit(name).alias("assertion"),
            observed.alias("observed"),
            F.lit(expected).cast("double").alias("expected"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    n_rows = F.count("*")
    n_matched = F.count("investor_id")
    metrics_df = union_all(
        [
            measure(
                models.tickets,
                tickets=n_rows,
                backwards=F.count_if(F.col("resolved_at") < F.col("created_at")),
            ),
            measure(
                models.resolved_countries,
                unresolved=F.count_if(F.col("match_method") == "unresolved"),
            ),
            measure(
                fact,
                fact=n_rows,
                matched=n_matched,
                matched_pct=rounded_percentage(n_matched, n_rows),
            ),
            measure(analysis, analysis=n_rows),
        ]
    )
    metrics = F.col("figures")
    assertions = F.array(
        build_assertion("country_coverage", metrics["unresolved"], 0),
        build_assertion(
            "requester_coverage",
            metrics["matched_pct"],
            MIN_MATCHED_PERCENT,
            at_least=True,
        ),
        build_assertion("fact_grain", metrics["fact"], metrics["tickets"]),
        build_assertion("analysis_grain", metrics["analysis"], metrics["matched"]),
        build_assertion("time_order", metrics["backwards"], 0),
    )
    metrics_by_name = F.map_from_entries(F.collect_list(F.struct("name", "figure")))
    return metrics_df.agg(metrics_by_name.alias("figures")).select(F.inline(assertions))


def warehouse_assertions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check country and requester coverage, the grain of both marts, and timestamp order."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    return run_assertions(models, *models.marts(KEY_FACT_COLUMNS))
