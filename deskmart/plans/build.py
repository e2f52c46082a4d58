"""Full warehouse build and pre-release validation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart import __version__
from deskmart.functions.numbers import one_if
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup, union_all
from deskmart.plans.marts import MART_SOURCES, store_analysis, store_fact
from deskmart.quality.assertions import run_assertions
from deskmart.quality.column_checks import ERROR, run_column_checks
from deskmart.storage.scratch import materialize, new_scratch_path
from deskmart.storage.table import StoredTable


class BuildOutcome(NamedTuple):
    """The tables that a build writes to the quality layer."""

    checks: DataFrame
    assertions: DataFrame
    summary: DataFrame


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build both marts from the raw sources, run all quality checks, and report whether the result is deployable.

    Returns one row per model. Failed checks are reported, not raised; their details are written to the
    quality layer. A mart that was already built from the same source files is skipped, so an interrupted
    run resumes where it left off.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    return build_and_validate(models, models.warehouse.analysis).summary


def build_and_validate(
    models: ModelCatalog, analysis_table: StoredTable
) -> BuildOutcome:
    """Build the fact table and `analysis_table`, then run all quality checks and save their results."""
    models.sources.verify(MART_SOURCES)
    models.pin_lookups()
    warehouse = models.warehouse
    checks = run_column_checks(
        models, lambda: _build_outdated_marts(models, analysis_table)
    )
    results = run_assertions(models, warehouse.fact.read(), analysis_table.read())
    assertions = warehouse.table("quality", "assertions").replace(results)
    summary = warehouse.table("quality", "build_summary").replace(
        _summarize_checks(models.tickets, checks, assertions)
    )
    return BuildOutcome(checks, assertions, summary)


def _build_outdated_marts(
    models: ModelCatalog, analysis_table: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Return both marts, first rebuilding any built from different source files or by another package version."""
    fact_table = models.warehouse.fact
    fingerprint = f"{__version__}/{models.sources.fingerprint(MART_SOURCES)}"
    if fact_table.manifest().built_from != fingerprint:
        store_fact(models, models.sources["tickets"], fingerprint)
    if analysis_table.manifest().built_from != fingerprint:
        store_analysis(models, fact_table, fingerprint, analysis_table)
    return fact_table.read(), analysis_table.read()


def _summarize_checks(
    tickets: DataFrame, checks: DataFrame, assertions: DataFrame
) -> DataFrame:
    staging_count = tickets.agg(
        F.lit("clean_tickets").alias("model"), F.count("*").alias("checked_rows")
    )
    required_checks = union_all(
        [
            checks.where(F.col("severity") == ERROR).select("passed"),
            assertions.select("passed"),
        ]
    )
    model = F.col("model")
    layer = F.when(model == "clean_tickets", "staging").when(
        model.startswith("build_"), "analytics"
    )
    return (
        checks.unionByName(staging_count, allowMissingColumns=True)
        .groupBy("model", layer.otherwise("intermediate").alias("layer"))
        .agg(
            F.max("checked_rows").alias("row_count"),
            F.count("rule").alias("checks"),
            F.sum(one_if(~F.col("passed"))).alias("failed_checks"),
        )
        .withColumn("deployable", required_checks.agg(F.bool_and("passed")).scalar())
    )


def country_coverage_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a new analysis table and release it only if every investor's country is resolved.

    Serving stale data is preferable to silently losing country data. Returns the country names that block
    the release, with affected investor and ticket counts; each needs a rule in `country_aliases`. The table
    is built from the same sources that are validated, since the stored fact table may hold stale countries.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    fact_table = StoredTable(spark, new_scratch_path(spark), "created_date_key")
    store_fact(models, models.sources["tickets"], target=fact_table)
    store_analysis(models, fact_table, target=models.warehouse.analysis.candidate())
    return release_if_valid(models)


def release_if_valid(models: ModelCatalog) -> DataFrame:
    """Release the candidate table built from `models` if all countries are resolved; return the unresolved names."""
    warehouse = models.warehouse
    candidate = warehouse.analysis.candidate().read()
    unresolved = models.resolved_countries.where(F.col("match_method") == "unresolved")
    investor_counts = models.investors.groupBy("country").agg(
        F.count("*").alias("investors")
    )
    ticket_counts = candidate.groupBy("investor_country_raw").agg(
        F.count("*").alias("tickets")
    )
    blockers = materialize(
        unresolved.select("source_country_name")
        .transform(lookup, investor_counts, {"country": "source_country_name"})
        .transform(
            lookup, ticket_counts, {"investor_country_raw": "source_country_name"}
        )
        .fillna(0)
    )

    is_valid = blockers.isEmpty()
    if is_valid:
        warehouse.analysis.release_candidate()
    # Record the decision with each unresolved name; a successful release is a single row with a null name.
    audit_rows = (
        models.spark.range(1).drop("id").unionByName(blockers, allowMissingColumns=True)
        if is_valid
        else blockers
    )
    warehouse.table("quality", "country_gate").replace(
        audit_rows.withColumn("released", F.lit(is_valid))
    )
    return blockers
