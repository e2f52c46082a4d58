"""Declarative column-level checks. All checks on a model run in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.functions.topics import CATEGORIES
from deskmart.models.analysis import KEY_FACT_COLUMNS
from deskmart.models.catalog import ModelCatalog
from deskmart.models.geography import MATCH_METHODS
from deskmart.models.identity import REQUESTER_TYPES, RESOLUTION_METHODS
from deskmart.operators.joins import union_all
from deskmart.session import run_together
from deskmart.sources.schemas import PRIORITIES
from deskmart.storage.scratch import materialize

ERROR, WARN = "error", "warn"

# A resolution time of more than a year is treated as a data-entry error.
MAX_RESOLUTION_HOURS = 8760


@dataclass(frozen=True)
class Check:
    """A validation rule for each value in a column. Only failures with error severity block a deployment."""

    column_name: str
    rule: str
    is_broken: Callable[[Column], Column]
    severity: str = ERROR


def not_null(column_name: str) -> Check:
    """Build a check that the column has no nulls. Nulls pass all other checks."""
    return Check(column_name, "not_null", lambda value: value.isNull())


def accepted_values(column_name: str, values: Sequence[str]) -> Check:
    """Build a check that the column contains only the given values."""
    return Check(column_name, "accepted_values", lambda value: ~value.isin(*values))


def between(
    column_name: str, low: float, high: float = float("inf"), severity: str = ERROR
) -> Check:
    """Build a check that the column's values are between `low` and `high`, inclusive."""
    return Check(
        column_name, "between", lambda value: ~value.between(low, high), severity
    )


def check_model(
    model_name: str, df: DataFrame, key: str, checks: Sequence[Check] = ()
) -> DataFrame:
    """Run `checks` plus uniqueness and not-null checks on `key`, and return one result row per check."""
    checks = [not_null(key), *checks]
    counts_by_key = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(c.is_broken(F.col(c.column_name))).alias(f"broken_{i}")
            for i, c in enumerate(checks)
        ),
    )

    def build_result(
        column_name: str, rule: str, severity: str, failures: Column
    ) -> Column:
        return F.struct(
            F.lit(model_name).alias("model"),
            F.lit(column_name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(severity).alias("severity"),
            coalesce_zero(F.sum("rows")).alias("checked_rows"),
            coalesce_zero(failures).alias("failures"),
        )

    n_duplicate_keys = F.count_if(F.col(key).isNotNull() & (F.col("rows") > 1))
    results = F.array(
        build_result(key, "unique", ERROR, n_duplicate_keys),
        *(
            build_result(c.column_name, c.rule, c.severity, F.sum(f"broken_{i}"))
            for i, c in enumerate(checks)
        ),
    )
    results_df = counts_by_key.agg(results.alias("results")).select(F.inline("results"))
    return results_df.withColumn("passed", F.col("failures") == 0)


_REQUESTER_CHECKS = (accepted_values("requester_type", REQUESTER_TYPES),)
_COUNTRY_CHECKS = (accepted_values("match_method", MATCH_METHODS),)
_FACT_CHECKS = (
    *_REQUESTER_CHECKS,
    accepted_values("resolution_method", RESOLUTION_METHODS),
    accepted_values("topic_category", tuple(CATEGORIES)),
    accepted_values("priority", PRIORITIES),
    not_null("has_relationship_manager"),
    not_null("created_at"),
    between("resolution_hours", 0, MAX_RESOLUTION_HOURS),
)
_ANALYSIS_CHECKS = (
    between("investor_timezone_offset_hours", -12, 14),
    between("ticket_created_local_hour", 0, 23),
    between("investor_lifetime_ticket_count", 0, severity=WARN),
)


def run_column_checks(
    models: ModelCatalog, build_marts: Callable[[], tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Run all declared checks, then write and return the results. Models are identified by query name.

    The intermediate models are checked while `build_marts` builds the fact and analysis tables. Requesters are
    resolved from the sources afterwards, so that matching can reuse the requester directory stored by a build.
    """

    def check_intermediate_models() -> DataFrame:
        results = [
            check_model("enrich_investors", models.enriched_investors, "investor_id"),
            check_model("enrich_fund_closes", models.enriched_closes, "close_id"),
            check_model(
                "resolve_countries",
                models.resolved_countries,
                "source_country_name",
                _COUNTRY_CHECKS,
            ),
        ]
        return materialize(union_all(results))

    intermediate_results, (fact, analysis) = run_together(
        models.spark, check_intermediate_models, build_marts
    )
    results = [
        check_model(
            "resolve_requesters",
            models.directory.identify(models.tickets),
            "ticket_id",
            _REQUESTER_CHECKS,
        ),
        intermediate_results,
        check_model("build_ticket_fact", fact, "ticket_id", _FACT_CHECKS),
        check_model("build_ticket_analysis", analysis, "ticket_id", _ANALYSIS_CHECKS),
    ]
    return models.warehouse.table("quality", "schema_checks").replace(
        union_all(results)
    )


def schema_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run key, accepted-value and range checks on the intermediate models and marts, and write the results."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    required_columns = sorted(
        {*KEY_FACT_COLUMNS, *(check.column_name for check in _FACT_CHECKS)}
    )
    return run_column_checks(models, lambda: models.marts(required_columns))
