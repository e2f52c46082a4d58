"""Geographic reports: investors, tickets and capital by country and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero, ratio
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.sources.schemas import SCHEMAS
from deskmart.storage.scratch import materialize
from deskmart.storage.table import create_empty_df

# A country is under-penetrated if its investor count is below this fraction of the count expected from its wealth,
# and the shortfall exceeds this many Poisson standard deviations of the expected count.
UNDER_PENETRATION_INDEX = 0.5
UNDER_PENETRATION_DEVIATIONS = 2


def _with_region(investors: DataFrame, models: ModelCatalog) -> DataFrame:
    places = models.places.withColumnsRenamed(
        {"investor_region": "region", "investor_subregion": "subregion"}
    )
    return lookup(
        investors,
        places.select("country", "region", "subregion", "place_id"),
        "country",
    )


def tickets_by_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up investor and ticket counts by country, subregion and region, with a grand total."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    ticket_counts = (
        models.investor_tickets()
        .groupBy("investor_id")
        .agg(F.count("*").alias("raised"))
    )
    raw_country_counts = (
        models.investors.join(ticket_counts, "investor_id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("investors"),
            F.count("raised").alias("requesting_investors"),
            coalesce_zero(F.sum("raised")).alias("tickets"),
        )
    )
    rollup_cols = ("region", "subregion", "place_id")
    count_cols = ("investors", "requesting_investors", "tickets")
    level = F.get(
        F.lit(["country", "subregion", "region", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        _with_region(raw_country_counts, models)
        .rollup(*rollup_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in count_cols))
        .select(
            "level",
            *rollup_cols,
            *count_cols,
            ratio("tickets", "investors").alias("tickets_per_investor"),
        )
    )


def kyc_by_country(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the share of KYC tickets in each country and its lift over the overall share."""
    is_kyc = F.col("primary_topic") == "kyc"
    country_stats = materialize(
        ModelCatalog(spark, source_dir, warehouse_dir)
        .located_tickets()
        .dropna(subset="place_id")
        .groupBy("place_id", "investor_country")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_kyc).alias("kyc_tickets"),
            F.count_distinct(F.when(is_kyc, F.col("investor_id"))).alias(
                "kyc_investors"
            ),
        )
        .withColumn("kyc_share", ratio("kyc_tickets", "tickets"))
    )
    with_baseline = with_group_aggregates(
        country_stats, overall=ratio(F.sum("kyc_tickets"), F.sum("tickets"))
    )
    return with_baseline.select(
        *country_stats.columns, ratio("kyc_share", "overall").alias("lift")
    )


def committed_capital_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate committed capital per region.

    Closes are recorded per partner, not per investor, so a partner's capital is allocated evenly across its
    investors. Capital that cannot be allocated goes to the null region. Cancelled closes are excluded.
    """
    models = ModelCatalog(spark, source_dir)
    closes = models.closes.where(
        (F.col("total_committed_aum") > 0)
        & ~F.col("close_status").eqNullSafe("cancelled")
    )
    partner_aum = closes.groupBy("partner_id").agg(
        F.sum(F.col("total_committed_aum").cast("double")).alias("raised")
    )
    investor_counts = materialize(
        _with_region(models.investor_entities, models)
        .groupBy("partner_id", "region")
        .agg(F.count("*").alias("investors"))
    )
    counts_with_totals = with_group_aggregates(
        investor_counts, ["partner_id"], partner_investors=F.sum("investors")
    )
    allocation_weight = F.coalesce(ratio("investors", "partner_investors"), F.lit(1.0))
    region_capital = materialize(
        partner_aum.join(counts_with_totals, "partner_id", "left")
        .groupBy("region")
        .agg(F.sum(F.col("raised") * allocation_weight).alias("capital"))
    )
    return with_group_aggregates(region_capital, total=F.sum("capital")).select(
        "region", "capital", ratio("capital", "total").alias("share")
    )


def market_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each country's investor count with the count expected from its addressable wealth.

    Expected counts are proportional to `country_wealth`, which is deduplicated by taking the maximum per country.
    Without a positive wealth value, the expected count and `is_under_penetrated` are null.
    `is_below_regional_peers` needs no wealth data: it compares a country with its region's median investor count.
    The window functions run over only one row per country.
    """
    models = ModelCatalog(spark, source_dir)
    raw_country_counts = models.investors.groupBy("country").agg(
        F.count("*").alias("investors")
    )
    counts = (
        lookup(
            raw_country_counts,
            models.resolved_countries,
            {"source_country_name": "country"},
            "inner",
        )
        .groupBy(F.col("place_id").alias("cca3"))
        .agg(F.sum("investors").alias("investors"))
    )
    has_wealth = "country_wealth" in models.sources
    raw_wealth = (
        models.sources["country_wealth"]
        if has_wealth
        else create_empty_df(spark, SCHEMAS["country_wealth"])
    )
    wealth = (
        raw_wealth.where(F.col("addressable_wealth") > 0)
        .groupBy(F.upper(F.trim("cca3")).alias("cca3"))
        .agg(F.max("addressable_wealth").alias("addressable_wealth"))
    )
    wealth_window = Window.partitionBy(F.col("addressable_wealth").isNotNull())
    wealth_share = ratio(
        "addressable_wealth",
        F.sum(F.col("addressable_wealth").cast("double")).over(wealth_window),
    )
    benchmarks = {
        "expected_investors": F.sum("investors").over(wealth_window) * wealth_share,
        "regional_median": F.median("investors").over(Window.partitionBy("region")),
    }

    def is_significantly_below(benchmark_col: str) -> Column:
        shortfall = F.col(benchmark_col) - F.col("investors")
        is_below_threshold = F.col("investors") < UNDER_PENETRATION_INDEX * F.col(
            benchmark_col
        )
        return is_below_threshold & (
            shortfall > UNDER_PENETRATION_DEVIATIONS * F.sqrt(benchmark_col)
        )

    countries = (
        models.countries.join(counts, "cca3", "left")
        .join(wealth, "cca3", "left")
        .fillna(0, ["investors"])
    )
    return countries.withColumns(benchmarks).select(
        F.col("cca3").alias("place_id"),
        F.col("common_name").alias("country"),
        "region",
        "investors",
        "addressable_wealth",
        "expected_investors",
        (F.col("expected_investors") - F.col("investors")).alias("investor_shortfall"),
        ratio("investors", "expected_investors").alias("penetration_index"),
        is_significantly_below("expected_investors").alias("is_under_penetrated"),
        is_significantly_below("regional_median").alias("is_below_regional_peers"),
    )
