"""Fallback matching rules for country names that differ from their ISO 3166 spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.sources.schemas import SCHEMAS

# Rules for inverted, former, unaccented and ambiguous country names, each given as
# (match kind, lowercase match text, ISO 3166 alpha-3 code). The first matching rule takes precedence.
COUNTRY_ALIASES = (
    ("prefix", "korea (republic", "KOR"),
    ("prefix", "korea (democratic", "PRK"),
    ("prefix", "congo (democratic", "COD"),
    ("prefix", "congo (republic", "COG"),
    ("prefix", "palestine", "PSE"),
    ("prefix", "micronesia", "FSM"),
    ("prefix", "moldova", "MDA"),
    ("prefix", "tanzania", "TZA"),
    ("prefix", "venezuela", "VEN"),
    ("prefix", "iran", "IRN"),
    ("prefix", "lao", "LAO"),
    ("prefix", "brunei", "BRN"),
    ("prefix", "syrian", "SYR"),
    ("prefix", "french southern", "ATF"),
    ("prefix", "holy see", "VAT"),
    ("equals", "kyrgyz republic", "KGZ"),
    ("equals", "cabo verde", "CPV"),
    ("equals", "czech republic", "CZE"),
    ("equals", "swaziland", "SWZ"),
    ("equals", "burma", "MMR"),
    ("prefix", "republic of the congo", "COG"),
    ("prefix", "ivory coast", "CIV"),
    ("prefix", "cote d", "CIV"),
    ("equals", "viet nam", "VNM"),
    ("prefix", "libyan", "LBY"),
    ("prefix", "netherlands antilles", "NLD"),
    ("prefix", "sao tome", "STP"),
    ("prefix", "reunion", "REU"),
    ("prefix", "saint barth", "BLM"),
    ("contains", "macao", "MAC"),
    ("prefix", "slovakia", "SVK"),
    ("prefix", "falkland", "FLK"),
    ("prefix", "bouvet island", "BVT"),
    ("prefix", "british indian ocean", "IOT"),
    ("prefix", "antarctica", "ATA"),
    ("prefix", "saint helena", "SHN"),
    ("prefix", "svalbard", "SJM"),
    ("equals", "korea", "KOR"),
    ("equals", "congo", "COG"),
)


def default_country_aliases(spark: SparkSession) -> DataFrame:
    """Return the built-in rules in the schema of the `country_aliases` source, which can replace them."""
    rules = F.array(*(F.lit(list(rule)) for rule in COUNTRY_ALIASES))
    indexed_rules = spark.range(1).select(F.posexplode(rules).alias("index", "rule"))
    rule_id = (F.col("index") + 1).cast("bigint")
    return indexed_rules.select(
        rule_id, *(F.get("rule", field_index) for field_index in range(3))
    ).toDF(*SCHEMAS["country_aliases"].names)
