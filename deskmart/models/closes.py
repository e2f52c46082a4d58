"""Join tickets to their partner's nearest fund close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmart.operators.joins import first_per_key, lookup

# A ticket is related to a close if it was raised at most this many days before or after it.
MAX_CLOSE_DISTANCE_DAYS = 30
# Length of the pre-close window, during which documents are signed and funds are transferred.
PRE_CLOSE_DAYS = 7

CLOSE_COLUMNS = (
    "fund_name",
    "scheduled_close_date",
    "days_to_close",
    "total_committed_aum",
    "close_status",
    "close_number",
)

_BUCKET_DAYS = 32


def filter_scheduled_closes(closes: DataFrame) -> DataFrame:
    """Keep closes that can be joined to tickets: those with a partner and a scheduled date."""
    return closes.where(
        F.col("partner_id").isNotNull() & F.col("scheduled_close_date").isNotNull()
    )


def run_up_days() -> Column:
    """Explode each close into one row per day of its pre-close window."""
    close_date = F.col("scheduled_close_date")
    return F.explode(
        F.transform(
            F.sequence(F.lit(1), F.lit(PRE_CLOSE_DAYS)),
            lambda offset: close_date - offset,
        )
    )


def with_nearest_close(
    tickets: DataFrame,
    spans: DataFrame,
    how: str = "left",
    partner_keys: Sequence[str] = ("partner_id",),
) -> DataFrame:
    """Add `close_id` and the close columns with a range join to `spans` on `partner_keys` and `created_date_key`.

    `build_nearest_close_spans` gives each close the date range in which it is the nearest. These spans don't
    overlap, so a ticket joins at most one row and needs no ranking, however many closes its partner has.
    """
    bucketed_spans = spans.withColumn(
        "bucket",
        F.explode(F.sequence(_date_bucket("first_day"), _date_bucket("last_day"))),
    )
    created_date = F.col("created_date_key")
    joined = lookup(
        tickets,
        bucketed_spans,
        {name: name for name in partner_keys}
        | {"bucket": _date_bucket("created_date_key")},
        how,
        where=created_date.between(F.col("first_day"), F.col("last_day")),
    )
    return joined.withColumn(
        "days_to_close", F.datediff("scheduled_close_date", created_date)
    ).select(*tickets.columns, "close_id", *CLOSE_COLUMNS)


def build_nearest_close_spans(closes: DataFrame) -> DataFrame:
    """Return one close per partner and date, with the range (`first_day` to `last_day`) in which it is the nearest."""
    detail_cols = (name for name in CLOSE_COLUMNS if name != "days_to_close")
    candidates = filter_scheduled_closes(closes).select(
        "partner_id", "close_id", *detail_cols
    )
    deduplicated = first_per_key(
        candidates, ["partner_id", "scheduled_close_date"], ["close_id"]
    )

    close_date = F.col("scheduled_close_date")
    partner_window = Window.partitionBy("partner_id").orderBy(close_date)
    days_since_previous = F.datediff(close_date, F.lag(close_date).over(partner_window))
    days_until_next = F.datediff(F.lead(close_date).over(partner_window), close_date)

    def get_span_offset(gap: Column) -> Column:
        return F.least((gap / 2).cast("int"), F.lit(MAX_CLOSE_DISTANCE_DAYS))

    # A date exactly halfway between two closes is assigned to the earlier one.
    return deduplicated.withColumns(
        {
            "first_day": close_date - get_span_offset(days_since_previous - 1),
            "last_day": close_date + get_span_offset(days_until_next),
        }
    )


def _date_bucket(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _BUCKET_DAYS)
