"""Many-to-one joins, and the aggregates that feed them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column
from deskmart.storage.scratch import materialize

# An inner join in which only the lookup table can be broadcast. Spark estimates exploded rows at their
# pre-explode size, so a plain inner join may broadcast hundreds of times the broadcast threshold.
PREFILTER = "sieve"

_ROWS_PER_TILE = 500


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, ColumnOrName],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join the lookup `table` to `rows`, whose join keys may be arbitrarily skewed.

    `on` names the join keys, or maps each key column of `table` to a column or expression in `rows`. `where` is an
    additional join condition. `how` is a Spark join type or `PREFILTER`.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from the join's
    own shuffle and no later step relies on that shuffle. Aggregating by the join key just before or after the
    join would silently disable this optimization. Adding the key's hash to the join condition gives the join
    a partitioning that no other step shares. Broadcasting is left to Spark's size threshold.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    # Project computed keys to columns first, or a sort would re-evaluate them for every comparison.
    computed_keys = {
        f"_our_{name}": value
        for name, value in on.items()
        if not isinstance(value, str)
    }
    left_keys = {
        name: value if isinstance(value, str) else f"_our_{name}"
        for name, value in on.items()
    }
    cast_keys = ", ".join(
        f"cast({left_keys[name]} as {table.schema[name].dataType.simpleString()})"
        for name in on
    )
    left = (rows.withColumns(computed_keys) if computed_keys else rows).selectExpr(
        "*", f"hash({cast_keys}) as _our_hash"
    )

    right_keys = ", ".join(on)
    aliased_keys = (f"{name} as _their_{name}" for name in on)
    right = table.selectExpr(
        f"* except ({right_keys})", f"hash({right_keys}) as _their_hash", *aliased_keys
    )

    eq_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " and ".join(
            [
                "_our_hash = _their_hash",
                *(f"{left_keys[n]} {eq_op} _their_{n}" for n in on),
            ]
        )
    )
    joined = left.join(
        right,
        condition if where is None else condition & where,
        "left" if how == PREFILTER else how,
    )
    if how == PREFILTER:
        joined = joined.where("_our_hash <=> _their_hash")
    return joined.drop(
        "_our_hash", "_their_hash", *computed_keys, *(f"_their_{name}" for name in on)
    )


def repartition_for_expansion(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition rows across all cores before a step that increases the row count.

    AQE sizes tasks by their input and would run the whole expansion in only a few tasks. Partitioning by
    a hash stops Spark from optimizing this shuffle away when the rows were just grouped by `partition_cols`.
    """
    return rows.repartition(get_shuffle_partitions(rows), F.xxhash64(*partition_cols))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which each deployment tunes to its data volume."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a salted inner join for keys that are skewed on one or both sides. Each side is read twice.

    AQE sizes tasks by their input and would produce a key's entire output in one task. This join salts both sides
    of a key into buckets of bounded size, and joins each pair of left and right buckets as a separate tile.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = union_all(
        df.select(*join_keys, F.lit(name).alias("_side")) for name, df in sides.items()
    )
    bucket_counts = tagged_keys.groupBy(*join_keys).agg(
        *(
            F.ceil(F.count_if(F.col("_side") == name) / _ROWS_PER_TILE).alias(
                f"{name}_strips"
            )
            for name in sides
        )
    )
    skewed_keys = materialize(bucket_counts.where("_left_strips * _right_strips > 1"))
    tile_keys = [*join_keys, *sides]

    def add_salt(side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.coalesce(f"{name}_strips", F.lit(1)) for name in (side, other_side)
        )
        salted = lookup(sides[side], skewed_keys, join_keys).select(
            *sides[side].columns,
            F.pmod(F.xxhash64(*sides[side].columns), num_buckets).alias(side),
            F.explode(F.sequence(F.lit(0), num_other_buckets - 1)).alias(other_side),
        )
        return salted.repartition(get_shuffle_partitions(salted), *tile_keys)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left").hint("merge"), tile_keys)
        .drop(*sides)
    )


def sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Build a struct that sorts by the given columns in order: ascending, nulls first."""
    return F.struct(
        *(column(value).alias(f"by_{index}") for index, value in enumerate(order_by))
    )


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key. Partial aggregation shuffles at most one row per key and task."""
    return _select_row_per_key(rows, key_cols, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key; see `first_per_key`."""
    return _select_row_per_key(rows, key_cols, order_by, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in key_cols))
    selected = rows.groupBy(*key_cols).agg(
        agg_func(payload, sort_key(order_by)).alias("_picked")
    )
    return selected.select(
        *(name if name in key_cols else f"_picked.{name}" for name in rows.columns)
    )


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add per-group or global aggregates to each row without shuffling a whole group to one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if group_cols:
        return lookup(
            rows,
            rows.groupBy(*group_cols).agg(*agg_exprs),
            group_cols,
            nulls_match=True,
        )
    totals = rows.agg(F.struct(*agg_exprs)).scalar()
    return rows.withColumn("_totals", totals).select(*rows.columns, "_totals.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
