"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column
from deskmart.operators.joins import lookup, get_shuffle_partitions
from deskmart.storage.scratch import materialize

DOCUMENT_KEY = ["id_hash", "text_hash"]


class PassthroughColumns:
    """Passes input columns through an operator under positional names to avoid collisions with internal columns.

    `rows` contains the renamed passthrough `columns`, plus a copy of each operator input under its alias.
    """

    def __init__(self, rows: DataFrame, **aliases: str):
        self._names = rows.columns
        if missing := [name for name in aliases.values() if name not in self._names]:
            raise ValueError(f"the columns {missing} are not among {self._names}")
        self.columns = [f"_carried_{index}" for index in range(len(self._names))]
        inputs = (self.carried(name).alias(alias) for alias, name in aliases.items())
        self.rows = rows.toDF(*self.columns).select("*", *inputs)

    def carried(self, name: str) -> Column:
        """Return the passthrough column with the given original name."""
        return F.col(self.columns[self._names.index(name)])

    def restore(
        self, rows: DataFrame, outputs: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Restore the original columns and append the outputs. An output replaces a column of the same name."""
        output_cols = {
            name.lower(): column(value).alias(name) for name, value in outputs.items()
        }
        pending, selected = dict(output_cols), []
        for name, internal_name in zip(self._names, self.columns):
            if name.lower() not in output_cols:
                selected.append(F.col(internal_name).alias(name))
            elif name.lower() in pending:
                selected.append(pending.pop(name.lower()))
        return rows.select(*selected, *pending.values())


def select_with_aliases(rows: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename the columns given as `alias=column_name`."""
    return PassthroughColumns(rows, **aliases).rows.select(*aliases)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add `DOCUMENT_KEY`, which identifies documents by `id` and `text` even when ids are null or duplicated."""
    return docs.withColumns(
        {"id_hash": F.xxhash64("id"), "text_hash": F.xxhash64("text")}
    )


def row_hash(rows: DataFrame, col_names: Sequence[str]) -> Column:
    """Hash the given columns. Maps and variants are cast to strings because Spark cannot hash them."""
    dtypes = dict(rows.dtypes)
    unhashable = {
        name
        for name in col_names
        if "map<" in dtypes[name] or "variant" in dtypes[name]
    }
    return F.xxhash64(
        *(
            F.col(name).cast("string") if name in unhashable else name
            for name in col_names
        )
    )


def sanitise_text(text: ColumnOrName) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def uniform(*seeds: ColumnOrName) -> Column:
    """Return a pseudorandom value in (0, 1) that depends only on the seeds, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to `value` in an ascending array, using binary search."""
    size = F.size(sorted_array)

    def advance(count: Column, bit: Column) -> Column:
        probe = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, probe - 1) <= value, probe).otherwise(count)

    return F.aggregate(
        F.sequence(F.length(F.bin(size)) - 1, F.lit(0)), F.lit(0), advance
    )


def with_row_number(
    rows: DataFrame, group_col: str, bucket: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `number`, a consecutive 0-based row number within each group, ordered by `bucket` and then `order_by`.

    Each bucket of a group is sorted separately and offset by the sizes of preceding buckets. The input is read twice.
    """
    bucketed = rows.withColumn("_lane", bucket)
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_lane")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(group_col, "_lane")
        .count()
        .select(group_col, "_lane", preceding_count.alias("_earlier"))
    )
    bucket_row_number = (
        F.row_number().over(Window.partitionBy(group_col, "_lane").orderBy(*order_by))
        - 1
    )
    numbered = bucketed.join(offsets, [group_col, "_lane"], "left").withColumn(
        "number", F.col("_earlier") + bucket_row_number
    )
    return numbered.drop("_lane", "_earlier")


def salt_hot_keys(rows: DataFrame, key_col: str, hot_keys: DataFrame) -> DataFrame:
    """Salt the hash in `key_col` for each row matching `hot_keys`, without shuffling a whole key to one task.

    The salted key hashes the row's contents and its row number among duplicates. Row numbers come from positions in
    materialized files, so they are stable across task retries. Duplicate rows are interchangeable, so the result
    does not depend on partitioning or file layout.
    """
    keys = hot_keys.select(key_col)
    hot_rows = materialize(
        lookup(rows, keys, key_col, "left_semi").withColumn(
            key_col, row_hash(rows, rows.columns)
        )
    )
    with_position = hot_rows.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    numbered = with_row_number(
        with_position,
        key_col,
        F.pmod("_place", get_shuffle_partitions(rows)),
        ["_place"],
    )
    salted = materialize(
        numbered.withColumn(key_col, F.xxhash64(key_col, "number")).select(
            *rows.columns
        )
    )
    return lookup(rows, keys, key_col, "left_anti").unionByName(salted)
