"""Test data helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ri tu mek sol van ho pi lun dra".split(),
    "south": "ea ou lé bi ção zza gue fio que ny".split(),
    "east": "жа ко ми ру ста не вы ло чи да".split(),
}

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    *(
        "_carried_0",
        "_lane",
        "id",
        "key",
        "count",
        "host",
        "words",
        "lines",
        "node",
        "bits",
        "lot",
        "number",
    ),
    *("text_hash", "template_", "a.b", "with `tick"),
)


def rows(spark: SparkSession, schema: str, data: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a possibly empty sequence of tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return rows(spark, "doc_id long, text string", list(enumerate(texts)))


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_cols` as literal columns, each holding its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_cols))
    )


def has_clashing_columns(records: Sequence) -> bool:
    """Return whether collected rows preserve the `CLASHING_COLUMNS` values added by `with_clashing_columns`."""
    return all(record[name] == name for record in records for name in CLASHING_COLUMNS)


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def reference_components(adjacency: Sequence[Sequence[int]]) -> list[int]:
    """Label each zero-indexed node with the smallest node ID in its connected component."""
    labels = list(range(len(adjacency)))
    while (
        updated := [
            min([label, *(labels[n] for n in adj)])
            for label, adj in zip(labels, adjacency)
        ]
    ) != labels:
        labels = updated
    return labels
