"""Tests for the uniform shuffle and its hypergeometric communication matrix."""

from __future__ import annotations

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmart.llm.hypergeometric import (
    sample_communication_matrix,
    sample_hypergeometric,
)
from deskmart.llm.queries import document_shards
from deskmart.llm.sharding import shuffle_into_shards, write_shards
from tests.comparison import as_dict
from tests.llm.samples import (
    has_clashing_columns,
    rows,
    make_documents,
    with_clashing_columns,
)


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize(
    "good, total, draws",
    [(4, 10, 5), (9, 10, 8), (300, 1000, 500), (0, 0, 0), (7, 7, 3)],
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    sample_col = sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (good, total, draws)), F.col("id")
    )
    counts = dict(
        spark.range(5000).groupBy(sample_col.alias("drawn")).count().collect()
    )
    pmf = [
        comb(good, k) * comb(total - good, draws - k) / comb(total, draws)
        for k in range(draws + 1)
    ]
    assert all(pmf[outcome] > 0 for outcome in counts)
    assert (
        np.abs(
            np.cumsum([counts.get(k, 0) / 5000 - p for k, p in enumerate(pmf)])
        ).max()
        < 0.025
    )


def test_matrix_has_exact_marginals_and_hypergeometric_variance(spark):
    sizes = np.arange(1, 151) * 4
    quotas = np.array([20_000, 15_000, 0, 10_000, 300])
    partitions = rows(
        spark, "partition long, count long", list(enumerate(sizes.tolist()))
    )
    bounds = as_dict(
        sample_communication_matrix(partitions, 150, quotas.tolist(), seed=1),
        "partition",
        "bounds",
    )
    matrix = np.diff([bounds[partition] for partition in range(150)])
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sizes).all()
        and (matrix.sum(axis=0) == quotas).all()
    )
    expected = np.outer(sizes, quotas[quotas > 0]) / sizes.sum()
    assert ((matrix[:, quotas > 0] - expected) ** 2 / expected).sum() == pytest.approx(
        149 * 3, rel=0.25
    )


def test_shuffle_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    def get_shard_positions(ids_df, seed: int) -> np.ndarray:
        positions_by_id = as_dict(
            shuffle_into_shards(ids_df, 7, seed=seed), "id", "shard", "slot"
        )
        return np.array([positions_by_id[row_id] for row_id in range(7003)])

    baseline = get_shard_positions(spark.range(7003), 0)
    assert sorted(map(tuple, baseline.tolist())) == expected_shard_positions(7003, 7)
    assert (get_shard_positions(spark.range(7003).repartition(5), 0) == baseline).all()
    assert (
        get_shard_positions(spark.range(7003), 1)[:, 0] == baseline[:, 0]
    ).mean() == pytest.approx(1 / 7, abs=0.02)
    assert (baseline[1:, 0] == baseline[:-1, 0]).mean() == pytest.approx(
        1 / 7, abs=0.02
    )
    assert abs(np.corrcoef(np.arange(7003), baseline[:, 1])[0, 1]) < 0.05


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(1000), 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(500))


def test_edge_case_rows_get_unique_shard_positions(spark):
    docs = [(1, "same")] * 3 + [
        (1, "other"),
        (None, None),
        (None, ""),
        (2, "x" * 2_000_000),
    ]
    df = with_clashing_columns(
        rows(spark, "doc_id long, text string", docs), "shard", "copy"
    )
    df = df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    for num_shards, key_cols in ((3, ["doc_id"]), (24, [])):
        result = shuffle_into_shards(df, num_shards, key_cols=key_cols).collect()
        assert sorted(
            (row.shard, row.slot) for row in result
        ) == expected_shard_positions(len(docs), num_shards)
        assert Counter((row.doc_id, row.text) for row in result) == Counter(
            docs
        ) and has_clashing_columns(result)


def test_skewed_key_is_spread_across_tasks_regardless_of_partitioning(skew_spark):
    docs = skew_spark.range(6000).selectExpr(
        "if(id < 2000, null, id) as doc_id", "string(greatest(id, 1500)) as text"
    )
    result, repartitioned_result = (
        shuffle_into_shards(df, 7, key_cols=["doc_id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted((row.shard, row.slot) for row in result) == expected_shard_positions(
        6000, 7
    )
    assert Counter(row[:2] for row in result) == Counter(map(tuple, docs.collect()))
    assert {row[:4] for row in result} == {row[:4] for row in repartitioned_result}
    assert max(Counter(row.task for row in result).values()) < 200


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents(spark, []), 1).collect() == []


def test_manifest_describes_each_document(spark, tmp_path):
    make_documents(spark, ["né", None, ""]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert as_dict(
        document_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "slot",
    ) == {
        0: (11, zlib.crc32("né".encode()), "rows", 0),
        1: (8, 0, "rows", 0),
        2: (8, 0, "rows", 0),
    }
