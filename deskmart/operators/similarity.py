"""Exact test of whether two count vectors have a cosine similarity of at least 0.5.

This holds if 4 * dot(a, b)**2 >= |a|**2 * |b|**2. Doubles represent both sides exactly up to 2**53; only near ties
beyond that limit are recomputed with integer arithmetic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.numbers import added
from deskmart.operators.joins import lookup, get_shuffle_partitions

_EXACT_FLOAT_LIMIT = 2.0**52
_TIE_TOLERANCE = 1e-9
_BLOCK_ROWS = 1500


def is_similar(left: str, right: str, length: int) -> Column:
    """Return whether two array columns of the given length have a cosine similarity of at least 0.5."""

    def approx_dot(a: str, b: str) -> Column:
        return added(
            F.col(a)[index].cast("double") * F.col(b)[index] for index in range(length)
        )

    def exact_dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("decimal(38,0)") * y)
        return F.aggregate(
            products, F.lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x
        )

    norm_product = approx_dot(left, left) * approx_dot(right, right)
    margin = 4 * F.pow(approx_dot(left, right), 2) - norm_product
    is_conclusive = (norm_product < _EXACT_FLOAT_LIMIT) | (
        F.abs(margin) > norm_product * _TIE_TOLERANCE
    )
    return F.when(is_conclusive, margin >= 0).otherwise(
        4 * exact_dot(left, right) * exact_dot(left, right)
        >= exact_dot(left, left) * exact_dot(right, right)
    )


def count_similarity_votes(
    queries: DataFrame, candidates: DataFrame, *, smallest_only: bool = False
) -> DataFrame:
    """For each query (`listener`) and `label`, sum the `votes` of candidates in its `group` with a similar `vector`.

    Every query is compared with every candidate in its group, without producing a row per pair. Each group is
    split into blocks of bounded size, each block is one matrix product, and only its partial sums are emitted.
    With `smallest_only`, a block emits only the smallest label with a non-zero sum per query. Votes may be negative.
    """

    def sum_block_votes(pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = pdf[pdf.label.isna()]
        candidate_pdf = pdf[pdf.label.notna()].sort_values("label")
        if query_pdf.empty or candidate_pdf.empty:
            return pdf[["listener", "label", "votes"]].head(0)
        a, b = (
            np.stack(side.vector).astype(float) for side in (query_pdf, candidate_pdf)
        )
        norm_products = np.outer((a * a).sum(axis=1), (b * b).sum(axis=1))
        margin = 4 * (a @ b.T) ** 2 - norm_products
        is_match = margin >= 0
        if norm_products.max() >= _EXACT_FLOAT_LIMIT:
            for i, j in np.argwhere(
                (norm_products >= _EXACT_FLOAT_LIMIT)
                & (np.abs(margin) <= norm_products * _TIE_TOLERANCE)
            ):
                x = query_pdf.vector.iloc[i].astype(object)
                y = candidate_pdf.vector.iloc[j].astype(object)
                is_match[i, j] = 4 * (x @ y) ** 2 >= (x @ x) * (y @ y)
        labels, label_offsets = np.unique(candidate_pdf.label, return_index=True)
        votes = np.add.reduceat(
            is_match * candidate_pdf.votes.to_numpy("int64"), label_offsets, axis=1
        )
        has_votes = votes != 0
        rows, columns = np.nonzero(
            has_votes & (has_votes.cumsum(axis=1) == 1) if smallest_only else has_votes
        )
        return pd.DataFrame(
            {
                "listener": query_pdf.listener.to_numpy()[rows],
                "label": labels[columns],
                "votes": votes[rows, columns],
            }
        )

    vectors = queries.unionByName(candidates, allowMissingColumns=True).fillna(
        {"votes": 0}
    )
    bucket_counts = vectors.groupBy("group").agg(
        F.ceil(F.count("*") / (2 * _BLOCK_ROWS)).alias("cuts")
    )
    bucket = F.pmod(F.xxhash64("vector", "label"), "cuts")
    replica = F.col("every")
    block_id = F.when(
        F.col("label").isNull(), bucket * F.col("cuts") + replica
    ).otherwise(replica * F.col("cuts") + bucket)
    return (
        lookup(vectors, bucket_counts, "group")
        .withColumn("every", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select(*vectors.columns, block_id.alias("block"))
        .repartition(get_shuffle_partitions(vectors), "group", "block")
        .groupBy("group", "block")
        .applyInPandas(
            sum_block_votes, vectors.select("listener", "label", "votes").schema
        )
        .groupBy("listener", "label")
        .agg(F.sum("votes").alias("votes"))
    )
