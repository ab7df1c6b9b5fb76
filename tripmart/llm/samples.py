"""Bounded, deterministic sampling for model training, independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.storage.scratch import materialize

_HASH_RANGE = 1 << 62


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest key hashes. Keys are assumed to be unique.

    A prefilter limits the top-k input to about twice `max_rows`, regardless of table size.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    targets: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to `max_rows` distinct, untruncated labelled texts totalling at most `max_bytes`.

    Returns `text` (null becomes empty), `targets` (an array) and `draw`, a hash of the text used
    for ordering and splitting. Label rows containing a null are ignored, and conflicting labels for
    the same document or text are averaged. Texts larger than 1/64 of `max_bytes` are excluded.
    """
    target_columns = [f"target_{index}" for index in range(len(targets))]
    target_means = [F.avg(name).alias(name) for name in target_columns]
    targets_df = labels_df.select(
        "doc_id", *(F.col(name).cast("double") for name in targets)
    )
    doc_targets_df = (
        targets_df.toDF("doc_id", *target_columns)
        .dropna()
        .groupBy("doc_id")
        .agg(*target_means)
    )
    sampled_df = hash_sample(
        doc_targets_df.join(docs_df.select("doc_id"), "doc_id", "semi"),
        "doc_id",
        max_rows,
    )
    texts_df = materialize(
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .withColumn("text", F.coalesce(F.make_valid_utf8("text"), F.lit("")))
        .filter(F.octet_length("text") <= max_bytes // 64)
        .groupBy("text")
        .agg(*target_means)
        .select(
            "text",
            F.array(*target_columns).alias("targets"),
            F.xxhash64("text").alias("draw"),
        )
    )
    sizes_df = texts_df.select("draw", F.octet_length("text").alias("size")).orderBy(
        "draw"
    )
    cumulative_sizes_df = sizes_df.limit(max_rows).withColumn(
        "spent", F.sum("size").over(Window.orderBy("draw"))
    )
    return texts_df.join(
        F.broadcast(cumulative_sizes_df.filter(F.col("spent") <= max_bytes)),
        "draw",
        "semi",
    )
