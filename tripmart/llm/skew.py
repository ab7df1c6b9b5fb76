"""Joins and pairwise comparisons that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import is_small
from tripmart.storage.scratch import materialize

MAX_BROADCAST_BYTES = 2 << 20
MIN_HOT_ROWS = 256
MAX_HOT_KEYS = 50_000


def skew_aware_lookup(
    df: DataFrame, table: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left-join `df` to a materialized lookup table that has at most one row per `key`.

    A small table is broadcast. Otherwise, the join keys in `df` are counted first. Lookup values
    for the `MAX_HOT_KEYS` most frequent keys are broadcast, and their rows are salted by
    `salt_column` for the shuffle. No key therefore sends more than 1/50,000 of the rows or
    `MIN_HOT_ROWS`, whichever is larger, to a single task.
    """
    if is_small(table, MAX_BROADCAST_BYTES):
        return df.join(F.broadcast(table), key, "left")

    values = F.struct(*(name for name in table.columns if name != key))
    key_counts_df = (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows >= {MIN_HOT_ROWS}")
    )
    hot_keys_df = key_counts_df.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS)
    hot_lookup_df = materialize(
        hot_keys_df.join(table.select(key, values.alias("_hot")), key, "left")
    )
    cold_lookup_df = table.select(
        key, F.xxhash64(key).alias("_route"), values.alias("_cold")
    )
    is_cold_key = F.isnull("_rows") & F.isnotnull(key)
    return (
        df.join(F.broadcast(hot_lookup_df), key, "left")
        .withColumn(
            "_route",
            F.when(is_cold_key, F.xxhash64(key)).otherwise(F.xxhash64(salt_column)),
        )
        .join(cold_lookup_df, [key, "_route"], "left")
        .withColumn("_found", F.coalesce("_hot", "_cold"))
        .select(*df.columns, "_found.*")
    )


def compare_in_blocks(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
    block_rows: int,
    is_visitor: Column | bool = False,
) -> DataFrame:
    """Pass every pair of rows in a `group` to exactly one `compare` call, using bounded memory.

    A group of up to `block_rows` rows is a single block. Larger groups are hash-partitioned by
    `node` into blocks of about that size. `compare` is called with each block and None for
    within-block comparisons, and with each pair of blocks in a group. `df` is evaluated more than
    once.

    `is_visitor` marks probe-only rows, which need not be compared with each other. In large groups
    they go into separate blocks that are paired only with blocks of the remaining (host) rows,
    which limits shuffle growth when there are many visitors.
    """
    is_visitor = F.lit(is_visitor)
    group_sizes_df = df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.greatest(F.count_if(~is_visitor), F.lit(1)) / block_rows).alias(
            "host_blocks"
        ),
        F.ceil(F.count_if(is_visitor) / block_rows).alias("visitor_blocks"),
    )
    with_sizes_df = skew_aware_lookup(
        df,
        materialize(group_sizes_df.filter(F.col("size") > block_rows)),
        "group",
        "node",
    )
    num_host_blocks = F.coalesce("host_blocks", F.lit(1))
    num_visitor_blocks = F.zeroifnull("visitor_blocks")
    in_visitor_block = is_visitor & (num_visitor_blocks > 0)
    node_hash = F.xxhash64("node")
    num_paired_blocks = F.when(in_visitor_block, num_host_blocks).otherwise(
        num_host_blocks + num_visitor_blocks
    )
    replicated_df = with_sizes_df.select(
        *df.columns,
        F.when(
            in_visitor_block, num_host_blocks + F.pmod(node_hash, num_visitor_blocks)
        )
        .otherwise(F.pmod(node_hash, num_host_blocks))
        .alias("own"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other"),
    )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        if table["own"][0] == table["other"][0]:
            return compare(table, None)
        is_left = pc.less(table["own"], table["other"])
        return compare(table.filter(is_left), table.filter(pc.invert(is_left)))

    pair_keys = {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    return (
        replicated_df.withColumns(pair_keys)
        .groupBy("group", *pair_keys)
        .applyInArrow(compare_block_pair, schema)
    )
