"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks of documents. The training stream is a sequence of
slots holding one block each. Block k of a source with weight w has release time floor(k / w) and
deadline ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline,
so after t slots every source's block count differs from t * w by less than one.

Weights are never rounded. The schedule is periodic, so `pfair` computes one period, or the whole
mix if that is shorter. Simple weight ratios give a short period, which is joined without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import pfair
from tripmart.llm.skew import MAX_BROADCAST_BYTES
from tripmart.operators.joins import is_small
from tripmart.operators.numbering import running_totals
from tripmart.session import create_local_dataframe
from tripmart.storage.scratch import materialize

Source = str | None

# Limits the size of the broadcast source table. Exceeding it raises an error instead of truncating.
MAX_SOURCES = 100_000

_ORDER_BUCKETS = 1 << 16


def count_docs_by_source(docs: DataFrame) -> dict[Source, int]:
    """Count documents per `source`, ordered by name. Null counts as a source and sorts last."""
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).count()
    rows = counts.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources; group them before mixing")
    return dict(map(tuple, rows))


def tempered_weights(
    sizes: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, int]:
    """Return weights that downsample large sources without oversampling small ones.

    Up to the mean size, a source's weight equals its size. Above it, weight scales as
    size ** `exponent`.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, round(mean * (size / mean) ** exponent))
        for source, size in sizes.items()
    }


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_docs: int = 1,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign positions in the mixed stream to documents from sources with a positive weight.

    Returns the input row as the struct `doc`, its source's normalized `weight`, its `epoch`, its
    `block` within the source, that block's `release`, `deadline` and `slot`, its `position` in the
    stream, and an `in_mix` flag. The mix is the contiguous range of slots before any source
    exhausts `max_epochs` epochs. Unused documents from other sources are returned once, with
    `in_mix` false and null schedule times and position.

    `weights` defaults to `tempered_weights`. A source's last block may be partial. Rows are
    shuffled by a hash of their id and, if present, their `text`, to avoid skew from null ids.
    Duplicate rows are treated as separate documents, and empty input returns no rows.
    """
    spark = docs.sparkSession
    sizes = count_docs_by_source(docs)
    weights = tempered_weights(sizes) if weights is None else weights
    sources = [source for source in sizes if weights.get(source, 0) > 0]
    doc_counts = [sizes[source] for source in sources]
    block_counts = [-(-count // block_docs) for count in doc_counts]
    int_weights = _to_integer_weights([weights[source] for source in sources])
    period = sum(int_weights)

    # The mix ends no later than the earliest deadline of a block beyond its source's last epoch.
    horizon = min(
        (
            pfair.block_deadline(n * max_epochs, weight, period)
            for n, weight in zip(block_counts, int_weights)
        ),
        default=0,
    )
    n_slots = min(period, horizon)
    schedule = materialize(
        pfair.build_schedule(spark, int_weights, n_slots).selectExpr(
            f"source * {n_slots} + block AS turn", "release", "deadline", "slot"
        )
    )
    columns = {
        "source string": sources,
        "weight double": [weight / period for weight in int_weights],
        "docs bigint": doc_counts,
        "first_rank bigint": accumulate(doc_counts, initial=0),
        "blocks bigint": block_counts,
        "released bigint": pfair.count_released_before(horizon, int_weights),
        "first_turn bigint": [index * n_slots for index in range(len(sources))],
        "turns bigint": [min(weight, n_slots) for weight in int_weights],
    }
    plan = create_local_dataframe(
        spark, list(zip(*columns.values())), ", ".join(columns)
    )
    join_key = F.expr("first_turn + block % turns")

    def to_stream_time(time_col: str) -> Column:
        return F.expr(
            f"if(block < released, block div turns, NULL) * {n_slots} + {time_col}"
        )

    end_markers = plan.withColumn("block", F.col("blocks") * max_epochs).withColumn(
        "turn", join_key
    )
    end_slot = (
        schedule.join(F.broadcast(end_markers), "turn")
        .select(F.min(to_stream_time("slot")))
        .first()[0]
    )
    in_mix = F.coalesce(to_stream_time("slot") < (end_slot or 0), F.lit(False))
    times = {
        name: F.when(in_mix, to_stream_time(name))
        for name in ("release", "deadline", "slot")
    }
    join_hint = "broadcast" if is_small(schedule, MAX_BROADCAST_BYTES) else "merge"
    return (
        _rank_within_source(docs, plan, sum(doc_counts), seed)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("block", F.expr(f"epoch * blocks + rank div {block_docs}"))
        .filter("block < released OR epoch = 0")
        # Give surplus rows unique, non-matching join keys to avoid skew on their source's few keys.
        .withColumn(
            "turn",
            F.when(F.expr("block < released"), join_key).otherwise(-F.col("number")),
        )
        .join(schedule.hint(join_hint), "turn", "left")
        .filter(in_mix | (F.col("epoch") == 0))
        .select(
            "doc",
            "weight",
            "epoch",
            "block",
            *(time.alias(name) for name, time in times.items()),
            (times["slot"] * block_docs + F.col("rank") % block_docs).alias("position"),
            in_mix.alias("in_mix"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_docs: int = 1,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows `schedule_sources` includes in the mix, unchanged and in stream order."""
    scheduled = schedule_sources(docs, weights, block_docs, max_epochs, seed)
    return scheduled.filter("in_mix").orderBy("position").select("doc.*")


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers proportional to the weights, parsed as exact decimals."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def _rank_within_source(
    docs: DataFrame, plan: DataFrame, total: int, seed: int
) -> DataFrame:
    """Assign a zero-based `rank` within each source in seeded random order.

    Each source's bucket count is proportional to its share of the corpus.
    """
    doc_hash = F.xxhash64("doc_id", *{"text"}.intersection(docs.columns))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_hash), 12) / float(
        1 << 52
    )
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("name"),
        sort_key.alias("draw"),
        doc_hash.alias("tie"),
    )
    joined = keyed.join(F.broadcast(plan), F.expr("name <=> source")).drop(
        "name", "source"
    )
    n_buckets = F.ceil(F.col("docs") / (total // _ORDER_BUCKETS + 1))
    bucket = F.col("first_rank") + F.floor(F.col("draw") * n_buckets)
    numbered = running_totals(
        joined, F.struct("draw", "tie"), bucket, {"number": F.lit(1)}
    )
    return numbered.withColumn("rank", F.col("number") - F.col("first_rank") - 1)
