"""Pfair scheduling (Baruah et al., 1996) for integer weights, computed in parallel spans of slots.

Block k of a source with share w is released at floor(k / w) and has deadline ceil((k + 1) / w).
Each slot is assigned to the released block with the earliest deadline, with ties broken by the
lowest source index.

This rule is sequential, but the only state carried between spans is the *backlog*: a bitmap of the
sources whose last released block is still pending. Tasks first simulate every span with an empty
backlog. The actual backlogs are derived from those simulations, and tasks then schedule each span
from its actual backlog. The result matches a sequential run regardless of span boundaries.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.session import create_local_dataframe

_COLUMNS = ("source", "block", "release", "deadline", "slot")
_SPAN_SCHEMA = "start bigint, stop bigint, backlog binary"
_BATCH_SLOTS = 1 << 14


def block_deadline(block: int, weight: int, period: int) -> int:
    """Return a block's deadline slot (exclusive). `period` is the sum of all weights."""
    return -(-(block + 1) * period // weight)


def count_released_before(slot: int, weights: Sequence[int]) -> list[int]:
    """Return the number of blocks released before `slot` for each source."""
    period = sum(weights)
    return [-(-slot * weight // period) for weight in weights]


def schedule_span(
    weights: Sequence[int], served: list[int], start: int, stop: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (source, block, release, deadline, slot) for each non-idle slot in a span.

    `served` holds the number of blocks already scheduled per source and is updated in place.
    """
    period = sum(weights)
    waiting = sorted(
        (count * period // weights[source], source)
        for source, count in enumerate(served)
    )
    released: list[tuple[int, int, int]] = []
    for slot in range(start, stop):
        while waiting and waiting[0][0] <= slot:
            release, source = heapq.heappop(waiting)
            deadline = block_deadline(served[source], weights[source], period)
            heapq.heappush(released, (deadline, source, release))
        if released:
            deadline, source, release = heapq.heappop(released)
            yield source, served[source], release, deadline, slot
            served[source] += 1
            heapq.heappush(
                waiting, (served[source] * period // weights[source], source)
            )


def build_schedule(
    spark: SparkSession, weights: Sequence[int], num_slots: int
) -> DataFrame:
    """Build the schedule for the first `num_slots` slots.

    The output has `source` (an index into `weights`), `block`, `release`, `deadline` and `slot`.

    The span size is sqrt(slots * sources), which is also the total number of backlog bits. For a
    hundred sources and a hundred billion slots, the backlogs take under half a megabyte.
    """
    span_size = max(1, math.isqrt(num_slots * len(weights)))
    starts = spark.range(0, num_slots, span_size)
    spans = starts.selectExpr(
        "id AS start", f"least(id + {span_size}, {num_slots}) AS stop"
    )
    simulations = sorted(
        spans.mapInArrow(partial(_simulate_spans, weights), _SPAN_SCHEMA).collect()
    )
    span_rows = []
    backlog = _pack_bitmap([False] * len(weights))
    for start, stop, simulated_backlog in simulations:
        span_rows.append((start, stop, backlog))
        backlog = _next_backlog(
            weights, _served_counts(weights, start, backlog), stop, simulated_backlog
        )
    schema = ", ".join(f"{name} bigint" for name in _COLUMNS)
    return create_local_dataframe(spark, span_rows, _SPAN_SCHEMA).mapInArrow(
        partial(_schedule_spans, weights), schema
    )


def _simulate_spans(
    weights: Sequence[int], spans: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each span's final backlog, assuming that it starts with an empty one."""

    def simulate_backlog(start: int, stop: int) -> bytes:
        served = count_released_before(start, weights)
        deque(schedule_span(weights, served, start, stop), maxlen=0)
        return _pack_bitmap(np.less(served, count_released_before(stop, weights)))

    for batch in spans:
        backlogs = [simulate_backlog(**span) for span in batch.to_pylist()]
        yield batch.append_column("backlog", pa.array(backlogs, pa.binary()))


def _next_backlog(
    weights: Sequence[int], served: list[int], stop: int, simulated_backlog: bytes
) -> bytes:
    """Derive a span's final backlog from its initial `served` counts and its simulated backlog.

    Blocks pending at the start can fill any slot in the span. Blocks left pending by the simulation
    therefore stay pending, and among the rest, those with the latest deadlines are deferred.
    """
    period = sum(weights)
    released = count_released_before(stop, weights)
    simulated_served = _served_counts(weights, stop, simulated_backlog)
    candidates = (
        (
            simulated_served[source] < count,
            block_deadline(count - 1, weights[source], period),
            source,
        )
        for source, count in enumerate(released)
        if served[source] < count
    )
    pending_sources = {
        source for *_, source in heapq.nlargest(sum(released) - stop, candidates)
    }
    return _pack_bitmap([source in pending_sources for source in range(len(weights))])


def _schedule_spans(
    weights: Sequence[int], spans: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in spans:
        for start, stop, backlog in zip(*batch.to_pydict().values()):
            assignments = schedule_span(
                weights, _served_counts(weights, start, backlog), start, stop
            )
            while rows := list(islice(assignments, _BATCH_SLOTS)):
                yield pa.record_batch(list(np.array(rows, np.int64).T), names=_COLUMNS)


def _pack_bitmap(flags: Sequence[bool]) -> bytes:
    return np.packbits(np.asarray(flags, bool)).tobytes()


def _served_counts(weights: Sequence[int], slot: int, backlog: bytes) -> list[int]:
    flags = np.unpackbits(np.frombuffer(backlog, np.uint8)).tolist()
    return [
        count - pending
        for count, pending in zip(count_released_before(slot, weights), flags)
    ]
