"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_rng = random.Random(0)
WORDS = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(2, 9)))
    for _ in range(900)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "doc",
        "row",
        "node",
        "root",
        "group",
        "group_rows",
        "stays",
        "draw",
        "rank",
    ),
    *(
        "slot",
        "block",
        "spans",
        "start",
        "score",
        "ids",
        "key",
        "cells",
        "payload",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        map("".join, zip(rng.choices(WORDS, k=num_words), separators))
    ).strip()


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case (ID, text) rows: null, empty, blank, very long, tied and duplicated."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, random_text(6, 60_000)),
        (7, "x" * 100_000),
        (8, "Größe 😀 naïve\u00a0a\u2003b 漢字\x00 <|endoftext|>  end "),
        (9, random_text(9)),
        (9, random_text(9)),
        (9, random_text(10)),
        (10, random_text(9)),
        (None, random_text(9)),
        (None, random_text(11)),
        (None, None),
        (-(2**63), random_text(12)),
        (2**63 - 1, random_text(13)),
    ]


def arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with `CONFLICTING_COLUMN_NAMES` added."""
    df = spark.createDataFrame(arrow_table(rows, schema_ddl)).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "vec_id bigint, embedding array<double>, label int")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each node's connected component, using breadth-first search."""
    neighbours = [set() for _ in ids]
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {}
    for start in range(len(ids)):
        if start in component_ids:
            continue
        visited = frontier = {start}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        non_null_ids = [ids[node] for node in visited if ids[node] is not None]
        component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [component_ids[node] for node in range(len(ids))]
