"""Atomic cutover of a set of catalog views to a new release.

A catalog replaces one view at a time, so a reader could join a new fact table to an old dimension.
To prevent this, each view is first redefined as a union of both versions, filtered by the one-row
view `current_release`. Replacing that view switches them all; the old versions are then removed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tripmart.session import in_parallel

CURRENT_RELEASE_VIEW = "current_release"


def switch_views(
    spark: SparkSession,
    database: str,
    release: int,
    old: Mapping[str, str],
    new: Mapping[str, str],
) -> None:
    """Create or replace a view for each query in `new`; views also in `old` switch atomically."""

    def replace_views(queries: Mapping[str, str]) -> None:
        statements = (
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}"
            for name, query in queries.items()
        )
        in_parallel(spark, spark.sql, statements)

    is_switched = (
        f"(SELECT number FROM `{database}`.{CURRENT_RELEASE_VIEW}) >= {release}"
    )
    cutover_queries = {
        name: f"SELECT * FROM ({query}) WHERE NOT {is_switched}"
        f" UNION ALL SELECT * FROM ({new[name]}) WHERE {is_switched}"
        for name, query in old.items()
    }
    replace_views(cutover_queries)
    replace_views({CURRENT_RELEASE_VIEW: f"SELECT {release} AS number"})
    replace_views(new)
