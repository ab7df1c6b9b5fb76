"""Measure the recall of the vector indexes against brute-force search.

A bounded sample of probe vectors is compared with every row in a single scan, so recall can be
measured on the full table regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.samples import hash_sample
from tripmart.llm.vectors import is_normalizable, normalize_vectors
from tripmart.storage.scratch import materialize

MAX_PROBES = 256

_ROUNDING_TOLERANCE = 1e-12


def neighbour_recall(
    results_df: DataFrame,
    queries_df: DataFrame,
    embeddings_df: DataFrame,
    k: int,
    max_probes: int = MAX_PROBES,
) -> float:
    """Return recall@k of `results_df` on sampled queries, or 1 if they have no true neighbours.

    A neighbour that ties with the true k-th nearest counts as a hit.
    """

    def get_top_k_scores(
        probes: pa.Table, batch: pa.RecordBatch, similarities: np.ndarray
    ) -> pa.RecordBatch:
        ids = probes["vec_id"].to_numpy()
        similarities[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        top_k = np.sort(similarities, 1)[:, -k:]
        return pa.record_batch(
            {"query_id": ids.repeat(top_k.shape[1]), "exact": top_k.ravel()}
        )

    probes_df = hash_sample(
        _filter_valid_vectors(queries_df).distinct(), "vec_id", max_probes
    )
    scores_df = _scan_similarities(
        probes_df,
        _filter_valid_vectors(embeddings_df).distinct(),
        get_top_k_scores,
        "query_id bigint, exact double",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("exact")))
    ground_truth_df = materialize(
        scores_df.withColumn("place", rank)
        .filter((F.col("place") <= k) & (F.col("exact") > -2))
        .groupBy("query_id")
        .agg(F.min("exact").alias("bar"), F.count("*").alias("wanted"))
    )
    num_hits = (
        results_df.join(F.broadcast(ground_truth_df), "query_id")
        .filter(f"score >= bar - {_ROUNDING_TOLERANCE}")
        .count()
    )
    [num_expected] = ground_truth_df.select(F.sum("wanted")).first()
    return num_hits / num_expected if num_expected else 1.0


def link_recall(
    clusters_df: DataFrame,
    embeddings_df: DataFrame,
    threshold: float,
    max_probes: int = MAX_PROBES,
) -> float:
    """Return the mean per-probe link recall of `clusters_df`, or 1 if no probe has true links."""

    def count_links(
        probes: pa.Table, batch: pa.RecordBatch, similarities: np.ndarray
    ) -> pa.RecordBatch:
        same_label = np.asarray(probes["label"])[:, None] == np.asarray(batch["label"])
        link_counts = ((similarities >= threshold) & same_label).sum(1)
        return pa.record_batch(
            {"vec_id": probes["vec_id"].to_numpy(), "near": link_counts}
        )

    vectors_df = _filter_valid_vectors(embeddings_df, "label")
    counts_df = _scan_similarities(
        hash_sample(vectors_df, "vec_id", max_probes),
        vectors_df,
        count_links,
        "vec_id bigint, near bigint",
    )
    ground_truth_df = (
        counts_df.groupBy("vec_id")
        .agg((F.sum("near") - 1).alias("wanted"))
        .filter("wanted > 0")
    )
    [recall] = (
        clusters_df.join(F.broadcast(ground_truth_df), "vec_id")
        .selectExpr("avg(n_links / wanted)")
        .first()
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    columns = F.col("vec_id").cast("bigint"), "embedding", *extra_columns
    return df.filter(is_normalizable("embedding")).select(*columns).dropna()


def _scan_similarities(
    probes_df: DataFrame,
    vectors_df: DataFrame,
    reduce_batch: Callable[[pa.Table, pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Reduce each batch's cosine similarities between probes and vectors of the same dimension."""
    all_probes = probes_df.toArrow()
    dims = pc.list_value_length(all_probes["embedding"])

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in dims.unique():
                probes = all_probes.filter(pc.equal(dims, dim))
                if len(
                    candidates := batch.filter(
                        pc.equal(batch["embedding"].value_lengths(), dim)
                    )
                ):
                    similarities = (
                        normalize_vectors(probes["embedding"])
                        @ normalize_vectors(candidates["embedding"]).T
                    )
                    yield reduce_batch(probes, candidates, similarities)

    return vectors_df.mapInArrow(compare_batches, schema)
