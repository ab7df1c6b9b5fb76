"""End-to-end tests for the queries and pipeline on generated and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    arrow_table,
    edge_case_documents,
    reference_component_ids,
    table,
)
from tests.llm.test_pii import reference_redaction, reference_spans
from tests.llm.test_simhash import brute_force_pairs, plain_fingerprint
from tests.llm.test_tokens import reference_token_ids
from tests.llm.test_vectors import exact_components
from tripmart.llm import queries
from tripmart.llm.vectors import normalize_vectors
from tripmart.storage.scratch import materialize

IDENTIFIER_PLACEHOLDER = "[IDENTIFIER]"
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
QUERIES = [
    corpus_pipeline.run,
    queries.embedding_near_copies,
    queries.token_counts,
    queries.toxicity_scores,
    queries.page_archive,
    queries.similar_vectors,
    queries.source_mix,
    queries.packed_pieces,
    queries.text_near_copies,
    queries.personal_data,
    queries.quality_scores,
]


def stored(source_dir: str, table_name: str) -> pa.Table:
    rows = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    return rows.sort_by(rows.column_names[0])


def values_by_doc_id(rows: pa.Table, column: str) -> dict:
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return values_by_doc_id(stored(sample, "documents"), "text")


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(arrow_table([], schema_ddl), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        )


def test_token_counts_and_pieces_match_full_text_tokenization(
    spark, sample, texts, vocabulary
):
    ids = dict(zip(texts, reference_token_ids(vocabulary, list(texts.values()))))
    assert collect_sorted(queries.token_counts(spark, sample)) == [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 512)
        for doc_id, text in texts.items()
    ]
    assert [
        row[:5] for row in collect_sorted(queries.packed_pieces(spark, sample))
    ] == [
        (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids) + 1)
        for doc_id, token_ids in ids.items()
        for start in range(0, len(token_ids) + 1, 2048)
        for piece in [np.array([*token_ids, 1][start : start + 2048], "<u4")]
    ]


def test_text_near_duplicates_match_brute_force(spark, sample, texts):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    component_ids = reference_component_ids(
        list(texts), brute_force_pairs(fingerprints)
    )
    expected = list(zip(texts, map("{:016x}".format, fingerprints), component_ids))
    assert collect_sorted(queries.text_near_copies(spark, sample)) == expected


def test_pii_query_matches_reference_without_python_udfs(spark, sample, texts, capsys):
    result = queries.personal_data(spark, sample)
    result.explain()
    assert not any(
        map(capsys.readouterr().out.__contains__, ("Python", "Arrow", "Pandas"))
    )
    for (_, *counts, digest, spans_csv), text in zip(
        collect_sorted(result), texts.values(), strict=True
    ):
        base_spans = [
            "{kind}:{start}:{end}".format(**span) for span in reference_spans(text)
        ]
        identifier_spans = [
            span for span in spans_csv.split(",") if span.startswith("identifier")
        ]
        assert [
            span
            for span in spans_csv.split(",")
            if span and span not in identifier_spans
        ] == base_spans
        assert all(
            reference_spans(text[slice(*map(int, span.split(":")[1:]))])
            for span in identifier_spans
        )
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert counts == [
            spans_csv.count(kind) for kind in ("email", "ip", "card", "phone")
        ]


def test_page_archive_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.register("pages", stored(sample, "pages"))
        expected = pa.table(conn.sql(queries.PAGE_ARCHIVE_SQL))
    assert_same_rows(queries.page_archive(spark, sample), expected)


def test_vector_queries_match_brute_force(spark, sample):
    rows = stored(sample, "embeddings")
    unit_vectors = normalize_vectors(rows["embedding"])
    components = [
        (*row, row[0] == row[2])
        for row in exact_components(unit_vectors, rows["label"].to_numpy())
    ]
    assert collect_sorted(queries.embedding_near_copies(spark, sample)) == components
    query_ids = range(0, len(unit_vectors), 50)
    expected = {
        (query, i)
        for query in query_ids
        for i in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    actual = collect_sorted(
        queries.similar_vectors(spark, sample), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_held_out_quality_is_predicted_without_label_leakage(
    spark, sample, texts, tmp_path
):
    labels = values_by_doc_id(stored(sample, "labels"), "quality")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts}
    flipped_labels = [
        (doc_id, label ^ held_out[doc_id], 0) for doc_id, label in labels.items()
    ]
    pq.write_table(
        arrow_table(flipped_labels, TABLE_SCHEMAS["labels"]),
        tmp_path / "labels.parquet",
    )
    pq.write_table(stored(sample, "documents"), tmp_path / "documents.parquet")
    scores = queries.quality_scores(spark, str(tmp_path)).toArrow()
    assert values_by_doc_id(scores, "held_out") == held_out
    predicted = values_by_doc_id(scores, "predicted")
    assert (
        np.mean(
            [
                predicted[doc_id] == labels[doc_id]
                for doc_id in labels
                if held_out[doc_id]
            ]
        )
        >= 0.97
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample, vocabulary):
    edge_case_df = table(
        spark,
        [(*row, None, None, None) for row in edge_case_documents()],
        TABLE_SCHEMAS["documents"],
    )
    sample_df = queries.read_table(spark, sample, "documents").where("doc_id > 10")
    stage_dfs = [sample_df.unionByName(edge_case_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, redacted, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    toxic_labels = values_by_doc_id(stored(sample, "labels"), "toxic")
    retained = dict(non_toxic)
    assert (
        np.mean(
            [
                (doc_id in retained) != label
                for doc_id, label in toxic_labels.items()
                if doc_id > 10
            ]
        )
        >= 0.97
    )
    edges = brute_force_pairs([plain_fingerprint(text) for _, text in non_toxic])
    component_ids = reference_component_ids([doc_id for doc_id, _ in non_toxic], edges)
    assert deduplicated == list(
        {row: 1 for row, min_id in zip(non_toxic, component_ids) if row[0] == min_id}
    )
    for (doc_id, text), row in zip(deduplicated, redacted, strict=True):
        if row != (doc_id, reference_text := reference_redaction(text)):
            # Adjacent numbers are redacted even where the base patterns don't match them.
            assert re.fullmatch(
                "[+0-9 ().-]+".join(
                    map(re.escape, row[1].split(IDENTIFIER_PLACEHOLDER))
                ),
                reference_text,
            )
    assert redacted != deduplicated
    assert stage_dfs[3].where("NOT n_chars <=> length(text)").isEmpty()
    assert set(mixed) < set(redacted) and len(set(mixed)) == len(mixed) > 0.9 * len(
        redacted
    )
    expected_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(vocabulary, [text for _, text in mixed])
    )
    assert stage_dfs[-1].groupBy().sum("length").first()[0] == expected_tokens
