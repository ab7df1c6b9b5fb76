"""Queries that run each corpus operator on a full source table with production settings.

The source directory contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels`
(`doc_id`, `quality`, `toxic`), `embeddings` (`vec_id`, `embedding`, `label`) and `pages`
(`page_id`, `url`, `html`), each stored as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.embedding_dedup import cluster_near_duplicates
from tripmart.llm.mixing import schedule_sources
from tripmart.llm.neighbours import find_nearest_neighbours
from tripmart.llm.packing import pack_documents
from tripmart.llm.pii import find_personal_data
from tripmart.llm.quality import score_quality, train_network
from tripmart.llm.simhash import near_copy_classes
from tripmart.llm.spans import PII_TYPES
from tripmart.llm.tokens import count_tokens
from tripmart.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from tripmart.llm.vocabulary import Vocabulary
from tripmart.llm.warc import archived_pages, read_warc, write_warc
from tripmart.storage.scratch import resolve_output_folder

TOKEN_LIMIT = 512
END_OF_DOCUMENT_ID = 1
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
REJECTED_CATEGORIES = ("toxic",)

# DuckDB reference query for the expected output of `page_archive`.
PAGE_ARCHIVE_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id > original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM judged
"""


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def train_moderation_chain(spark: SparkSession, source_dir: str) -> ClassifierChain:
    """Train a classifier chain on the `labels` table to predict spam, then toxicity."""
    labels_df = read_table(spark, source_dir, "labels").selectExpr(
        "doc_id", "1 - coalesce(quality, 1) AS spam", "toxic"
    )
    return train_chain(
        read_table(spark, source_dir, "documents"), labels_df, ("spam", "toxic")
    )


def build_piece_manifest(pieces_df: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's link count, near-duplicate cluster within its label and `kept` flag."""
    clusters_df = cluster_near_duplicates(read_table(spark, source_dir, "embeddings"))
    return clusters_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over 512 tokens."""
    docs_df = read_table(spark, source_dir, "documents")
    counts_df = count_tokens(docs_df, Vocabulary.read(tokenizer_path))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity and spam probabilities and whether it is rejected."""
    docs_df = read_table(spark, source_dir, "documents")
    return score_toxicity(
        docs_df, train_moderation_chain(spark, source_dir), REJECTED_CATEGORIES
    )


def page_archive(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to `out_dir`/warc with deduplicated payloads and list the records written."""
    warc_dir = f"{resolve_output_folder(spark, out_dir)}/warc"
    write_warc(read_table(spark, source_dir, "pages"), warc_dir)
    return archived_pages(read_warc(spark, warc_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(queries_df, embeddings_df, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a slot in a mix that interleaves sources and downweights large ones."""
    docs_df = read_table(spark, source_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs_df).select(
        "doc.*", "weight", "block", "release", "deadline", "slot", "in_mix"
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs_df = read_table(spark, source_dir, "documents")
    return build_piece_manifest(
        pack_documents(docs_df, Vocabulary.read(tokenizer_path), END_OF_DOCUMENT_ID)
    )


def text_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = near_copy_classes(read_table(spark, source_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the fixed-pattern types."""
    *base_types, discovered_type = PII_TYPES

    def count_spans(pii_type: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == pii_type)
        return F.size(spans).cast("bigint").alias(f"n_{pii_type}")

    base_spans = F.filter("spans", lambda span: span.kind != discovered_type)
    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *map(count_spans, base_types),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the ids from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs_df = read_table(spark, source_dir, "documents")
    network = train_network(
        docs_df, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs_df, network).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
