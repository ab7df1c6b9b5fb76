"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. Every
stage except the last preserves the input schema. See the operators in `tripmart.llm` for how nulls,
empty texts, ties and duplicate rows are handled. All stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.mixing import mix_sources
from tripmart.llm.packing import pack_documents
from tripmart.llm.pii import redact_personal_data
from tripmart.llm.queries import (
    END_OF_DOCUMENT_ID,
    REJECTED_CATEGORIES,
    train_moderation_chain,
    read_table,
)
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.toxicity import drop_toxic
from tripmart.llm.vocabulary import Vocabulary
from tripmart.session import build_session_for_folder
from tripmart.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_moderation_chain(spark, sf_dir), REJECTED_CATEGORIES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weight, downsampling those over their share."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece with its token IDs and their CRC32."""
    pieces = pack_documents(docs, Vocabulary.read(), END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session_for_folder(args.source), args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()
