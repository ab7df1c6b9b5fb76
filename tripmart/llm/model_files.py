"""Save and load trained classifiers as JSON so that downstream jobs score with the same model.

Writes are atomic on any file system that Spark supports and never overwrite an existing file.
Weights round-trip exactly. Unlike a pickle, a model file can't execute code when loaded.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tripmart.llm.quality import Network
from tripmart.llm.toxicity import ClassifierChain, CategoryClassifier
from tripmart.storage.files import FileStore


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    _save(spark, path, "toxicity_chain", asdict(chain))


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    fields = _load(spark, path, "toxicity_chain")
    return ClassifierChain(
        tuple(fields["categories"]),
        tuple(CategoryClassifier(**params) for params in fields["links"]),
    )


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    _save(spark, path, "quality_network", network._asdict())


def load_network(spark: SparkSession, path: str) -> Network:
    return Network(**_load(spark, path, "quality_network"))


def _save(spark: SparkSession, path: str, model_type: str, fields: dict) -> None:
    def encode_array(array: np.ndarray) -> dict:
        return {"dtype": array.dtype.name, "values": array.tolist()}

    store = FileStore(spark, path)
    store.create_text(
        store.full_path(path), json.dumps({model_type: fields}, default=encode_array)
    )


def _load(spark: SparkSession, path: str, model_type: str) -> dict:
    def decode_array(fields: dict) -> dict | np.ndarray:
        return (
            np.array(fields["values"], fields["dtype"]) if "dtype" in fields else fields
        )

    payload = json.loads(
        FileStore(spark, path).read_text(path), object_hook=decode_array
    )
    if model_type not in payload:
        raise ValueError(f"{path} holds no {model_type}")
    return payload[model_type]
