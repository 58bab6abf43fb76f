"""From raw documents to training tokens, in five stages.

``run(spark, root)`` rejects low-quality documents and boilerplate lines,
keeps one document of each near-duplicate group, masks personal data, mixes
the sources to their target weights and encodes what is left. Every stage
works on all documents that the one before it kept, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nordlys.llm import bpe, line_frequency, near_duplicates, personal_data, source_mixing
from nordlys.session import checkpoint_dir
from nordlys.sources.io import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return line_frequency.keep_good_documents(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return personal_data.mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return source_mixing.apply_mix(docs, source_mixing.repeating_weights(docs, (5, 2, 1)))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.encode_documents(docs, keep=("doc_id", "source"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicate),
    ("personal data", private),
    ("source mixing", mixing),
    ("encoding", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the training mix. Each stage is stored as Parquet in a new
    folder below the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
