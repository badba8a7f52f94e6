"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written before the next one reads it,
so a lost executor or a failed stage costs one stage at most.

    toxicity        drop documents with significant toxic passages
    near duplicates keep one document of each group of near copies
    personal data   mask e-mail and IP addresses, card and phone numbers
    source mix      repeat or leave out documents to meet each source's share
    packing         cut and pack the texts into training sequences
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import mixing, packing, pii, simhash, toxicity
from depotlens.llm.text import read
from depotlens.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without significant toxic passages, by a model of the corpus's own labels."""
    labels = read(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, each with its text and its place in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; stage results lie in the shared checkpoint folder."""
    folder, docs = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
