"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order; each takes ``(spark, docs, root)`` and works on what the one
before it kept: quality rules drop clutter, one document of each near-duplicate group stays,
personal data is masked, sources are mixed to their target weights, and the rest is packed: the result
has the token ids of each piece, with its place in a sequence.
All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, packing, pii, quality_rules, simhash
from staylens.llm.tables import read, staged


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.quality_rules(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.simhash_near_duplicates(docs, shingle_words=3, distance=2).where("kept").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    masked = pii.redact(pii.find_personal_data(docs)).select(*docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix(docs).where("sampled").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, path, with_ids=True))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the documents in ``root``; each stage's result is written and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
