"""The operators applied to the tables of a folder, with the settings for production.

Each function takes ``(spark, root)`` and returns one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (chat, collocations, divergence, embeddings, language_id, mixing, packing, pii, quality_model,
               quality_rules, simhash, token_files, toxicity)
from ..session import work_dir
from .samples import fold, labelled_sample
from .tables import read


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all vectors with one label, at a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read(spark, root, "embeddings")).select(
        "vec_id", F.col("n_links"), "component_id", "kept")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's sampling probability and draw for a mix of sources, languages and topics."""
    return mixing.mix(read(spark, root, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(read(spark, root, "documents"), path))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model of those outside fold 0 of 5."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 5) == 0
    sample = labelled_sample(docs, read(spark, root, "labels").where(~held_out), "toxic", 2500, windows=False)
    scored = toxicity.tag_documents(docs.select("doc_id", "text"), toxicity.fit(sample))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, at most two bits apart."""
    return simhash.simhash_near_duplicates(
        read(spark, root, "documents"), shingle_words=3, distance=2, columns=["doc_id"]).select(
        "doc_id", "fingerprint", "component_id", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, by a network trained on those outside fold 2 of 4."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 4) == 2
    sample = labelled_sample(docs, read(spark, root, "labels").where(~held_out), "quality", 1200)
    scored = quality_model.score_quality(docs.select("doc_id", "text"), quality_model.fit(sample))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def _hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def chat_digest(rows: DataFrame) -> DataFrame:
    """Conversations formatted as chats, and what reading them back gives: one row for each."""
    chats = chat.format_conversations(chat.threads(rows))
    turns = chats.select(F.col("tree.conv").alias("conv_id"), "formatted", "loss_spans",
                         chat.read_back(F.col("formatted")).alias("turns"))
    loss = F.array_join(F.transform("loss_spans", lambda s: chat.unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _hex(told).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _hex(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by samples of those outside fold 2 of 4."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 4) == 2
    parser = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), parser).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _spans_text(spans: str) -> Column:
    kind = F.array(*map(F.lit, pii.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by standard format, and all spans."""
    found = pii.find_personal_data(read(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, _hex(_spans_text("base_spans")).alias("base_sha256"),
                        _spans_text("spans").alias("spans"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for each document."""
    return quality_rules.quality_rules(read(spark, root, "documents"), columns=["doc_id"])


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of each language, over all documents."""
    return collocations.collocations(read(spark, root, "documents"))


def source_distances(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark them."""
    return divergence.source_divergence(read(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids, written to files and read back: places, lengths and checksums."""
    files = work_dir(spark, "token_files")
    token_files.write_tokens(read(spark, root, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return token_files.read_tokens(spark, files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
