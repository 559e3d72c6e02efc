"""The corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``documents`` has ``doc_id, text, source``, ``pages`` has ``page_id, url, html`` and ``benchmark`` has
``item_id, text``. Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm import (
    alignment,
    decontaminate,
    languages,
    licenses,
    lines,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
)
from incident_analytics.llm.storage import read_documents
from incident_analytics.sources.tables import read_named, shared_dir

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of each document, and whether it exceeds the context of 4,096 tokens."""
    counts = token_counts.token_counts(read_documents(spark, tables_dir), tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    return quality.assess(read_documents(spark, tables_dir)).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes that earlier documents hold are removed."""
    return repeats.remove_repeats(read_documents(spark, tables_dir), 50).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["length"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has, and how many repeat an earlier one, also with a word replaced."""
    return lines.repeated_lines(read_documents(spark, tables_dir)).select("doc_id", "n_lines", F.size("repeats").alias("n_repeats"), "repeats")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that documents hold."""
    return licenses.find_licenses(read_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal digits and its group of near duplicates."""
    found = simhash.near_duplicates(read_documents(spark, tables_dir), shingle_words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold passages of."""
    return decontaminate.benchmark_matches(read_documents(spark, tables_dir), read_named(spark, tables_dir, "benchmark"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and give each document's place and checksum as read back."""
    path = f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer("word_bpe_49k.json"), 1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones; the last third is held out to measure accuracy."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.learn(docs.where(~held_out))
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model overlap in each document."""
    return alignment.align_corpus(read_documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
