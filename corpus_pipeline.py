"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)``; what it returns is written as Parquet and read back as the
next one's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.llm import decontaminate, lines, packing, quality, simhash
from incident_analytics.llm.queries import SEQUENCE_TOKENS, tokenizer
from incident_analytics.llm.storage import read_documents, saved
from incident_analytics.sources.tables import read_named


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier document's, also with a word replaced."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_named(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces, and where each lies in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "start"])


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
