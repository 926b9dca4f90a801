"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept. All but the last return the columns of the
documents table; the last returns the place of every token piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.llm.common import table, written
from marketfold.llm.lines import drop_repeated_lines
from marketfold.llm.mixing import mixed
from marketfold.llm.packing import packed, tokenizer_file
from marketfold.llm.quality import keep_sound
from marketfold.llm.simhash import keep_first_copies

STAGES = [
    ("quality rules", lambda spark, docs, sf_dir: keep_sound(docs)),
    ("line dedup", lambda spark, docs, sf_dir: drop_repeated_lines(docs)),
    ("near duplicates", lambda spark, docs, sf_dir: keep_first_copies(docs)),
    ("source mix", lambda spark, docs, sf_dir: mixed(docs)),
    ("packing", lambda spark, docs, sf_dir: packed(docs, tokenizer_file())),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
