"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns documents again; the last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.line_dedup import without_repeated_lines
from furrow.llm.mixing import mixed_sources
from furrow.llm.near_duplicates import near_duplicates
from furrow.llm.packing import packed, tokenized_pieces
from furrow.llm.quality import quality_scores
from furrow.llm.tables import stored, table
from furrow.llm.toxicity import toxicity_scores


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts and that are not toxic."""
    labels = table(spark, sf_dir, "labels")
    # Stored in between, so that a task runs one Python worker at a time.
    civil = stored(toxicity_scores(docs, labels).where("not toxic").select(*docs.columns), "not-toxic")
    return quality_scores(civil, labels).where("accepted").select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without any words go."""
    cleaned = without_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which are at least 80% alike."""
    kept = near_duplicates(docs, percent=80).where("kept").select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
    own = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64(F.col("text").cast("binary")) == F.col("_version"))
    named = docs.join(kept.distinct(), own).dropDuplicates(["_doc", "_version"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, small sources up to 1.5 times as often as the largest."""
    return mixed_sources(docs).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1,024 tokens.

    Documents can't inject special tokens by spelling them out."""
    return packed(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True, special=False))


STAGES = [
    ("quality", good_documents),
    ("line dedup", distinct_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
