"""Turn raw documents into packed training sequences.

Each stage works on all that the one before it kept.  Every stage but the last returns the
columns of ``documents``; results are written as Parquet between stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import packing, quality_rules, repeated_spans, simhash, source_mixing
from ledgerflow.llm.jobs import SAMPLE, table, tokenizer_file
from ledgerflow.llm.labelled import labelled_sample
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import row_key


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all columns besides those of ``documents`` passed through it unchanged, also where
    their names are ones that an operator uses itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"_other{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        out = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return out.withColumnsRenamed({new: old for old, new in others.items()})

    return run_stage


@keeping_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    sample = labelled_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "quality", SAMPLE)
    return quality_rules.apply_rules(docs, sample).where("kept").select(docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs, words=3, radius=3)


@keeping_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of over 50 words that repeat elsewhere; documents left without text go."""
    out = repeated_spans.remove_repeated_text(docs, words=51, as_text=True)
    cut = F.size("removed") > 0
    out = out.withColumn("text", F.when(cut, F.col("kept")).otherwise(F.col("text")))
    out = out.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")))
    return out.where(~cut | F.col("text").rlike(r"\S")).select([F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])


@keeping_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    # ids can be missing or shared, so rows are named by all their columns, and equal rows add up
    rows = docs.withColumn("_row", row_key(docs))
    copies = source_mixing.mix_sources(rows, id_column="_row").groupBy("_row").agg(F.sum("copies").cast("int").alias("copies"))
    out = rows.dropDuplicates(["_row"]).join(copies.where("copies > 0"), "_row")
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
