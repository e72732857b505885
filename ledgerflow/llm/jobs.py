"""The corpus jobs: one function per job, taking ``(spark, source_root)``.

Tables are read from ``<source_root>/<table>.parquet``.  Each job runs its operator over the
whole table and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    cross_entropy,
    divergence,
    language_id,
    ordered_packing,
    packing,
    page_text,
    periodic_runs,
    quality_neighbours,
    quality_rules,
    simhash,
    source_mixing,
    top_vectors,
)
from ledgerflow.llm import repeated_spans as spans
from ledgerflow.llm.labelled import labelled_sample

#: Training documents of each label, at most.
SAMPLE = 1000
#: Documents of each language that language identification learns from, at most.
LANGUAGE_SAMPLE = 500


def table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by checksum of its id, for holding documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_text_removal(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: bytes, bytes in 400-byte strings that also start elsewhere, and what is left."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    out = spans.remove_repeated_text(docs, length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return out.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: SimHash of its 3-word shingles and the smallest id of its group (3 bits)."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    out = simhash.near_duplicates(docs, words=3, radius=3)
    return out.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: its words and how many of them a mix of the sources takes (weights 5, 2, 1)."""
    docs = table(spark, source_root, "documents").select("doc_id", "source", "text")
    out = source_mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0)
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_by_neighbours(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: quality score by its nearest labelled documents; one fold in five is held out."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    learned = table(spark, source_root, "labels").where(fold(5) != 0)
    sample = labelled_sample(docs, learned, "quality", SAMPLE)
    out = quality_neighbours.score_quality(docs, sample)
    predicted = (F.col("score") >= 0.3).cast("int")
    return out.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def token_packing(spark: SparkSession, source_root: str) -> DataFrame:
    """Per piece of a document: its tokens and its place in a sequence of 2048 tokens."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


def quality_verdicts(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: counted text properties, whether base rules fail it, and whether it is kept."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, table(spark, source_root, "labels"), "quality", SAMPLE)
    out = quality_rules.apply_rules(docs, sample)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*columns, *(c for c in out.columns if c not in (*columns, "text")))


def nearest_vectors(spark: SparkSession, source_root: str) -> DataFrame:
    """The five rows of highest integer inner product for every fiftieth vector."""
    vectors = table(spark, source_root, "embeddings").select("vec_id", "embedding")
    return top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def closeness_to_good_text(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: per-byte losses under models of well-rated and of all text, and their difference."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    return cross_entropy.score_documents(docs, table(spark, source_root, "labels").where("quality = 1"))


def document_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: predicted language and its probability; one fold in three is held out."""
    docs = table(spark, source_root, "documents").select("doc_id", "text", "lang")
    sample = language_id.language_sample(docs.where(fold(3) != 1), LANGUAGE_SAMPLE)
    out = language_id.identify_languages(docs.select("doc_id", "text"), sample)
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, source_root: str) -> DataFrame:
    """Per page: the main text and its length in characters."""
    pages = table(spark, source_root, "pages").select("page_id", "url", "html")
    out = page_text.extract_text(pages)
    return out.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, text``: its periodic runs, the longest of them, and checksums of all
    runs and of the text with each run cut to one period."""
    out = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    out = out.withColumn("longest", longest)
    length, period = -F.col("longest.l"), F.col("longest.p")
    return out.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.s").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("-longest.l * 1000 div longest.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def ordered_token_packing(spark: SparkSession, source_root: str) -> DataFrame:
    """Per piece of a document: its place in sequences that keep the documents' order."""
    docs = table(spark, source_root, "documents").select("doc_id", "text")
    return ordered_packing.pack_in_order(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_mark=1)


def source_word_divergence(spark: SparkSession, source_root: str) -> DataFrame:
    """Per source of a language: how far the other sources' words are from its own, and its marked words."""
    return divergence.source_divergence(table(spark, source_root, "documents"), least_documents=30, most_terms=50)
