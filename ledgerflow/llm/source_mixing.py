"""Mix sources of documents to target weights by Pareto order sampling.

Sources share a number of words by weight, but none is taken more than a given number of times;
what it cannot take goes to the others.  A source's target over its size says how often each of
its documents is wanted.  The whole part of that number is certain.  For the rest, documents are
ranked by random odds over inclusion odds, and the lowest ranks are taken until the words match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import map_texts, word_counts

#: Ranks are first summed in this many classes, so only documents of one class need sorting.
CLASSES = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per ``source`` of ``sizes``: ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take ``weights`` in turn.  Together they get
    ``share`` of all words, none over ``most`` times its size; the excess goes to the others by
    weight.  Sources are ordered by when they reach their limit as the common level rises.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(weights)))))
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # the level rises with each source that reaches its limit, and is highest where none is left
    sources = sources.withColumn("level", (total - before) / open_weight)
    sources = sources.withColumn("level", F.max("level").over(everything))
    target = F.least(limit, F.col("level") * F.col("weight"))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _joined(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of the per-source ``table``; null is a source like any other."""
    table = table.withColumnRenamed("source", "_source")
    return rows.join(table, rows["source"].eqNullSafe(table["_source"]), "left").drop("_source")


def pareto_rank(chance: Column, *key: Column | str) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; the random number comes from ``key``."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("pareto"), *key), 11) + 0.5) / float(1 << 53)
    ratio = F.try_divide(draw / (1 - draw) * (1 - chance), chance)
    return F.coalesce(ratio / (1 + ratio), F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document ``id, source, size, source_size, target, copies``.

    ``size`` counts words (null text: 0) and ``copies`` is how often the mix takes the document.
    Reruns agree, as random numbers come from ids.  After the ranks have chosen, one document
    per source is added or left out where that brings its words nearer to the target.  Rows that
    share an id are chosen together.
    """
    sizes = map_texts(
        docs.select(F.col(id_column).alias("_id"), F.col("source"), F.col(text_column).alias("_text")),
        "_text",
        StructType.fromDDL("size bigint"),
        lambda texts, _: [word_counts(texts)],
        ["_id", "source"],
    )
    sizes = stored(sizes, "document-sizes")
    targets = source_targets(sizes, weights, share, most)
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    certain = F.floor(wanted + 1e-9)
    targets = targets.withColumn("certain", certain).withColumn("chance", F.greatest(wanted - certain, F.lit(0.0)))
    targets = stored(targets.withColumn("rest", F.col("chance") * F.col("source_size")), "source-targets")

    ranked = _joined(sizes, targets).withColumn("rank", pareto_rank(F.col("chance"), "_id"))
    ranked = ranked.withColumn("class", F.least(F.floor(F.col("rank") * CLASSES), F.lit(CLASSES - 1)).cast("int"))
    classes = ranked.where("chance > 0").groupBy("source", "class").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("class"))
    border = classes.withColumn("upto", so_far).where("upto >= rest").groupBy("source")
    border = border.agg(F.min(F.struct("class", (F.col("upto") - F.col("words")).alias("before"))).alias("border"))
    border = border.select("source", F.col("border.class").alias("border"), F.col("border.before").alias("before"))
    ranked = _joined(ranked, border)

    inside = Window.partitionBy("source").orderBy("rank", "_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    at_border = ranked.where("class = border").withColumn("extra", (middle < F.col("rest")).cast("int"))
    others = ranked.where("class <> border OR border IS NULL")
    below = (F.col("chance") > 0) & (F.col("border").isNull() | (F.col("class") < F.col("border")))
    chosen = stored(others.withColumn("extra", below.cast("int")).unionByName(at_border), "chosen-documents")

    gaps = chosen.groupBy("source").agg(
        (F.first("rest") - F.sum(F.col("extra") * F.col("size"))).alias("gap"), F.first("certain").alias("whole")
    )
    near = _joined(chosen.select("_id", "source", "size", "extra"), gaps)
    fits = F.when(F.col("gap") > 0, (F.col("extra") == 0) & (F.col("whole") < most)).otherwise(F.col("extra") == 1)
    left = F.abs(F.abs("gap") - F.col("size"))
    last = near.where(fits & (left < F.abs("gap"))).groupBy("source").agg(F.min(F.struct(left.alias("left"), "_id")).alias("last"))
    out = _joined(chosen, last.select("source", F.col("last._id").alias("last"), F.lit(True).alias("changed")))
    changed = F.coalesce(F.col("changed") & F.col("_id").eqNullSafe(F.col("last")), F.lit(False))
    copies = F.col("certain") + F.when(changed, 1 - F.col("extra")).otherwise(F.col("extra"))
    return out.select(F.col("_id").alias(id_column), "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
