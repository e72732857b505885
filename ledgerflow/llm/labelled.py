"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, text_column: str = "text") -> pd.DataFrame:
    """Up to ``most`` documents of each value of ``label`` (0 and 1), as ``text, label``.

    The documents with the smallest hashed ids are taken, so reruns agree.  Ids are picked from
    the label table alone; only the picked documents' texts are read and sent.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("_id IS NOT NULL")
    order: Column = F.xxhash64("_id")
    picked = known.where("label = 0").orderBy(order, "_id").limit(most)
    picked = picked.unionByName(known.where("label = 1").orderBy(order, "_id").limit(most)).distinct()
    found = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    rows = found.select("_id", F.coalesce(text_column, F.lit("")).alias("text"), "label").toPandas()
    return rows.sort_values(["_id", "text", "label"], ignore_index=True)[["text", "label"]]
