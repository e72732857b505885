"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def joined_labels(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the given links."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at its smallest one; keeps components as they are."""
    both = links.union(links.select("low", "node")).where("node <> low")
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node")


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, low``: the smallest node of its component for every node that has a link.

    ``links`` has the columns ``node`` and ``low``, in either order.  Each round joins the links
    with every node's smallest neighbour, which halves distances, so few rounds are needed even
    for long chains.  Nodes with very many links are spread by Spark's skew handling, as only
    minima are aggregated.
    """
    links = links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    links = stored(links.where("node <> low").distinct(), "links")
    before = None
    for _ in range(most_rounds):
        large = _star(links).where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.where("node <> low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            least.select("node", F.col("least").alias("low"))
        )
        links = stored(small.where("node <> low").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("node", "low").cast("long"))).first()
        if state == before:
            roots = links.select(F.col("low").alias("node")).distinct()
            return links.unionByName(roots.withColumn("low", F.col("node")))
        before = state
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
