"""Quality score of a text by vote of its nearest labelled texts.

Labelled texts become latent-semantic vectors: counts of hashed n-grams and of how often their
windows of words repeat, weighted by rarity and projected on the strongest directions of the labelled sample.  Every other text is projected the
same way and compared with all labelled vectors, in blocks; the labels of the closest ones are
averaged, weighted by cosine similarity.  The vectors are broadcast; their number is a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.quality_rules import hashed_grams, windows
from ledgerflow.llm.texts import SpanHashes, Texts, map_texts

BUCKETS = 1 << 13
DIRECTIONS = 32
NEIGHBOURS = 15
#: Similarity counts with this power, so the closest texts weigh most.
SHARPNESS = 4


def repetition(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Repetition features as (text, bucket): the scale of how often each window of words occurs."""
    starts, ends = texts.words()
    owner = texts.owner(starts)
    at, seen = windows(owner, SpanHashes(texts.data).spans(starts, ends))
    return owner[at], buckets - 8 + np.minimum(7, np.log2(seen).astype(np.int64))


def term_weights(texts: Texts, buckets: int = BUCKETS) -> np.ndarray:
    """Log-damped n-gram frequencies, one dense row per text; each kind of n-gram has unit length."""
    out = np.zeros((len(texts), buckets), np.float32)
    part = buckets // 4
    for i, (owner, bucket) in enumerate((*hashed_grams(texts, buckets), repetition(texts, buckets))):
        place = owner * part + (bucket - i * part)
        counts = np.bincount(place, minlength=len(texts) * part).reshape(-1, part).astype(np.float32)
        np.log1p(counts, out=counts)
        counts /= np.maximum(1e-9, np.sqrt(np.einsum("ij,ij->i", counts, counts)))[:, None]
        out[:, i * part : (i + 1) * part] = counts
    return out


@dataclass
class NeighbourVote:
    """Labelled vectors of unit length, and the projection that makes them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, texts: Texts) -> np.ndarray:
        found = term_weights(texts, len(self.projection)) @ self.projection
        return found / np.maximum(1e-9, np.linalg.norm(found, axis=1))[:, None]

    def score(self, texts: Texts) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest; the sample's share if none is alike."""
        alike = np.maximum(self.project(texts) @ self.vectors.T, 0)
        most = min(NEIGHBOURS, alike.shape[1])
        nearest = np.argpartition(-alike, most - 1, axis=1)[:, :most]
        weight = np.take_along_axis(alike, nearest, axis=1).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        vote = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-12, vote, self.labels.mean()), 0, 1)


def train(sample: pd.DataFrame, buckets: int = BUCKETS) -> NeighbourVote | None:
    """Latent-semantic vectors of the sample's texts; None for an empty sample."""
    if sample.empty:
        return None
    blocks = [sample["text"].iloc[i : i + 50] for i in range(0, len(sample), 50)]
    terms = np.concatenate([term_weights(Texts(pa.array(b, pa.string())), buckets) for b in blocks])
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = terms * rarity
    # truncated singular value decomposition by iteration on a random start
    size = min(DIRECTIONS, *weighted.shape)
    basis = np.random.default_rng(0).standard_normal((buckets, size)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    projection = (rarity[:, None] * basis).astype(np.float32)
    vectors = terms @ projection
    vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1))[:, None]
    return NeighbourVote(projection, vectors, sample["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, sample: pd.DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely the text has label 1, from 0 to 1.

    ``sample`` holds labelled texts (``text``, ``label``).  Null and empty texts are alike to
    nothing and get the sample's share of label 1.  An empty sample gives 0.5 to all.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sample))

    def score(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.full(len(texts), 0.5) if model.value is None else model.value.score(texts))]

    return map_texts(docs, text_column, StructType.fromDDL("score double"), score)
