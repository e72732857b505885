"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read in segments.  One network reads each segment forwards and one backwards; both
states together label every byte, and a text's languages are the mean over its bytes.  The
network is trained here by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import Texts, map_texts

SEGMENT = 64
HIDDEN = 8
#: Segments read at once, so that a step's arrays stay in the processor's cache.
BATCH = 1024
UNKNOWN = "und"


def segments(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as (segment, place), how many of each segment are text, and the segment's text."""
    count = -(-texts.sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = texts.bounds[owner] + step * SEGMENT
    used = np.minimum(SEGMENT, texts.bounds[owner + 1] - starts)
    places = np.minimum(starts[:, None] + np.arange(SEGMENT), max(0, len(texts.data) - 1))
    return np.where(np.arange(SEGMENT) < used[:, None], texts.data[places] if len(owner) else 0, 0), used, owner


class ByteNetwork:
    """Gated recurrent units in both directions; index 0 of the weights reads forwards, 1 backwards.

    Arrays keep the segments last, so each step works on long contiguous rows.  Rows of the
    gates are, in turn, how much of the state to keep, how much to use, and the new state.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages = languages
        shapes = {
            "bytes": (2, 3 * HIDDEN, 256),
            "state": (2, 3 * HIDDEN, HIDDEN),
            "label": (len(languages), 2 * HIDDEN),
            "bias": (len(languages), 1),
        }
        self.weights = {k: (draw.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, as (place, both directions, segment)."""
        bytes_, state = self.weights["bytes"], self.weights["state"]
        both, size = 2 * HIDDEN, len(data)
        h = np.zeros((2, HIDDEN, size), bytes_.dtype)
        out = np.empty((SEGMENT, both, size), bytes_.dtype)
        given, own = (np.empty((2, 3 * HIDDEN, size), bytes_.dtype) for _ in range(2))
        places = np.ascontiguousarray(data.T).astype(np.intp)
        for t in range(SEGMENT):
            np.take(bytes_[0], places[t], axis=1, out=given[0], mode="clip")
            np.take(bytes_[1], places[SEGMENT - 1 - t], axis=1, out=given[1], mode="clip")
            np.matmul(state, h, out=own)
            gates, new = given[:, :both], given[:, both:]
            gates += own[:, :both]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new += use * own[:, both:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((h.copy(), own[:, both:].copy(), keep.copy(), use.copy(), new.copy()))
            h -= new
            h *= keep
            h += new
            out[t, :HIDDEN], out[SEGMENT - 1 - t, HIDDEN:] = h[0], h[1]
        return out

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.weights["label"], states)
        scores += self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label_bytes(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte, as (place, language, segment)."""
        return self._label(self.read(data))

    def gradients(self, data: np.ndarray, used: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, through time in both directions."""
        trace: list = []
        states = self.read(data, trace)
        error = self._label(states)
        error[:, language, np.arange(len(data))] -= 1
        error *= (np.arange(SEGMENT)[:, None] < used)[:, None] / np.float32(used.sum())
        found = {"label": np.matmul(error, states.transpose(0, 2, 1)).sum(axis=0), "bias": error.sum(axis=(0, 2))[:, None]}
        found["state"] = np.zeros_like(self.weights["state"])
        back = np.matmul(self.weights["label"].T, error)
        carried = np.zeros((2, HIDDEN, len(data)), np.float32)
        turned = self.weights["state"].transpose(0, 2, 1)
        inputs = np.empty((2, 3 * HIDDEN, SEGMENT, len(data)), np.float32)
        for t in range(SEGMENT - 1, -1, -1):
            before, own, keep, use, new = trace[t]
            slope = carried + np.stack([back[t, :HIDDEN], back[SEGMENT - 1 - t, HIDDEN:]])
            d_new = slope * (1 - keep) * (1 - new**2)
            d_keep = slope * (before - new) * keep * (1 - keep)
            d_use = d_new * own * use * (1 - use)
            d_given = np.concatenate([d_keep, d_use, d_new], axis=1)
            inputs[0, :, t], inputs[1, :, SEGMENT - 1 - t] = d_given
            d_own = np.concatenate([d_keep, d_use, d_new * use], axis=1)
            found["state"] += np.matmul(d_own, before.transpose(0, 2, 1))
            carried = slope * keep + np.matmul(turned, d_own)
        seen = np.ascontiguousarray(data.T).ravel()
        sums = [np.bincount(seen, row.ravel(), minlength=256) for side in inputs for row in side]
        found["bytes"] = np.array(sums).reshape(self.weights["bytes"].shape)
        return found

    def classify(self, texts: Texts) -> np.ndarray:
        """Mean probability of each language over a text's bytes, one row per text."""
        data, used, owner = segments(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(owner), BATCH):
            inside = (np.arange(SEGMENT)[:, None] < used[i : i + BATCH]).astype(np.float32)
            found = np.einsum("tls,ts->sl", self.label_bytes(data[i : i + BATCH]), inside)
            np.add.at(sums, owner[i : i + BATCH], found)
        return sums / np.maximum(1, texts.sizes)[:, None]


def train(sample: pd.DataFrame, rounds: int = 150, batch: int = 256, rate: float = 0.03) -> ByteNetwork | None:
    """Fit the network to ``text, lang`` rows, each language drawn equally often; None without rows."""
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    network, draw = ByteNetwork(languages), np.random.default_rng(1)
    data, used, owner = segments(Texts(pa.array(sample["text"], pa.string())))
    if not len(owner):
        return None
    language = sample["lang"].map(languages.index).to_numpy()[owner]
    weight = 1 / np.bincount(language, minlength=len(languages))[language]
    order = draw.choice(len(data), size=rounds * batch, p=weight / weight.sum())
    first = {k: np.zeros_like(w) for k, w in network.weights.items()}
    second = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(rounds):
        at = order[step * batch : (step + 1) * batch]
        found = network.gradients(data[at], used[at], language[at])
        for k, slope in found.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            size = rate * (1 - step / rounds) / (1 - 0.9 ** (step + 1)) * np.sqrt(1 - 0.99 ** (step + 1))
            network.weights[k] -= (size * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return network


def language_sample(docs: DataFrame, most: int, text_column: str = "text") -> pd.DataFrame:
    """Up to ``most`` documents of each known language, by smallest hashed id, as ``text, lang``."""
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct()
    place = F.shiftrightunsigned(F.xxhash64("_id"), 11) / float(1 << 53)
    # places are spread evenly over 0..1, so about twice the wanted number is left to be ranked
    sizes = known.groupBy("_lang").agg(F.count(F.lit(1)).alias("_size"))
    near = known.join(F.broadcast(sizes), "_lang").where(place * F.col("_size") <= 2 * most + 100)
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(place, "_id"))
    picked = near.withColumn("_rank", rank).where(F.col("_rank") <= most).select("_id", "_lang")
    found = docs.join(F.broadcast(picked), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
    rows = found.select("_id", F.coalesce(text_column, F.lit("")).alias("text"), "lang").toPandas()
    return rows.sort_values(["_id", "lang", "text"], ignore_index=True)[["text", "lang"]]


def identify_languages(docs: DataFrame, sample: pd.DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over the text.

    ``sample`` holds ``text, lang`` rows to learn from.  Texts without a letter, null ones too,
    are ``und`` with score 0; so are all if there was nothing to learn from.
    """
    network = docs.sparkSession.sparkContext.broadcast(train(sample))

    def identify(texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        letters = pc.match_substring_regex(pc.fill_null(rows.column(text_column), ""), r"\p{L}").to_numpy(zero_copy_only=False)
        if network.value is None:
            letters = np.zeros(len(texts), bool)
            names, found = [UNKNOWN], np.zeros((len(texts), 1))
        else:
            names, found = network.value.languages, network.value.classify(texts)
        best = [names[i] if known else UNKNOWN for i, known in zip(found.argmax(axis=1), letters, strict=True)]
        return [pa.array(best, pa.string()), pa.array(np.where(letters, np.clip(found.max(axis=1), 0, 1), 0.0))]

    return map_texts(docs, text_column, StructType.fromDDL("lang_pred string, score double"), identify)
