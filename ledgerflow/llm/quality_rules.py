"""Quality rules: counted properties of a text, and a trained verdict on its wording.

The verdict is a logistic regression over hashed word and character n-grams.  Its score is
calibrated on documents it was not trained on, so fixed probabilities can serve as thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import BLANK, SpanHashes, Texts, map_texts, mix

#: Hash buckets of all n-grams together, a power of two.
BUCKETS = 1 << 17
WINDOW = 5
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

#: Documents with fewer words, or with more of their words in repeated windows, fail outright.
LEAST_WORDS = 10
MOST_REPEATED = 0.2
#: Calibrated probability of good quality from which a document is kept.
KEPT_FROM = 0.3


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, how often its hash occurs in its text, and whether it is the first time."""
    key = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(key), bool)
    is_first[first] = True
    return counts[inverse], is_first


def windows(owner: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of five words, and how often the window occurs in its text."""
    count = max(0, len(words) - WINDOW + 1)
    window = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        window = mix(window + words[i : i + count])
    at = np.flatnonzero(owner[:count] == owner[len(owner) - count :])
    return at, repeats(owner[at], window[at])[0]


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    hashes = SpanHashes(texts.data)
    starts, ends = texts.words()
    owner = texts.owner(starts)
    n_words = np.bincount(owner, minlength=len(texts))
    in_word = ~BLANK[texts.data] & ((texts.data & 0xC0) != 0x80)

    lo, hi = texts.lines()
    has_word = np.searchsorted(starts, hi) > np.searchsorted(ends, lo, side="right")
    lo, hi = lo[has_word], hi[has_word]
    line_owner = texts.owner(lo)
    _, first = repeats(line_owner, hashes.spans(lo, hi))

    words = hashes.spans(starts, ends)
    at, seen = windows(owner, words)
    again = at[seen > 1]
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + WINDOW, -1)
    covered = np.cumsum(steps[:-1]) > 0
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(in_word),
        "n_symbols": texts.per_text(SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner[~first], minlength=len(texts)),
        "n_repeat_words": np.bincount(owner[covered], minlength=len(texts)),
    }


def hashed_grams(texts: Texts, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word, word-pair and 3-character features as (text, bucket), one pair of arrays per kind."""
    hashes = SpanHashes(texts.data)
    starts, ends = texts.words()
    owner = texts.owner(starts)
    words = hashes.spans(starts, ends)
    same = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] + mix(words[1:]))[same]
    grams = hashes.grams(3)
    at = np.arange(len(grams))
    of = np.repeat(np.arange(len(texts)), texts.sizes)[: len(grams)]
    inside = at + 3 <= texts.bounds[of + 1]
    kinds = ((owner, words), (owner[1:][same], pairs), (of[inside], grams[inside]))
    part = buckets // 4  # a power of two, as buckets is
    return [(o, (h & np.uint64(part - 1)).view(np.int64) + i * part) for i, (o, h) in enumerate(kinds)]


@dataclass
class GramClassifier:
    """Logistic regression on the relative frequencies of hashed n-grams, with a calibrated scale."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, texts: Texts) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for owner, bucket in hashed_grams(texts, len(self.weights)):
            total = np.bincount(owner, self.weights[bucket], minlength=len(texts))
            out += total / np.maximum(1, np.bincount(owner, minlength=len(texts)))
        return out

    def probability(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.raw(texts) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, size: int, rounds: int = 70, decay: float = 1e-6
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, both labels weighing the same."""
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    weights, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(row, value * weights[column], minlength=len(label)) + bias
        error = (sigmoid(score) - label) * share
        slope = np.append(np.bincount(column, value * error[row], minlength=size) + decay * weights, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.8 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(sample: pd.DataFrame, buckets: int = BUCKETS) -> GramClassifier | None:
    """Fit on four fifths of the sample and calibrate on the rest; None without both labels."""
    if sample["label"].nunique() < 2:
        return None
    label = sample["label"].to_numpy(np.float64)
    blocks = [(i, Texts(pa.array(sample["text"].iloc[i : i + 50], pa.string()))) for i in range(0, len(label), 50)]
    rows, columns, values = [], [], []
    for start, texts in blocks:
        for owner, bucket in hashed_grams(texts, buckets):
            key, counts = np.unique(owner * buckets + bucket, return_counts=True)
            totals = np.bincount(owner, minlength=len(texts))
            rows.append(start + key // buckets)
            columns.append(key % buckets)
            values.append(counts / totals[key // buckets])
    row, column, value = (np.concatenate(x) for x in (rows, columns, values))
    held = np.arange(len(label)) % 5 == 0
    if len(np.unique(label[held])) < 2 or len(np.unique(label[~held])) < 2:
        held[:] = False
    used = ~held[row]
    position = np.cumsum(~held) - 1
    model = GramClassifier(*fit_logistic(position[row[used]], column[used], value[used], label[~held], buckets))
    if held.any():
        score = np.concatenate([model.raw(texts) for _, texts in blocks])[held]
        scale = max(1e-9, float(np.abs(score).max()))
        at = np.arange(held.sum())
        slope, shift = fit_logistic(at, np.zeros(len(at), np.int64), score / scale, label[held], 1, 400, 1e-3)
        model.slope, model.shift = float(slope[0]) / scale, shift
    return model


def apply_rules(
    docs: DataFrame, sample: pd.DataFrame, threshold: float = KEPT_FROM, text_column: str = "text"
) -> DataFrame:
    """``docs`` with the base counts, ``base_failed``, ``quality`` (a probability) and ``kept``.

    ``sample`` holds labelled texts (``text``, ``label`` 1 for good).  Without both labels there
    is no verdict: quality is null and the base rules decide alone.  Null texts have no words
    and fail.  Columns of the same names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sample))

    def judge(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
        counts = base_counts(texts)
        failed = (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
        if model.value is None:
            quality, good = pa.nulls(len(texts), pa.float64()), True
        else:
            quality = pa.array(model.value.probability(texts))
            good = quality.to_numpy() >= threshold
        return [*(pa.array(x, pa.int64()) for x in counts.values()), pa.array(failed), quality, pa.array(~failed & good)]

    added = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return map_texts(docs, text_column, StructType.fromDDL(f"{added}, base_failed boolean, quality double, kept boolean"), judge)
