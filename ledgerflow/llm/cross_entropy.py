"""Score documents by how much better a target model predicts them than a background model.

Both models predict each byte of a text from the five before it, so they share one vocabulary in
every language.  Their counts are kept per distinct run of bytes: they grow with the corpus and
are never brought together in one place.  Texts are handled in blocks; each block sends every run
it holds once, and hears back how often the whole corpus has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import Texts, slices

#: Text bytes of a block; larger blocks send fewer rows and take more memory.
BLOCK_BYTES = 1 << 25
#: Bytes before the predicted one, and those that the fallback looks at.
CONTEXT, SHORT_CONTEXT = 5, 2
#: Weight of the fallback, in observations.
FALLBACK = 8.0

COUNTS = {"block": pa.int64(), "gram": pa.int64(), "target": pa.int64(), "background": pa.int64()}
SCORES = {"n_tokens": pa.int64(), "target_loss": pa.float64(), "background_loss": pa.float64(), "score": pa.float64()}


def grams_of(texts: Texts) -> np.ndarray:
    """Each byte with those before it in its text (0 before the start), the byte itself lowest."""
    place = np.arange(len(texts.data)) - np.repeat(texts.bounds[:-1], texts.sizes)
    grams = texts.data.astype(np.uint64)
    for back in range(1, CONTEXT + 1):
        before = np.zeros(len(grams), np.uint64)
        before[back:] = texts.data[:-back]
        before[place < back] = 0
        grams |= before << np.uint64(8 * back)
    return grams


def related(grams: np.ndarray) -> list[np.ndarray]:
    """The grams, their contexts, their last bytes only and the contexts of those, told apart by the top byte."""
    short = grams & np.uint64((1 << 8 * (SHORT_CONTEXT + 1)) - 1)
    kinds = (grams, grams >> np.uint64(8), short, short >> np.uint64(8))
    return [x | np.uint64(kind << 56) for kind, x in enumerate(kinds)]


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams and the sums of their columns of ``counts``."""
    order = np.argsort(grams, kind="stable")  # quick on a few sorted pieces
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts


def parts(rows: pa.Table, wanted: pa.ChunkedArray) -> Iterator[tuple[pa.Array, Texts, np.ndarray]]:
    """Ids, texts and whether they are in the target, for some rows at a time (under 2**16)."""
    inside = pc.is_in(rows.column(0), value_set=wanted.combine_chunks().drop_null())
    for batch in rows.append_column("inside", inside).to_batches(max_chunksize=1 << 15):
        for part in slices(batch, rows.column_names[1], 1 << 21):
            yield part.column(0), Texts(part.column(1)), part.column("inside").to_numpy(zero_copy_only=False)


def count_block(rows: pa.Table, wanted: pa.Table) -> pa.Table:
    """How often the block's target texts, and all its texts, have each gram."""
    sums = [(np.zeros(0, np.uint64), np.zeros((2, 0), np.int64))]
    for _, texts, inside in parts(rows, wanted.column("wanted")):
        every = grams_of(texts)
        values, background = np.unique(every, return_counts=True)
        some, seen = np.unique(every[np.repeat(inside, texts.sizes)], return_counts=True)
        target = np.zeros(len(values), np.int64)
        target[np.searchsorted(values, some)] = seen
        sums.append((values, np.stack([target, background])))
        # added up as they come, small ones first, so that few are held at once
        while len(sums) > 1 and len(sums[-2][0]) < 2 * len(sums[-1][0]):
            sums.append(added(sums.pop(), sums.pop()))
    while len(sums) > 1:
        sums.append(added(sums.pop(), sums.pop()))
    kinds = [summed(x, sums[0][1]) for x in related(sums[0][0])]
    values, counts = np.concatenate([x for x, _ in kinds]), np.concatenate([x for _, x in kinds], axis=1)
    block = np.full(len(values), rows.column("block")[0].as_py() if len(values) else 0)
    return pa.table([block, values.view(np.int64), *counts], pa.schema(COUNTS))


def added(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]], axis=1))


def shortened(counts: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes each as the greatest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


class ByteModel:
    """Smoothed predictions for a block's grams, from the corpus counts of all their related grams."""

    def __init__(self, known: np.ndarray, counts: np.ndarray, grams: np.ndarray):
        self.seen, self.context, short, short_context = (counts[np.searchsorted(known, x)] for x in related(grams))
        self.fallback = (short + FALLBACK / 256) / (short_context + FALLBACK)

    def loss(self, at: np.ndarray, own: np.ndarray, own_context: np.ndarray) -> np.ndarray:
        """Negative log-probability, in nats, of the grams numbered ``at`` without their own text's counts."""
        seen, context = self.seen[at] - own, self.context[at] - own_context
        return -np.log((seen + FALLBACK * self.fallback[at]) / (context + FALLBACK))


def score_block(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Score the block's texts; ``known`` has the corpus counts of its grams and the target's ids."""
    wanted, known = known.column("wanted"), known.select(["gram", "target", "background"]).filter(pc.is_valid(known.column("gram")))
    every = known.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(every)
    every = every[order]
    grams = every[every < 1 << 56]
    target, background = (ByteModel(every, shortened(known.column(c).to_numpy())[order], grams) for c in ("target", "background"))
    del known, order, every
    schema = pa.schema([rows.schema.field(0), *SCORES.items()])
    out = [schema.empty_table()]
    for ids, texts, inside in parts(rows, wanted):
        # one row per text and gram, sorted, so that grams of one context stand together
        owner = np.repeat(np.arange(len(texts), dtype=np.uint64), texts.sizes)
        row, own = np.unique(owner << np.uint64(48) | grams_of(texts), return_counts=True)
        first = np.append(True, row[1:] >> np.uint64(8) != row[:-1] >> np.uint64(8))[: len(row)]
        own_context = np.bincount(np.cumsum(first) - 1, own)[np.cumsum(first) - 1].astype(np.int64)
        owner = (row >> np.uint64(48)).astype(np.int64)
        at = np.searchsorted(grams, row & np.uint64((1 << 48) - 1))
        less = inside[owner]
        near = np.bincount(owner, own * target.loss(at, own * less, own_context * less), len(texts))
        far = np.bincount(owner, own * background.loss(at, own, own_context), len(texts))
        near, far, none = near / np.maximum(1, texts.sizes), far / np.maximum(1, texts.sizes), texts.sizes == 0
        out.append(pa.table([ids, texts.sizes, pa.array(near, mask=none), pa.array(far, mask=none), far - near], schema))
    return pa.concat_tables(out)


def score_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens, target_loss, background_loss, score`` per document; tokens are bytes.

    ``target`` lists the ids of the documents that stand for the wanted kind of text.  Losses
    are means per token, each text judged by what the others say; ``score`` is the background's
    minus the target's, so higher is closer to the target.  Empty and null texts have null losses
    and score 0.  Documents without an id are never in the target.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0

    def block(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 + size // BLOCK_BYTES)).alias("block")

    key = F.coalesce(F.col(id_column).cast("string"), text_column)
    rows = docs.select(id_column, text_column, block(key)).groupBy("block")
    wanted = target.select(F.col(id_column).cast(docs.schema[id_column].dataType).alias("wanted"))
    wanted = wanted.where("wanted IS NOT NULL").distinct().select(block(F.col("wanted").cast("string")), "wanted")

    counts = rows.cogroup(wanted.groupBy("block")).applyInArrow(count_block, ", ".join(f"{c} bigint" for c in COUNTS))
    everywhere = Window.partitionBy("gram")  # at most one row per block
    totals = [F.sum(c).over(everywhere).alias(c) for c in ("target", "background")]
    known = counts.select("block", "gram", *totals).unionByName(wanted, allowMissingColumns=True)

    added = StructType.fromDDL("n_tokens bigint, target_loss double, background_loss double, score double")
    schema = StructType([docs.schema[id_column], *added.fields])
    return rows.cogroup(known.groupBy("block")).applyInArrow(score_block, schema)
