"""Pack tokenized documents into fixed-length sequences by the sum-of-squares rule.

Each piece goes where the squared numbers of open sequences per remaining gap sum up to the
least.  That keeps gaps of every length in stock, so later pieces find one they fill exactly.
Pieces are packed in groups of about ``GROUP`` by hash, each on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import slices
from ledgerflow.llm.tokenizing import ENCODED_BYTES, tokenizer

GROUP = 50_000


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and checksum of each piece; only the first can be shorter than ``capacity``."""
    total = len(ids) // 4
    start, end = 0, total % capacity or min(total, capacity)
    while start < total:
        yield start, end - start, crc32(ids[4 * start : 4 * end])
        start, end = end, end + capacity


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, in the order given."""
    stock = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # leaving gap g: one more there; taken from gap g + size: one fewer there
        change = 2 * stock[: capacity - size + 1] + 1
        change[0] = 0
        fresh = change[-1]
        change = np.where(stock[size:] > 0, change - 2 * stock[size:] + 1, 1 << 60)
        gap = int(np.argmin(change))
        if change[gap] <= fresh:
            bins[i] = open_bins[gap + size].pop()
            offsets[i] = capacity - gap - size
            stock[gap + size] -= 1
        else:
            gap, bins[i], used = capacity - size, used, used + 1
        if gap:
            open_bins[gap].append(int(bins[i]))
            stock[gap] += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: its document, place in the document and place in a sequence.

    A document is its token ids and an end mark, id 0; a null text is the mark alone.  Rows that
    share an id are packed as documents of their own.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
    names = ["_id", "piece", "start", "length", "ids_crc32"]
    shape = rows.select("_id", F.lit(0).alias("piece"), *(F.lit(0).cast("long").alias(c) for c in names[2:])).schema

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        for batch in batches:
            for part in slices(batch, "_text", ENCODED_BYTES):
                found = [
                    (row, piece, *spans)
                    for row, ids in enumerate(encode(part.column("_text").to_pylist()))
                    for piece, spans in enumerate(cut(ids + b"\0\0\0\0", capacity))
                ]
                row, piece, *spans = (np.array(x, np.int64) for x in zip(*found, strict=True))
                columns = [part.column("_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, spans)]
                yield pa.RecordBatch.from_arrays(columns, names)

    cut_up = stored(rows.mapInArrow(pieces, shape), "pieces")
    groups = max(1, math.ceil(cut_up.count() / GROUP))
    grouped = cut_up.withColumn("_group", F.pmod(F.xxhash64("_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = grouped.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("piece", "ascending")])
        bins, offsets = sum_of_squares(table.column("length").to_numpy(), capacity)
        first = table.column("_group")[0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    return grouped.groupBy("_group").applyInArrow(pack, schema).withColumnRenamed("_id", id_column)
