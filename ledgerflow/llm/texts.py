"""Byte-level work on Arrow text columns: words, lines and hashes of many spans at once.

Texts are handled as the UTF-8 bytes Arrow already holds.  Words are runs of anything but the
six ASCII blanks (space, tab, line feed, vertical tab, form feed, carriage return); since those
never occur inside a multi-byte character, word borders can be found on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


SYMBOLS = mix(np.arange(1, 258, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept between calls."""
    kept = _powers.get(base)
    if kept is None or len(kept) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        kept = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return kept[:size]


class SpanHashes:
    """Hashes of any spans of one symbol array (values 0 to 256), each in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(SYMBOLS[symbols] * powers(BASE, len(symbols)), out=self.sums[1:])
        self.back = powers(INVERSE_BASE, len(symbols) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` symbols from each position on."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.back[:count])


class Texts:
    """A column of text or raw bytes as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = data[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.sizes = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte, for each text."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs where ``inside`` holds, broken between texts."""
        steps = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        inner = np.unique(self.bounds[1:-1])
        inner = inner[(inner > 0) & (inner < len(inside))]
        cuts = inner[inside[inner] & inside[inner - 1]]
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.pieces(~BLANK[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines without their line feed; empty lines are left out."""
        return self.pieces(self.data != 0x0A)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` text bytes, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    df: DataFrame,
    column: str,
    added: StructType,
    work: Callable[[Texts, pa.RecordBatch], Iterable],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the columns ``added``, which ``work`` computes for a slice of texts at a time.

    ``work`` gets the texts and their rows and returns one array per added column.  ``keep``
    names the columns of ``df`` to carry along (all but same-named ones, if not given).
    """
    new = {f.name for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([StructField(f.name, f.dataType) for f in df.select(*kept).schema] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                out = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(Texts(part.column(column)), part)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *out], [*kept, *(f.name for f in added)])

    return df.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)


def row_key(df: DataFrame) -> Column:
    """A key for the rows of ``df`` that only rows with the same value in every column share."""
    return F.sha2(F.to_json(F.struct(*df.columns)), 256)


def word_counts(texts: Texts) -> np.ndarray:
    starts, _ = texts.words()
    return np.bincount(texts.owner(starts), minlength=len(texts)).astype(np.int64)
