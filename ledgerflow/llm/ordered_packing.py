"""Pack tokenized documents into sequences without changing their order.

The documents of a task follow one another as one run of tokens, which is cut into windows of at
most ``capacity`` tokens.  Dynamic programming chooses the cuts with the least total cost: padding,
plus a penalty where a cut splits a document, smaller at the end of a sentence.  Windows as long as a
power of two need no padding.

The cost of a window that ends at ``e`` and starts at ``s`` is ``capacity - (e - s)`` plus what the
cuts before ``s`` cost, so the best start is the smallest ``cost(s) + s`` within reach.  A queue that
only ever grows keeps these candidates, and each cut enters and leaves it once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import slices
from ledgerflow.llm.tokenizing import TextTokenizer, tokenizer

#: Cost, in padding tokens, of a cut at the end of a sentence inside a document, and elsewhere in one.
SENTENCE_CUT, WORD_CUT = 4, 16
#: Without a sentence end, a document can be cut every so many tokens.
STEP = 64
#: Windows of a power of two are planned down to this part of the capacity.
SHORTEST = 8
#: Tokens planned at once; the last windows of one plan are planned again with the next.
PLANNED = 1 << 19
#: Text bytes to encode at once: each distinct word of them is encoded once.
TEXT_BYTES = 1 << 22
#: Marks that end a sentence.
END_MARKS = ".!?。！？"


def sentence_ends(known: TextTokenizer) -> np.ndarray:
    """For each token id, whether a sentence can end with it: end marks and what closes after them."""
    vocabulary = known.tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for mark in END_MARKS:
        for tail in ("", '"', ")", "'", mark, 2 * mark):
            found = known.tokenizer.encode(mark + tail, add_special_tokens=False).ids
            if len(found) == 1:
                ends[found] = True
    return ends


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the tokens can be cut, ascending from 0, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[::min(STEP, capacity)] = WORD_CUT
    penalty[1:][ends[np.minimum(ids, len(ends) - 1)]] = SENTENCE_CUT
    penalty[0] = penalty[document_ends] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def plan_windows(places: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """The chosen cuts, ascending, with the first and last place; no window exceeds ``capacity``."""
    shortcuts: dict[int, list[int]] = {}
    for power in range(((capacity - 1) // SHORTEST).bit_length(), capacity.bit_length()):
        at = np.searchsorted(places, places - (1 << power))
        for end in np.flatnonzero((places[at] == places - (1 << power)) & (1 << power <= capacity)).tolist():
            shortcuts.setdefault(end, []).append(int(at[end]))
    place, penalty = places.tolist(), penalties.tolist()
    cost, start = [0] * len(place), [0] * len(place)
    queue: deque[int] = deque()
    for end in range(1, len(place)):
        value = cost[end - 1] + place[end - 1]
        while queue and cost[queue[-1]] + place[queue[-1]] >= value:
            queue.pop()
        queue.append(end - 1)
        while place[queue[0]] < place[end] - capacity:
            queue.popleft()
        best = queue[0]
        least = cost[best] + capacity - place[end] + place[best]
        for other in shortcuts.get(end, ()):
            if cost[other] < least:
                best, least = other, cost[other]
        cost[end], start[end] = least + penalty[end], best
    cuts, end = [place[-1]], len(place) - 1
    while end > 0:
        end = start[end]
        cuts.append(place[end])
    return cuts[::-1]


def without_padding(start: int, end: int, capacity: int) -> list[int]:
    """Cuts that split a window into powers of two, if that costs less than its padding."""
    size = end - start
    powers = [1 << k for k in range(capacity.bit_length()) if size >> k & 1][::-1]
    if (len(powers) - 1) * WORD_CUT >= capacity - size:
        return [end]
    return (start + np.cumsum(powers)).tolist()


def pack_in_order(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_mark: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: its document, place in the document and place in a sequence.

    A document is its token ids and ``end_mark``; a null or empty text is the mark alone.  Rows that
    share an id are documents of their own.  Neighbouring documents stay neighbours, and nothing is
    shuffled: each task packs the rows it reads, so a task's last sequence may be short.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
    schema = rows.select("_id", *(F.lit(0).cast("long").alias(c) for c in numbers)).schema

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
        encode, mark = tokenizer(tokenizer_path).encode, np.array([end_mark], np.uint32).tobytes()
        for batch in batches:
            for part in slices(batch, "_text", TEXT_BYTES):
                for name, ids in zip(part.column("_id"), encode(part.column("_text").to_pylist()), strict=True):
                    yield name, np.frombuffer(ids + mark, np.uint32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = sentence_ends(tokenizer(tokenizer_path))
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[pa.Scalar, np.ndarray, int]] = []  # id, tokens, how many are packed already

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting
            ids = np.concatenate([tokens[done:] for _, tokens, done in waiting])
            borders = np.cumsum([0] + [len(tokens) - done for _, tokens, done in waiting])
            cuts = plan_windows(*possible_cuts(ids, borders, ends, capacity), capacity)
            cuts = cuts[:-1] + without_padding(*cuts[-2:], capacity) if last else cuts[: max(2, len(cuts) - 8)]
            edges = np.union1d(borders[borders <= cuts[-1]], cuts)
            starts, stops = edges[:-1], edges[1:]
            owner = np.searchsorted(borders, starts, side="right") - 1
            window = np.searchsorted(cuts, starts, side="right") - 1
            begin = starts - borders[owner] + np.array([done for *_, done in waiting])[owner]
            sums = [crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
            sizes = np.array([len(tokens) for _, tokens, _ in waiting])[owner]
            columns = [begin, stops - starts, sums, sizes, sequence + window, starts - np.array(cuts)[window]]
            names = pa.array([waiting[i][0].as_py() for i in owner.tolist()], schema_type)
            sequence += len(cuts) - 1
            rest = int(np.searchsorted(borders, cuts[-1], side="right")) - 1
            waiting = [(name, tokens, done + max(0, cuts[-1] - int(b))) for (name, tokens, done), b in zip(waiting[rest:], borders[rest:], strict=False)]
            return pa.RecordBatch.from_arrays([names, *(pa.array(np.asarray(c, np.int64)) for c in columns)], ["_id", *numbers])

        schema_type, size = None, 0
        for name, tokens in documents(batches):
            schema_type = name.type
            waiting.append((name, tokens, 0))
            size += len(tokens)
            if size >= PLANNED:
                yield packed(last=False)
                size = sum(len(tokens) - done for _, tokens, done in waiting)
        if waiting:
            yield packed(last=True)

    return rows.mapInArrow(pack, schema).withColumnRenamed("_id", id_column)
