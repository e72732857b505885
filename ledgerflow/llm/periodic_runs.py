"""Find stretches of text that repeat themselves word by word, and cut them to one period.

A run is a stretch whose words recur every ``period`` words, as long as it can be.  Its last two
periods are a square: the same words twice, followed by a word that breaks the pattern.  So the
suffixes that start at its two halves agree in exactly ``period`` words, and part there.  In a suffix
array those suffixes stand on either side of a place where neighbours agree in just as many words.
For each such place the suffixes on the smaller side are taken, and the place of the suffix one period
on or back is looked up on the other side.  Squares found so are rotated to the left as far as the
pattern holds, which gives the runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import SpanHashes, Texts, map_texts, mix

#: Suffixes count from so many equal words on.  A run of 12 words or more with a shorter period repeats
#: with a multiple of that period, too.
LEAST_DEPTH = 4
LEAST_LENGTH = 12
#: Pairs of suffixes looked up at once.
PAIRS = 1 << 20


class Suffixes:
    """Sorted suffixes of word numbers that start with at least LEAST_DEPTH repeated words.

    ``order`` lists their starts; ``place`` is its inverse (-1 for others); ``depth[k]`` is how many
    words the suffixes ``order[k - 1]`` and ``order[k]`` share (0 if under LEAST_DEPTH).
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        rank, size = words, 1
        while size < LEAST_DEPTH:
            rank = self._ranked(rank, size)
            size *= 2
        self.ranks = [(size, rank)]
        active = np.flatnonzero(np.bincount(rank, minlength=n + 1)[rank] > 1)
        first = np.argsort(rank[active], kind="stable")
        active = active[first]
        rank = self._numbered(rank)
        while len(active):
            ahead = np.minimum(active + size, n)
            follow = np.append(rank, -1)[ahead]
            order = np.lexsort((follow, rank[active]))
            active, follow = active[order], follow[order]
            old = rank[active]
            new_group = np.append(True, old[1:] != old[:-1])
            fresh = new_group | np.append(True, follow[1:] != follow[:-1])
            at = np.arange(len(active))
            # a part of a group is named by the place of its first suffix
            rank = rank.copy()
            rank[active] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
            size *= 2
            self.ranks.append((size, rank))
            single = fresh & np.append(fresh[1:], True)
            active = active[~single]
        repeated = np.flatnonzero(np.bincount(self.ranks[0][1], minlength=n + 1)[self.ranks[0][1]] > 1)
        self.order = repeated[np.argsort(rank[repeated], kind="stable")]
        self.place = np.full(n + 1, -1, np.int64)
        self.place[self.order] = np.arange(len(self.order))
        self.depth = np.append(0, self.shared(words, self.order[:-1], self.order[1:])) if len(self.order) else np.zeros(0, np.int64)
        self.depth[self.depth < LEAST_DEPTH] = 0

    @staticmethod
    def _ranked(rank: np.ndarray, size: int) -> np.ndarray:
        follow = np.zeros(len(rank), np.int64)
        follow[:-size] = rank[size:] + 1
        return np.unique(rank * (len(rank) + 2) + follow, return_inverse=True)[1]

    @staticmethod
    def _numbered(rank: np.ndarray) -> np.ndarray:
        """Ranks as the number of suffixes in lower groups."""
        sizes = np.bincount(rank)
        return (np.cumsum(sizes) - sizes)[rank]

    def shared(self, words: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``one`` and ``other`` on share."""
        one, other, n = one.copy(), other.copy(), len(words)
        begin = one.copy()
        for size, rank in reversed(self.ranks):
            rank = np.append(rank, -1)
            same = (rank[np.minimum(one, n)] == rank[np.minimum(other, n)]) & (one < n) & (other < n)
            one[same] += size
            other[same] += size
        padded = np.append(words, -1)
        going = np.ones(len(one), bool)
        for _ in range(LEAST_DEPTH - 1):
            going &= (padded[np.minimum(one, n)] == padded[np.minimum(other, n)]) & (one < n) & (other < n)
            one[going] += 1
            other[going] += 1
        return one - begin


def sides(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where neighbours part, and the range around each whose suffixes all share as much: from
    ``first`` up to the place, and from the place up to ``last``.

    Of equal depths in one range, the left one spans the others, so each pair of suffixes is on
    different sides of just one place."""
    depths = depth.tolist()
    first, last = [0] * len(depths), [len(depths)] * len(depths)
    stack: list[int] = [0]
    for k in range(1, len(depths)):
        while len(stack) > 1 and depths[stack[-1]] > depths[k]:
            last[stack.pop()] = k
        if depths[k] == 0:
            stack = [k]
            continue
        first[k] = stack[-1]
        stack.append(k)
    places = np.flatnonzero(depth)
    return places, np.array(first, np.int64)[places], np.array(last, np.int64)[places]


def branching_squares(words: np.ndarray) -> np.ndarray:
    """Ends and periods of all squares of LEAST_DEPTH words or more per half whose pattern breaks after them."""
    suffixes = Suffixes(words)
    places, first, last = sides(suffixes.depth)
    left = places - first <= last - places
    size = np.where(left, places - first, last - places)
    begin, done, found = np.where(left, first, places), np.cumsum(size), []
    at = 0
    while at < len(places):
        end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS, side="right")))
        own = np.repeat(np.arange(at, end), size[at:end])
        inner = np.arange(len(own)) - np.repeat(np.cumsum(size[at:end]) - size[at:end], size[at:end])
        start, period = suffixes.order[begin[own] + inner], suffixes.depth[places[own]]
        low, high = np.where(left[own], places[own], first[own]), np.where(left[own], last[own], places[own])
        for partner, square in ((start + period, start), (start - period, start - period)):
            there = suffixes.place[np.clip(partner, 0, len(words))]
            ok = (partner >= 0) & (partner < len(words)) & (there >= low) & (there < high)
            found.append(np.stack([square[ok] + 2 * period[ok], period[ok]], axis=1))
        at = end
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def pattern_start(words: np.ndarray, start: int, period: int) -> int:
    """How far left of ``start`` each word still equals the one a period later."""
    step = 16
    while start > 0:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(words: np.ndarray, least: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run with ``least`` words and two periods at least.

    ``words`` are numbers; equal words have equal numbers.  ``least`` is 12 or more.
    """
    runs, at_end, before = [], [], -1
    for end, period in branching_squares(words).tolist():
        if end != before:
            at_end, before = [], end
        # the same run, seen with a multiple of its period
        if any(period % known == 0 and end - 2 * period >= start for start, known in at_end):
            continue
        start = pattern_start(words, end - 2 * period, period)
        for shorter in range(1, LEAST_DEPTH):
            if period % shorter == 0 and np.array_equal(words[start : end - shorter], words[start + shorter : end]):
                period = shorter
                break
        at_end.append((start, period))
        if end - start >= max(least, 2 * period):
            runs.append((start, end - start, period))
    return sorted(set(runs), key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, text_column: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length and period in words, by start) and
    ``collapsed``: the words joined by one space, each run cut to its first period.

    Words are separated by ASCII white space.  Null and empty texts have no words, no runs and an
    empty ``collapsed``.  Same-named columns of ``docs`` are replaced.
    """
    if least < LEAST_LENGTH:
        raise ValueError(f"runs are found from {LEAST_LENGTH} words on")
    added = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

    def search(texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        starts, ends = texts.words()
        owner = texts.owner(starts)
        hashes = SpanHashes(texts.data).spans(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        # a document's words have numbers of their own, so no run spans two documents
        words = np.unique(hashes ^ mix(owner + 1), return_inverse=True)[1]
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        runs: list[list[dict]] = [[] for _ in range(len(texts))]
        kept = np.ones(len(starts), bool)
        for start, length, period in find_runs(words, least):
            doc = owner[start]
            runs[doc].append({"start": start - first[doc], "length": length, "period": period})
            kept[start + period : start + length] = False
        data, collapsed = texts.data.tobytes(), []
        spans = list(zip(starts.tolist(), ends.tolist(), kept.tolist(), strict=True))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            collapsed.append(b" ".join([data[x:y] for x, y, keep in spans[a:b] if keep]).decode())
        run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        return [pa.array(np.diff(first)), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())]

    return map_texts(docs, text_column, added, search)
