"""Remove byte strings that repeat elsewhere in the corpus.

A byte goes if some string of ``length`` bytes covers it that also starts at another place, in
the same or another text.  The work is shared out so that equal strings always meet:

1. Each string of ``length`` bytes is named by its smallest hash of ``GRAM`` bytes, its anchor.
   Neighbouring strings mostly share one, so a text becomes a few runs of start positions.
2. Runs whose anchor occurs once in the corpus cannot repeat and are dropped.
3. The text of the others goes to their anchor's partition.  There a run-length compressed
   Burrows-Wheeler transform is built over the different run texts.  The suffix positions kept
   at its run ends give, by one pass over the text, the longest match of every position with
   any other (:class:`RunLengthIndex`).

Runs whose anchor very many texts share are compared by hashes instead, block by block: strings
that hold the anchor at about the same offset are judged together by what they all cover and by
what all of them have in common, and only blocks that this leaves open are cut finer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.storage import stored, stored_by_key
from ledgerflow.llm.texts import BLANK, SpanHashes, Texts, map_texts, slices

GRAM = 16
#: Runs of one anchor that are indexed together; more are told apart by hashes.
COMMON_ANCHOR = 10_000
#: Offsets of the anchor that are judged at once, in turn; the last must be 1.
BLOCKS = (64, 8, 1)
#: Bytes indexed together, whole anchors at least; sorting few at a time costs less.
INDEX_BYTES = 1 << 18

RUN = "array<struct<anchor:bigint,start:int,count:int,weight:int>>"
SPANS = "array<struct<start:int,end:int>>"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    have = 1
    while have * 2 <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, anchor, start in the text, count, weight.

    Weight is 2 where the anchor occurs at two places of these texts, so a string repeated
    within one run is not taken for a single one.
    """
    grams = SpanHashes(texts.data).grams(GRAM)
    width = length - GRAM + 1
    least = sliding(grams, width, np.minimum)
    room = np.maximum(texts.sizes - length + 1, 0)
    valid = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(valid, texts.bounds[:-1][room > 0], 1)
    np.add.at(valid, (texts.bounds[:-1] + room)[room > 0], -1)
    valid = np.cumsum(valid[: len(least)]).astype(bool)
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | ~valid[:-1]
    starts_of_text = texts.bounds[:-1][room > 0]
    fresh[starts_of_text] = True
    starts = np.flatnonzero(fresh & valid)
    last = np.flatnonzero(valid & np.append((fresh | ~valid)[1:], True)) + 1
    # a run over `length` long (periodic text) is cut, which keeps what is sent for it short
    parts = -(-(last - starts) // length)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    anchors = np.repeat(least[starts], parts)
    cut = np.repeat(starts, parts) + step * length
    count = np.minimum(np.repeat(last, parts) - cut, length)
    kept = np.where(valid, least, 0)
    pad = np.zeros(width - 1, np.uint64)
    places = grams[grams == sliding(np.concatenate([pad, kept, pad]), width, np.maximum)[: len(grams)]]
    values, seen = np.unique(places, return_counts=True)
    twice = seen[np.searchsorted(values, anchors)] > 1 if len(values) else np.zeros(0, bool)
    owner = texts.owner(cut)
    return owner, anchors.view(np.int64), cut - texts.bounds[owner], count, 1 + twice


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix positions in order, by sorting on twice as many symbols until all differ."""
    n, step = len(symbols), 7
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(step, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key * 258 + padded[i : i + n]
    order = np.argsort(key)
    fresh = np.ones(n, bool)
    fresh[1:] = key[order[1:]] != key[order[:-1]]
    places = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, places, 0)) + 1
    slots = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(slots):
        members = order[slots]
        ahead = members + step
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], 0)
        key = rank[members] * (n + 1) + second
        by = np.argsort(key)
        members, key = members[by], key[by]
        order[slots] = members
        fresh = np.ones(len(slots), bool)
        fresh[1:] = key[1:] != key[:-1]
        rank[members] = np.maximum.accumulate(np.where(fresh, slots, 0)) + 1
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return order


class RunLengthIndex:
    """Run-length compressed Burrows-Wheeler transform with suffix positions at run ends.

    ``symbols`` holds texts of values 1 to 256, each followed by a 0.  Only run borders are
    kept: the symbol and length of each run, the suffix positions on both sides of the border
    and how far those two suffixes agree, which is recorded from ``least`` symbols on.
    """

    def __init__(self, symbols: np.ndarray, least: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0) | (before[:-1] == 0)) + 1
        heads = np.concatenate([[0], border])
        self.size, self.least = len(symbols), least
        self.run_symbols = before[heads]
        self.run_lengths = np.diff(np.append(heads, len(symbols)))
        self.first, self.last = order[border], order[border - 1]
        self.agree = self._agreement(SpanHashes(symbols), self.first, self.last)

    def _agreement(self, hashes: SpanHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at a and b; 0 where it is under ``least``."""
        out = np.zeros(len(a), np.int64)
        fits = np.flatnonzero(np.maximum(a, b) + self.least <= self.size)
        a, b = a[fits], b[fits]
        long = hashes.spans(a, a + self.least) == hashes.spans(b, b + self.least)
        fits, a, b = fits[long], a[long], b[long]
        have, step = np.full(len(a), self.least), 1
        while step * 2 <= self.size:
            step *= 2
        while step:
            more = have + step
            can = np.flatnonzero(np.maximum(a, b) + more <= self.size)
            same = hashes.spans(a[can], (a + more)[can]) == hashes.spans(b[can], (b + more)[can])
            have[can[same]] = more[can[same]]
            step //= 2
        out[fits] = have
        return out

    def matching_statistics(self) -> np.ndarray:
        """Longest match of every position with another one, exact from ``least`` on.

        Inside a run the neighbour in suffix order moves along with the text, so the match gets
        one shorter with each step; only positions sampled at run borders start anew.
        """
        places = np.arange(self.size)
        best = np.zeros(self.size, np.int64)
        for sampled in (self.first, self.last):
            at = np.full(self.size, -1)
            at[sampled] = sampled
            value = np.zeros(self.size, np.int64)
            value[sampled] = self.agree
            at = np.maximum.accumulate(at)
            best = np.maximum(best, np.where(at >= 0, value[at] - (places - at), 0))
        return best


def repeated_starts(runs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start positions, as (row, from, to), whose string occurs at another place of ``runs``."""
    body = pc.dictionary_encode(runs.column("body").combine_chunks().cast(pa.large_binary()))
    code = body.indices.to_numpy()
    count = runs.column("count").to_numpy()
    seen = np.bincount(code)
    whole = np.flatnonzero(seen[code] > 1)
    marks = [(whole, np.zeros(len(whole), np.int64), count[whole])]
    # run texts that are alone, or copies of one another only, need no index
    first = np.unique(code, return_index=True)[1]
    anchor = runs.column("anchor").to_numpy()
    _, group, different = np.unique(anchor[first], return_inverse=True, return_counts=True)
    indexed = np.flatnonzero((different[group] > 1) | (seen == 1))
    if len(indexed):
        texts = Texts(body.dictionary.take(pa.array(indexed)))
        ends = texts.bounds[1:] + np.arange(1, len(texts) + 1)
        symbols = np.zeros(ends[-1], np.int64)
        mask = np.ones(ends[-1], bool)
        mask[ends - 1] = False
        symbols[mask] = texts.data.astype(np.int64) + 1
        match = RunLengthIndex(symbols, length).matching_statistics()
        match = np.minimum(match, np.repeat(ends - 1, np.diff(np.append(0, ends))) - np.arange(len(symbols)))
        steps = np.diff(np.concatenate([[False], match >= length, [False]]).astype(np.int8))
        lo, hi = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        text = np.searchsorted(ends, lo, side="right")
        single = seen[indexed[text]] == 1
        begin = ends[text] - 1 - texts.sizes[text]
        marks.append((first[indexed[text]][single], (lo - begin)[single], (hi - begin)[single]))
    return tuple(np.concatenate(x) for x in zip(*marks, strict=True))


def marked(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index rows that come sorted by anchor, some whole anchors at a time."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        row, lo, hi = repeated_starts(table, length)
        start = table.column("start").to_numpy()[row]
        picked = [table.column(c).combine_chunks().take(pa.array(row)) for c in ("_row",)]
        out = [*picked, pa.array(start + lo, pa.int32()), pa.array(start + hi + length - 1, pa.int32())]
        return pa.RecordBatch.from_arrays(out, ["_row", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, "body", INDEX_BYTES):
            held.append(part)
            if sum(x.column("body").nbytes for x in held) < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield spans(table[:whole])
                held = table[whole:].to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``_row, spans``: the byte ranges to remove from each of ``texts`` (``_row, _text``) that has any."""
    texts = texts.where(F.octet_length("_text") >= length)

    def runs_of(slice_texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        owner, *columns = anchored_runs(slice_texts, length)
        offsets = np.searchsorted(owner, np.arange(len(slice_texts) + 1)).astype(np.int32)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        runs = pa.StructArray.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["anchor", "start", "count", "weight"]
        )
        return [pa.ListArray.from_arrays(pa.array(offsets), runs)]

    # exact copies: all of each goes, and one stands for them in the search
    digests = texts.select("_row", F.unhex(F.sha2("_text", 256)).alias("_digest"))
    alike = digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("one"))
    copies = stored(digests.join(alike.where("copies > 1"), "_digest").select("_row", "one"), "text-copies")
    whole = copies.select("_row", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    apart = texts.join(copies.where("_row != one").select("_row"), "_row", "left_anti")

    apart = map_texts(apart, "_text", StructType.fromDDL(f"runs {RUN}"), runs_of, ["_row"])
    runs = stored(apart, "text-runs").select("_row", F.explode("runs").alias("run")).select("_row", "run.*")
    common = runs.groupBy("anchor").agg(F.sum("weight").alias("uses")).where("uses > 1")
    wanted = runs.join(common, "anchor").groupBy("_row")
    wanted = wanted.agg(F.collect_list(F.struct("anchor", "start", "count", "uses")).alias("wanted"))
    found = texts.join(wanted, "_row")
    pieces = stored(_pieces(found.select("_row", "_text", "wanted"), length), "text-pieces")

    by_anchor = pieces.where("NOT common").drop("common").repartition("anchor").sortWithinPartitions("anchor")
    marks_schema = pieces.select("_row", F.lit(0).alias("start"), F.lit(0).alias("end")).schema
    near = by_anchor.mapInArrow(lambda batches: marked(batches, length), marks_schema)
    same = shared_strings(pieces.where("common"), length)
    return whole.unionByName(near).unionByName(same).groupBy("_row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def shared_strings(runs: DataFrame, length: int) -> DataFrame:
    """``_row, start, end`` of the repeated strings in ``runs``, however many share an anchor.

    Equal strings hold their anchor at the same offset.  A block is a range of offsets.  If all that
    its strings cover occurs twice, each of them does; if what they have in common occurs once, none
    does.  Other blocks are cut finer.  Of repeated blocks one goes on, for others to be compared with.
    """
    spans = runs.select("_row", "start", F.lit(0).alias("end"))
    if runs.isEmpty():
        return spans.limit(0)
    numbers = StructType.fromDDL("start int, at int, low int, high int, body binary")
    open_blocks, found = _map_rows(runs, numbers, lambda texts, part: _offsets(texts, part, length)), []
    for width in BLOCKS:
        added = StructType.fromDDL(f"{numbers.toDDL()}, common binary, covered binary")
        blocks = stored(_map_rows(open_blocks, added, lambda texts, part, width=width: _blocks(texts, part, length, width)), "text-blocks")
        shared = blocks.groupBy("common").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("common")
        place = F.struct("_row", "start", "at", "low")
        repeated = blocks.where("covered IS NOT NULL").groupBy("covered").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
        blocks = blocks.join(shared, "common").join(repeated.where("n > 1"), "covered", "left")
        end = F.col("start") + F.col("at") - F.col("low") + length
        found.append(blocks.where("n IS NOT NULL").select("_row", "start", end.cast("int").alias("end")))
        open_blocks = blocks.where(F.col("n").isNull() | (F.col("one") == place)).select("_row", *numbers.names)
    return reduce(DataFrame.unionByName, found)


def _map_rows(df: DataFrame, added: StructType, work: Callable[[Texts, pa.RecordBatch], tuple[np.ndarray, list]]) -> DataFrame:
    """Any number of rows for each of ``df``: ``work`` gives their source rows and the columns ``added``."""
    schema = StructType([df.schema["_row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                row, columns = work(Texts(part.column("body")), part)
                columns = [x if isinstance(x, pa.Array) else pa.array(x, pa.int32()) for x in columns]
                yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(row)), *columns], schema.names)

    return df.mapInArrow(run, schema)


def _offsets(texts: Texts, part: pa.RecordBatch, length: int) -> tuple[np.ndarray, list]:
    """Each place of a run's anchor, and the offsets at which the run's strings hold it as their first."""
    anchor, start, count = (part.column(c).to_numpy() for c in ("anchor", "start", "count"))
    grams = SpanHashes(texts.data).grams(GRAM).view(np.int64)
    row = texts.owner(np.arange(len(grams)))
    place = np.flatnonzero((grams == anchor[row]) & (np.arange(len(grams)) + GRAM <= texts.bounds[row + 1]))
    row = row[place]
    at = place - texts.bounds[row]
    first = np.zeros(len(at), np.int64)  # the first string that does not hold an earlier place
    first[1:] = np.where(row[1:] == row[:-1], at[:-1] + 1, 0)
    last = np.minimum(at, count[row] - 1)
    kept = first <= last
    row, at, first, last = row[kept], at[kept], first[kept], last[kept]
    return row, [start[row], at, at - last, at - first, part.column("body").take(pa.array(row))]


def _blocks(texts: Texts, part: pa.RecordBatch, length: int, width: int) -> tuple[np.ndarray, list]:
    """Blocks of ``width`` offsets, each with its text and the hashes of what its strings share and cover."""
    start, at, low, high = (part.column(c).to_numpy().astype(np.int64) for c in ("start", "at", "low", "high"))
    parts = high // width - low // width + 1
    row = np.repeat(np.arange(len(part)), parts)
    least = (low[row] // width + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * width
    most = np.minimum(least + width - 1, length - GRAM)
    low, high = np.maximum(low[row], least), np.minimum(high[row], most)
    place, hashes = texts.bounds[row] + at[row], SpanHashes(texts.data)
    begin, end = place - high, place - low + length

    def digests(starts: np.ndarray, ends: np.ndarray, known: np.ndarray | None = None) -> pa.Array:
        both = np.stack([hashes.spans(starts, ends), hashes.spans(starts, (starts + ends) // 2)], axis=1).tobytes()
        values = pa.Array.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(both)]).cast(pa.binary())
        return values if known is None else pc.if_else(pa.array(known), values, pa.scalar(None, pa.binary()))

    body = pa.array([texts.data[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())
    covered = digests(begin, end, (low == least) & (high == most))
    return row, [start[row] + at[row] - high, high, low, high, body, digests(place - least, place - most + length), covered]


def word_borders(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; a kana or Chinese character is one, having no blanks around it."""
    lead = (texts.data >= 0xE3) & (texts.data <= 0xE9)
    single = lead.copy()
    single[1:] |= lead[:-1]
    single[2:] |= lead[:-2]
    starts, ends = texts.pieces(~BLANK[texts.data] & ~single)
    own = np.flatnonzero(lead)
    return np.sort(np.concatenate([starts, own])), np.sort(np.concatenate([ends, own + 3]))


def repeated_word_spans(texts: DataFrame, words: int) -> DataFrame:
    """Like :func:`repeated_spans`, for strings of ``words`` whole words instead of a fixed length.

    The shortest such string has one byte per word and one between them.  Repeated strings of
    that length are found first; only the words inside them are compared.
    """
    found = texts.join(repeated_spans(texts, 2 * words - 1), "_row")

    def strings_of(slice_texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        spans, bounds = rows.column("spans"), slice_texts.bounds
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(spans).to_numpy())
        lo, hi = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
        lo, hi = merged(bounds[row] + lo, np.minimum(bounds[row] + hi, bounds[row + 1]))
        starts, ends = word_borders(slice_texts)
        count = max(0, len(starts) - words + 1)
        starts, ends = starts[:count], ends[words - 1 :][:count]
        span = np.searchsorted(lo, starts, side="right") - 1
        owner = slice_texts.owner(starts)
        inside = (span >= 0) & (ends <= hi[span]) & (ends <= bounds[owner + 1])
        starts, ends, owner = starts[inside], ends[inside], owner[inside]
        hashes = SpanHashes(slice_texts.data)
        key, check = hashes.spans(starts, ends).view(np.int64), hashes.spans(starts, (starts + ends) // 2).view(np.int64)
        begin, end = (pa.array(x - bounds[owner], pa.int32()) for x in (starts, ends))
        strings = pa.StructArray.from_arrays([pa.array(key), pa.array(check), begin, end], ["key", "check", "start", "end"])
        offsets = np.searchsorted(owner, np.arange(len(slice_texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), strings)]

    added = StructType.fromDDL("strings array<struct<key:bigint,check:bigint,start:int,end:int>>")
    strings = map_texts(found, "_text", added, strings_of, ["_row", "spans"])
    strings = stored(strings.select("_row", F.explode("strings").alias("s")).select("_row", "s.*"), "word-strings")
    equal = strings.groupBy("key", "check").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = strings.join(equal, ["key", "check"])
    return same.groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _pieces(found: DataFrame, length: int) -> DataFrame:
    """One row per run with its text, and whether very many runs share its anchor."""
    added = StructType.fromDDL("anchor bigint, start int, count int, common boolean, body binary")
    schema = StructType([found.schema["_row"], *added.fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts, wanted = Texts(part.column("_text")), part.column("wanted")
                row = np.repeat(np.arange(len(part)), pc.list_value_length(wanted).to_numpy())
                anchor, start, count, uses = (x.to_numpy() for x in wanted.flatten().flatten())
                at = texts.bounds[row] + start
                body = [texts.data[a:b].tobytes() for a, b in zip(at, at + count + length - 1, strict=True)]
                columns = [anchor, start, count, uses >= COMMON_ANCHOR, pa.array(body, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(row)), *map(pa.array, columns)], schema.names)

    return found.mapInArrow(cut, schema)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they overlap or touch, in order."""
    by = np.argsort(starts, kind="stable")
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    fresh = np.ones(len(starts), bool)
    fresh[1:] = starts[1:] > ends[:-1]
    return starts[fresh], ends[np.append(fresh[1:], True)] if len(ends) else ends


def remove_repeated_text(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    as_text: bool = False,
    words: int | None = None,
) -> DataFrame:
    """``docs`` with ``removed`` (byte ranges that repeat, joined and in order) and ``kept``.

    ``kept`` holds the remaining bytes, which can begin or end inside a character; ``as_text``
    drops such halves and returns text.  Null texts
    count as empty; texts under ``length`` bytes, having no such string, stay whole.  Repeated
    rows are copies of each other, so both lose their text.  Columns called ``removed`` or
    ``kept`` are replaced.  With ``words``, strings of so many whole words count, whatever their
    length in bytes.
    """
    kept = [c for c in docs.columns if c not in ("removed", "kept")]
    text = F.coalesce(text_column, F.lit(""))
    name = F.concat(F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit("")), F.lit("\0"), text)
    # The texts meet what is found about them three times: they are dealt out once for all of it.
    rows = stored_by_key(docs.select(*kept, F.unhex(F.md5(name.cast("binary"))).alias("_row")), "_row", "repeated-text")
    texts = rows.select("_row", text.alias("_text"))
    spans = repeated_spans(texts, length) if words is None else repeated_word_spans(texts, words)
    rows = rows.join(spans.withColumnRenamed("spans", "_spans"), "_row", "left")

    def cut(texts: Texts, part: pa.RecordBatch) -> list[pa.Array]:
        removed, left = [], []
        for i, spans in enumerate(part.column("_spans")):
            body = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
            if not spans.is_valid:
                removed.append([])
                left.append(body.tobytes())
                continue
            lo, hi = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
            lo, hi = merged(lo, np.minimum(hi, len(body)))
            removed.append([{"start": a, "end": b} for a, b in zip(lo.tolist(), hi.tolist(), strict=True)])
            left.append(b"".join(body[a:b].tobytes() for a, b in zip(np.append(0, hi), np.append(lo, len(body)), strict=True)))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        if as_text:
            left = [x.decode("utf-8", "ignore") for x in left]
        return [pa.array(removed, spans_type), pa.array(left, pa.string() if as_text else pa.binary())]

    added = StructType.fromDDL(f"removed {SPANS}, kept {'string' if as_text else 'binary'}")
    return map_texts(rows, text_column, added, cut, [*kept, "_spans"]).drop("_spans")
