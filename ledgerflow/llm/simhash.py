"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Fingerprints at most ``RADIUS`` bits apart are linked, and linked documents form one group.
Two such fingerprints agree in at least two of five bit blocks, so each fingerprint goes to the
ten shards named by its pairs of blocks; linked ones always meet in one.  A shard is searched
with a BK-tree, whose children are keyed by their distance to the parent: by the triangle
inequality only edges within the radius of the query's distance need following.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.components import connected_components, joined_labels
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, map_texts, row_key

SEED = 42
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints in one tree; a fuller shard gets several trees, and each of its members asks all.
TREE_SIZE = 20_000
LEAF = 24


def shingle_hashes(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``size`` words, lower-cased and joined by single spaces; and its text.

    A text with fewer words has one shingle of all its words, one without words has none.
    """
    starts, ends = texts.words()
    owner = texts.owner(starts)
    lengths = ends - starts
    data = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data).astype(np.uint8)
    # the words again, each followed by one space
    after = np.cumsum(lengths + 1)
    line = np.full(after[-1] if len(after) else 0, 0x20, np.uint8)
    shift = np.repeat(starts - (after - lengths - 1), lengths)
    places = np.arange(len(line))
    inside = np.ones(len(line), bool)
    inside[after - 1] = False
    places = places[inside]
    line[places] = data[places + shift]
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    rank = np.arange(len(starts)) - first[owner]
    heads = np.flatnonzero((rank + size <= counts[owner]) | (rank == 0))
    tails = np.minimum(heads + size, first[owner[heads]] + counts[owner[heads]]) - 1
    joined, digest = line.tobytes(), xxhash.xxh64_intdigest
    begin, end = (after - lengths - 1)[heads].tolist(), (after - 1)[tails].tolist()
    hashes = [digest(joined[a:b], SEED) for a, b in zip(begin, end, strict=True)]
    return np.array(hashes, np.uint64), owner[heads]


def fingerprints(texts: Texts, size: int) -> np.ndarray:
    """64-bit SimHash: a bit is set where over half of the shingles' hashes set it."""
    hashes, owner = shingle_hashes(texts, size)
    out = np.zeros(len(texts), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        totals = np.diff(np.append(firsts, len(owner)))
        ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        packed = np.packbits(ones * 2 > totals[:, None], axis=1, bitorder="little")
        out[owner[firsts]] = packed.view(np.uint64).ravel()
    return out


class BKTree:
    """Points under Hamming distance; the children of a node are keyed by their distance to it."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.points = points
        members = np.arange(len(points)) if members is None else members
        self.leaf = members if len(members) <= LEAF else None
        self.children: dict[int, BKTree] = {}
        if self.leaf is None:
            self.node, rest = members[0], members[1:]
            distance = np.bitwise_count(points[rest] ^ points[self.node])
            self.children = {int(d): BKTree(points, rest[distance == d]) for d in np.unique(distance)}

    def within(self, queries: np.ndarray, radius: int, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, point) at most ``radius`` apart, for the queries numbered ``which``."""
        if self.leaf is not None:
            close = np.bitwise_count(queries[which][:, None] ^ self.points[self.leaf][None, :]) <= radius
            query, point = np.nonzero(close)
            yield which[query], self.leaf[point]
            return
        distance = np.bitwise_count(queries[which] ^ self.points[self.node]).astype(np.int64)
        near = which[distance <= radius]
        yield near, np.full(len(near), self.node)
        for edge, child in self.children.items():
            follow = which[np.abs(distance - edge) <= radius]
            if len(follow):
                yield from child.within(queries, radius, follow)


def shard_links(points: np.ndarray, member: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the shard's points as all pairs within the radius would, one per point at most."""
    label = np.arange(len(points))
    inside = np.flatnonzero(member)
    tree = BKTree(points[inside])
    pairs, held = [], 0

    def join() -> np.ndarray:
        left, right = (np.concatenate(x) for x in zip(*pairs, strict=True))
        return joined_labels(np.append(left, np.arange(len(points))), np.append(right, label), len(points))

    for query, point in tree.within(points, radius, np.arange(len(points))):
        pairs.append((query, inside[point]))
        held += len(query)
        if held > 1_000_000:
            label, pairs, held = join(), [], 0
    if pairs:
        label = join()
    linked = np.flatnonzero(label != np.arange(len(points)))
    return linked, label[linked]


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of shards that come one after another, each whole."""

    def links(table: pa.Table) -> pa.RecordBatch:
        key, tree, value, member = (table.column(c).to_numpy() for c in ("shard", "tree", "value", "member"))
        cut = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (tree[1:] != tree[:-1]), [True]]))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            if b - a > 1:
                points = value[a:b]
                one, other = shard_links(points.view(np.uint64), member[a:b], radius)
                left.append(points[one])
                right.append(points[other])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["node", "low"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        if len(table) < TREE_SIZE:
            continue
        key, tree = (table.column(c).to_numpy() for c in ("shard", "tree"))
        last = len(key) - int(np.argmax(((key != key[-1]) | (tree != tree[-1]))[::-1]))
        if last < len(key) or (len(key) and (key[0] != key[-1] or tree[0] != tree[-1])):
            yield links(table[:last])
            held = table[last:].to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def linked_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """``node, low``: links between the distinct fingerprints in column ``value``."""
    if radius > 3:
        raise ValueError("the five-block shards find links of at most 3 bits")

    def bits(block: tuple[int, int]):
        return F.shiftrightunsigned("value", block[0]).bitwiseAND((1 << block[1]) - 1)

    keys = [
        F.shiftleft(bits(a), b[1]).bitwiseOR(bits(b)) + (n << 40)
        for n, (a, b) in enumerate(combinations(BLOCKS, 2))
    ]
    sharded = values.select("value", F.explode(F.array(*keys)).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    trees = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    rows = sharded.join(sizes, "shard").withColumn("trees", trees)
    own = F.pmod(F.xxhash64("value"), F.col("trees")).cast("int")
    rows = rows.select("shard", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    rows = rows.select("shard", "tree", "value", (F.col("own") == F.col("tree")).alias("member"))
    rows = rows.repartition("shard", "tree").sortWithinPartitions("shard", "tree", "value")
    return rows.mapInArrow(lambda batches: _search(batches, radius), "node bigint, low bigint")


def near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component``.

    ``component`` is the smallest id among all documents reachable over links, the document
    itself included.  Null texts and texts without words have fingerprint 0 and link like any
    other; rows that share an id or a text simply share a component.
    """
    marked = map_texts(
        docs.select(id_column, text_column),
        text_column,
        StructType.fromDDL("fingerprint bigint"),
        lambda texts, _: [fingerprints(texts, words).view(np.int64)],
        [id_column],
    )
    marked = stored(marked, "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "fingerprint-values")
    groups = connected_components(linked_fingerprints(values.select(F.col("fingerprint").alias("value")), radius))
    members = values.join(groups, F.col("fingerprint") == F.col("node"), "left")
    members = members.select("fingerprint", "first", F.coalesce("low", "fingerprint").alias("group"))
    firsts = members.groupBy("group").agg(F.min("first").alias("component"))
    named = members.join(firsts, "group").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component")


def one_per_group(docs: DataFrame, words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows that share an id are told apart by their other columns, and equal rows are reduced to
    one.  A row without an id is only kept if no other in its group has one.
    """
    rows = docs.withColumn("_row", row_key(docs))
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "_row")
    groups = near_duplicates(rows.select(order.alias("_order"), text_column), words, radius, "_order", text_column)
    first = groups.select(F.col("component._row").alias("_kept_row")).distinct()
    kept = rows.join(first, F.col("_row") == F.col("_kept_row"), "left_semi")
    return kept.dropDuplicates(["_row"]).select(docs.columns)
