"""How differently the sources of a language use its words.

Workers count words with Arrow's own text kernels: lower-case, split, dictionary-encode, group.
Only counts leave them.  The words that enough documents of a language use are its vocabulary; their
counts are dealt into shards, each holding some words and all sources of a language, and the shards'
differences add up to those of the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import slices

#: Everything but ASCII letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Text bytes counted at once, and rows of counts that a worker adds up before it passes them on.
COUNTED_BYTES, COUNTED_ROWS = 1 << 22, 1 << 19
#: Words times sources of a shard, about.
SHARD_CELLS = 1 << 16
#: Probabilities are whole numbers out of this.
SCALE_STEPS, SCALE_STEP = 3, 1000
#: Occurrences that every word of the vocabulary has in advance.
ADDED = 5

GROUP = ["lang", "source"]
COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each word in some rows ``lang, source, text``, by group."""
    words = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), SEPARATORS)
    flat = pc.list_flatten(words)
    used = pc.not_equal(flat, "")
    row, terms = pc.list_parent_indices(words).filter(used), flat.filter(used).dictionary_encode()
    per_text = pa.table({"row": row, "code": terms.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    groups = pa.table({c: rows.column(c).dictionary_encode() for c in GROUP}).take(per_text.column("row"))
    codes = {c: groups.column(c).combine_chunks() for c in GROUP}
    keys = {c: x.indices for c, x in codes.items()} | {"term": per_text.column("code"), "n": per_text.column("count_all")}
    counts = pa.table(keys).group_by([*GROUP, "term"]).aggregate([("n", "sum"), ([], "count_all")])
    names = {c: x.dictionary.take(counts.column(c).combine_chunks()) for c, x in codes.items()}
    term = terms.dictionary.take(counts.column("term").combine_chunks())
    return pa.table({**names, "term": term, "n": counts.column("n_sum"), "docs": counts.column("count_all")})


def added_up(counts: list[pa.Table]) -> pa.Table:
    out = pa.concat_tables(counts).group_by([*GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return out.rename_columns([*GROUP, "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` over all rows of ``docs`` (``lang, source, text``, no NULLs), dealt
    out by language and word.  Workers have added up their counts already, so these go straight there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                waiting.append(count_terms(part))
                if sum(map(len, waiting)) > COUNTED_ROWS:
                    merged = added_up(waiting)
                    waiting = [merged]
                    if len(merged) > COUNTED_ROWS // 2:
                        yield from merged.to_batches(1 << 16)
                        waiting = []
        if waiting:
            yield from added_up(waiting).to_batches(1 << 16)

    partial = docs.select(*GROUP, "text").mapInArrow(count, COUNTS)
    return partial.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` in whole numbers, three digits at a time."""
    out, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(SCALE_STEPS):
        out, rest = out * SCALE_STEP + rest * SCALE_STEP // total, rest * SCALE_STEP % total
    return out + 1


def source_divergence(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by the summed difference of all word
    probabilities; part ``term`` ranks the words that the source uses more than its language does.
    Missing text, language and source count as empty.  Languages and sources without any word of
    the vocabulary are there as well.  The vocabulary is the words in ``least_documents`` documents
    of the language.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    everywhere = Window.partitionBy("lang", "term")  # a row per source
    counts = term_counts(docs).withColumns({"_docs": F.sum("docs").over(everywhere), "in_lang": F.sum("n").over(everywhere)})
    kept = stored(counts.where(F.col("_docs") >= least_documents).select(*GROUP, "term", "n", "in_lang"), "kept-terms")
    sizes = kept.groupBy("lang", "term").agg(F.max("in_lang").alias("in_lang"))
    sizes = sizes.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(sizes, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "v", "lang_total"]), "source-groups")

    cells = F.max("v") * F.count(F.lit(1))
    shards = groups.where("v > 0").groupBy("lang").agg(F.ceil(cells / SHARD_CELLS).cast("int").alias("shards"))
    own = shards.select(F.col("lang").alias("_lang"), F.col("shards").alias("_shards"))
    by_shard = kept.join(own, F.col("lang") == F.col("_lang")).withColumn("shard", F.pmod(F.xxhash64("term"), F.col("_shards")).cast("int"))
    by_shard = by_shard.select("lang", "shard", "source", "term", "n", "in_lang")
    everywhere = groups.join(shards, "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))

    def differences(words: pa.Table, sources: pa.Table) -> pa.Table:
        return shard_differences(words, sources, most_terms)

    found = by_shard.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        differences, "lang string, source string, part string, item string, value long")

    pairs = found.where("part = 'pair'").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    every = groups.select(*GROUP).join(others, "lang").where(F.col("source") != F.col("item"))
    pairs = every.join(pairs, [*GROUP, "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))
    ranked = pairs.unionByName(found.where("part = 'term'")).withColumn("rank", F.row_number().over(_highest_first()))
    ranked = ranked.where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
    return ranked.select(*GROUP, "part", "item", "value", "rank")


def _highest_first() -> Column:
    return Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")


def shard_differences(words: pa.Table, sources: pa.Table, most_terms: int) -> pa.Table:
    """The differences that a shard's words make between the sources of its language, and for each
    source the words it uses more than the language, at most ``most_terms``."""
    names, (terms, term) = sources.column("source"), _codes(words.column("term"))
    place = pc.index_in(words.column("source"), value_set=names.combine_chunks()).to_numpy()
    n, in_lang = np.zeros((len(names), len(terms)), np.int64), np.zeros(len(terms), np.int64)
    n[place, term] = words.column("n").to_numpy()
    in_lang[term] = words.column("in_lang").to_numpy()
    added = ADDED * sources.column("v").to_numpy()
    p = probability(n + ADDED, (sources.column("total").to_numpy() + added)[:, None])
    more = p - probability(in_lang + ADDED, sources.column("lang_total").to_numpy()[:1] + added[:1])

    source, part, item, value = [], [], [], []
    for i, name in enumerate(names.to_pylist()):
        apart = np.abs(p - p[i]).sum(axis=1)
        high = np.flatnonzero((n[i] > 0) & (more[i] > 0))
        best = pa.table({"item": terms.take(pa.array(high)), "value": more[i][high]})
        best = best.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, most_terms)
        source += [name] * (len(names) + len(best))
        part += ["pair"] * len(names) + ["term"] * len(best)
        item += names.to_pylist() + best.column("item").to_pylist()
        value += apart.tolist() + best.column("value").to_pylist()
    lang = [sources.column("lang")[0].as_py()] * len(source)
    return pa.table([lang, source, part, item, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def _codes(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column, and each row's place among them."""
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


#: The same in SQL (DuckDB), for tests.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS v, sum(n) AS total FROM k GROUP BY lang),
c AS (SELECT w.lang, w.source, w.term, count(*) AS n FROM w JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
        1 + CAST(1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT // (coalesce(t.total, 0) + 5 * v.v) AS BIGINT) AS p,
        1 + CAST(1000000000 * (k.n + 5)::HUGEINT // (v.total + 5 * v.v) AS BIGINT) AS q
      FROM g JOIN k USING (lang) JOIN v USING (lang) LEFT JOIN t USING (lang, source)
      LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
f AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM p a JOIN p b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL),
r AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, CAST(coalesce(f.value, 0) AS BIGINT) AS value
  FROM g JOIN g h ON h.lang = g.lang AND h.source <> g.source LEFT JOIN f ON f.lang = g.lang AND f.source = g.source AND f.item = h.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM r)
SELECT lang, source, part, item, value, rank FROM o WHERE part = 'pair' OR rank <= 50
"""
