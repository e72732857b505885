"""Periodic runs, ordered packing and source divergence against plain versions.  Texts are made up."""

import os
import random
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import divergence
from ledgerflow.llm.jobs import run_digests
from ledgerflow.llm.ordered_packing import pack_in_order, plan_windows
from ledgerflow.llm.periodic_runs import find_runs, periodic_runs


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(12, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def word_lists(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
        unit = words[: rng.randrange(1, 9)]
        yield words + unit * rng.randrange(5) + words[:3]


def test_runs_equal_their_definition():
    found = 0
    for words in word_lists(1, 1500):
        numbers = np.unique(np.array(words, np.int64), return_inverse=True)[1]
        assert find_runs(numbers) == runs_by_definition(words), words
        found += len(runs_by_definition(words))
    assert found > 500


def test_runs_of_documents(spark):
    texts = [" ".join(f"é{w}" for w in words) for words in word_lists(2, 120)] + [None, "", " \t ", "ha " * 40_000, " x " * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    for row in periodic_runs(docs).collect():
        words = [w for w in (texts[row.doc_id] or "").replace("\t", " ").split(" ") if w]
        runs = runs_by_definition(words) if len(words) < 1000 else [(0, 40_000, 1)]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    digest = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digest[123])[1:6] == (1, 0, 40_000, 1, 40_000_000)
    assert tuple(digest[120])[1:6] == (0, None, None, None, None) and len(digest[120].runs_sha256) == 64


def cost(size, capacity):
    return 0 if size & (size - 1) == 0 and size >= max(1, capacity // 8) else capacity - size


def test_windows_cost_the_least():
    rng = np.random.default_rng(3)
    for capacity in (16, 24, 64):
        for _ in range(60):
            places = np.unique(np.append(0, np.cumsum(rng.integers(1, capacity // 2, 40))))
            penalties = rng.choice([0, 4, 16], len(places))
            best = [0] + [None] * (len(places) - 1)
            for i in range(1, len(places)):
                reach = [j for j in range(i) if places[i] - places[j] <= capacity]
                best[i] = penalties[i] + min(best[j] + cost(int(places[i] - places[j]), capacity) for j in reach)
            cuts = plan_windows(places, penalties, capacity)
            spent = sum(cost(b - a, capacity) + penalties[np.searchsorted(places, b)] for a, b in zip(cuts, cuts[1:]))
            assert cuts[0] == 0 and cuts[-1] == places[-1] and max(np.diff(cuts)) <= capacity and spent == best[-1]


@pytest.mark.parametrize("planned", [200, 1 << 19])
def test_ordered_packing_keeps_every_token_in_order(spark, monkeypatch, planned):
    monkeypatch.setattr("ledgerflow.llm.ordered_packing.PLANNED", planned)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "Ships", "sail.", "zürich", "no!"]) for _ in range(rng.choice([0, 3, 30, 400]))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(3)
    reference = Tokenizer.from_file(path)
    tokens = {i: np.array([*reference.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    rows = pack_in_order(docs, path, capacity=64).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all() and pieces["length"].sum() == len(tokens[doc])
        assert (pieces["doc_tokens"] == len(tokens[doc])).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == crc32(tokens[doc][piece.start : piece.start + piece.length].tobytes())
    assert rows["doc_id"].nunique() == len(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
    sizes = rows.groupby("sequence_id")["length"].sum().to_numpy()
    assert sizes.max() <= 64 and np.where(sizes & (sizes - 1), 64 - sizes, 0).sum() < 0.08 * sizes.sum()


def test_source_divergence_equals_sql(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.divergence.SHARD_CELLS", 20)
    monkeypatch.setattr("ledgerflow.llm.divergence.COUNTED_ROWS", 50)
    rng = random.Random(5)
    words = ["Apfel", "apfel", "Über", "über", "x1y", "it's", "a", "", "日本", "_b_"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice([None, "", "de", "en"]), rng.choice([None, "", "p", "q", "r"]), " ".join(rng.choices(words, k=rng.randrange(25)))) for _ in range(400)]
    rows += [("xx", "p", "rare"), ("xx", "q", None), ("de", "only", None)]
    docs = spark.createDataFrame(rows, "lang STRING, source STRING, text STRING")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) > 150 and sorted(found) == sorted(expected)
