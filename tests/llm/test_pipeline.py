"""Stages of the corpus pipeline on rows that share ids or texts, or have no id.  Texts are made up."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import repeated_spans


def documents(spark, rows):
    rows = [(i, text, "en", source, len(text)) for i, text, source in rows]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")


def prose(topic, words=120):
    return " ".join(f"{topic}{i * i % 89}" for i in range(words))


def test_a_repeated_row_is_kept_once(spark):
    rows = [(1, prose("river"), "a")] * 2 + [(2, prose("stone"), "a"), (None, prose("cloud"), "a"), (None, prose("stone"), "a")]
    docs = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    docs = corpus_pipeline.cut_repeated_text(spark, docs, "")
    assert sorted(r["text"] for r in docs.collect()) == sorted(prose(x) for x in ("river", "stone", "cloud"))


def test_the_mix_takes_rows_without_an_id_or_with_a_shared_one(spark):
    # one source is taken one and a half times: each row once or twice
    rows = [(i if i % 3 else None, prose(f"t{i}x", 20), "a") for i in range(30)] + [(1, prose("other", 20), "a")] * 2
    out = [r["text"] for r in corpus_pipeline.mix(spark, documents(spark, rows), "").collect()]
    assert set(out) == {text for _, text, _ in rows}
    assert abs(len(out) - 1.5 * len(rows)) <= 1


def test_repeated_passages_of_over_fifty_words_go(spark):
    long, short = (" ".join("abcdefghij"[i * i % 7] + "klmnopqrst"[i % 9] for i in range(n)) for n in (51, 50))
    signs = "".join(chr(0x4E00 + i * i) for i in range(51))
    alone = [prose(f"t{i}x", 60) for i in range(6)]
    short = short.replace("k", "z")
    rows = [f"{alone[0]} {long} end", f"{alone[1]} {long} stop", f"{alone[2]} {short} end", f"{alone[3]} {short} stop"]
    rows += [f"{alone[4]} {signs} end", f"{alone[5]} {signs} stop"]
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(rows)])
    out = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert out == {i: text.replace(long, "").replace(signs, "") for i, text in enumerate(rows)}


def test_other_columns_pass_every_stage(spark, tmp_path):
    rows = [(i, prose(f"t{i}x", 40), "a" if i % 2 else "b") for i in range(40)]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id BIGINT, quality INT").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["copies", "kept", "quality", "n_words", "removed", "_row", "fingerprint"]
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path)).collect()
        assert out and out[0].__fields__ == docs.columns, name
        assert all(row[name] == f"{name} {row.doc_id}" for row in out for name in names)


def test_repeated_words_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.choice(["a", "b", "cd", "é"], 300).tolist()
    texts = [" ".join(w for a in rng.integers(0, 270, 5) for w in [*base[a : a + int(rng.integers(3, 30))], f"x{i}"]) for i in range(40)]
    texts += [texts[0], "a " * 40, "", None]
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + 12]) for w in words for i in range(len(w) - 11))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["kept"].split() for r in repeated_spans.remove_repeated_text(docs, as_text=True, words=12).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 11) if seen[tuple(w[j : j + 12])] > 1 for k in range(j, j + 12)}
        assert got[i] == [x for k, x in enumerate(w) if k not in gone]
