"""Every operator on odd rows and on empty tables: defined results, no failure.  Texts are made up."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    cross_entropy,
    divergence,
    language_id,
    ordered_packing,
    packing,
    page_text,
    periodic_runs,
    quality_neighbours,
    quality_rules,
    repeated_spans,
    simhash,
    source_mixing,
    top_vectors,
)

LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(30_000))
ROWS = [
    (1, None, None, None),
    (2, "", "a", "en"),
    (3, " \t\n ", "a", None),
    (4, "é", "b", "fr"),
    (5, LONG, "b", "en"),
    (6, "same text here", None, "en"),
    (7, "same text here", None, "en"),
    (7, "same text here", None, "en"),
    (8, "日本語 and 😀 <b>&amp;", "c", "ja"),
    (9, "a " * 500, "c", "en"),
    (None, "no id", "a", "en"),
]
GOOD = pd.DataFrame({"text": [f"a calm sentence about thing {i}" for i in range(20)] + ["BUY!!! $$$ NOW!!!"] * 20, "label": [1] * 20 + [0] * 20})
LANGUAGES = pd.DataFrame({"text": ["the cat and the dog"] * 5 + ["le chat et les chiens"] * 5, "lang": ["en"] * 5 + ["fr"] * 5})


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id BIGINT, text STRING, source STRING, lang STRING")
    # columns named like what the operators add or use
    names = ("removed", "kept", "score", "size", "copies", "piece", "_text", "quality", "lang_pred", "fingerprint", "spans", "label")
    return rows.select("*", *(F.lit("x").alias(n) for n in names))


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


OPERATORS = {
    "repeated spans": lambda d: repeated_spans.remove_repeated_text(d),
    "repeated text": lambda d: repeated_spans.remove_repeated_text(d, as_text=True),
    "near duplicates": lambda d: simhash.near_duplicates(d),
    "mix": lambda d: source_mixing.mix_sources(d),
    "neighbours": lambda d: quality_neighbours.score_quality(d, GOOD),
    "rules": lambda d: quality_rules.apply_rules(d, GOOD),
    "languages": lambda d: language_id.identify_languages(d, LANGUAGES),
    "periodic runs": lambda d: periodic_runs.periodic_runs(d),
    "pages": lambda d: page_text.extract_text(d, "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(docs, name):
    out = OPERATORS[name](docs)
    assert out.count() == len(ROWS)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_cross_entropy_rows(docs):
    target = docs.where("doc_id IN (5, 7)")
    out = {r["doc_id"]: r for r in cross_entropy.score_documents(docs, target).collect()}
    assert out[1]["n_tokens"] == 0 and out[1]["target_loss"] is None and out[1]["score"] == 0
    assert out[5]["n_tokens"] == len(LONG)
    assert cross_entropy.score_documents(docs.limit(0), target).count() == 0
    assert cross_entropy.score_documents(docs, target.limit(0)).count() == len(ROWS)


def test_packing_rows(docs):
    out = packing.pack_documents(docs, ranks(), capacity=64)
    assert out.where("doc_id = 1").select("length").first()[0] == 1
    assert out.where("doc_id = 7").count() == 2
    assert packing.pack_documents(docs.limit(0), ranks()).count() == 0


def test_ordered_packing_rows(docs):
    out = ordered_packing.pack_in_order(docs, ranks(), capacity=64)
    assert [tuple(r) for r in out.where("doc_id = 1").select("length", "doc_tokens").collect()] == [(1, 1)]
    assert out.where("doc_id = 7 AND start = 0").count() == 2
    assert ordered_packing.pack_in_order(docs.limit(0), ranks()).count() == 0


def test_divergence_rows(docs):
    out = {tuple(r)[:4]: r.value for r in divergence.source_divergence(docs, least_documents=2).collect()}
    assert {k[1] for k in out if k[0] == "en"} == {"", "a", "b", "c"}
    assert out["", "a", "pair", ""] == 0  # no word is in two of these documents
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_models_without_labels(docs):
    none, one = GOOD.head(0), GOOD.head(3)
    assert quality_neighbours.score_quality(docs, none).where("score = 0.5").count() == len(ROWS)
    assert quality_rules.apply_rules(docs, one).where("quality IS NULL").count() == len(ROWS)
    assert language_id.identify_languages(docs, LANGUAGES.head(0)).where("lang_pred = 'und'").count() == len(ROWS)


def test_texts_without_letters_have_no_language(docs):
    out = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, LANGUAGES).collect()}
    assert (out[1], out[2], out[3]) == ("und",) * 3 and out[5] == "en"


def test_unusable_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (5, [0.5, 0.1]), (6, [1.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = top_vectors.top_vectors(vectors, vectors.where("vec_id IN (0, 2, 6)"), k=5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 256 * 128), (0, 2, 5, 256 * 128)]
    assert top_vectors.top_vectors(vectors.limit(0), vectors).count() == 0
