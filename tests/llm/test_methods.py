"""Operators against brute force on small made-up rows, exact round trips and held-out accuracy."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerflow.llm import (
    cross_entropy,
    language_id,
    packing,
    page_text,
    quality_neighbours,
    quality_rules,
    repeated_spans,
    simhash,
    source_mixing,
    top_vectors,
)
from ledgerflow.llm.texts import Texts
from ledgerflow.llm.tokenizing import TextTokenizer

WORD = re.compile("[^\x20\x09-\x0d]+")


def draw(seed=0):
    return np.random.default_rng(seed)


def spliced_texts(count=60):
    """Texts that share passages of many lengths, some periodic, some copied whole."""
    rng = draw(1)
    base = "".join(rng.choice(list("abcdefé \n"), 900))
    parts = [[base[a : a + int(rng.integers(5, 160))] for a in rng.integers(0, 800, 5)] for _ in range(count)]
    texts = ["".join(p) + "".join(rng.choice(list("xyz"), 20)) for p in parts]
    return [*texts, "a" * 150, "ab" * 90, texts[0], texts[0], "", None]


@pytest.mark.parametrize("common", [10_000, 3])
def test_repeated_spans_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_spans, "COMMON_ANCHOR", common)
    length, texts = 60, spliced_texts()
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_spans.remove_repeated_text(docs, length).collect()}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        assert got[i] == bytes(x for x, g in zip(b, gone, strict=True) if not g)


def test_a_passage_in_many_texts_is_not_listed_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "COMMON_ANCHOR", 20)
    rows, stored = [], repeated_spans.stored

    def counted(df, purpose):
        out = stored(df, purpose)
        rows.append(out.count())
        return out

    monkeypatch.setattr(repeated_spans, "stored", counted)
    rng = draw(5)
    around = ["".join(rng.choice(list("abcdefgh "), 900)) for _ in range(101)]
    texts = [one[:450] + "\n" + around[-1] + "\n" + one[450:] for one in around[:-1]]
    out = repeated_spans.remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    for row in out.collect():
        text = texts[row["doc_id"]]
        starts = [i for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1]
        assert bytes(row["kept"]).decode() == text[: starts[0]] + text[starts[-1] + 400 :]
    assert max(rows) < 100 * len(texts)  # each text has over 500 repeated strings


def test_suffix_order_is_sorted():
    symbols = np.append(draw().integers(0, 3, 400), 0)
    assert repeated_spans.suffix_order(symbols).tolist() == sorted(range(401), key=lambda i: symbols[i:].tolist())


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng, words = draw(2), [f"W{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(15)]
    texts += [t + f" {x}" for t in texts for x in ("end", "stop", "\n")] + ["", None, "One", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component"]) for r in simhash.near_duplicates(docs).collect()}
    marks = [fingerprint(t) for t in texts]
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(group[j] for j, other in enumerate(marks) if (m ^ other).bit_count() <= 3) for m in marks]
    assert got == {i: (m, group[i]) for i, m in enumerate(marks)}


def test_tree_finds_all_neighbours():
    rng = draw(3)
    points = np.unique(rng.integers(0, 1 << 62, 40, np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 20, (40, 9), np.uint64)))
    pairs = simhash.BKTree(points).within(points, 3, np.arange(len(points)))
    found = {(int(a), int(b)) for q, p in pairs for a, b in zip(q, p, strict=True)}
    assert found == {tuple(x) for x in np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 3).tolist()}


def test_best_scores_match_brute_force():
    rng = draw(4)
    rows = rng.integers(-50, 50, (700, 6))
    queries, ids = rows[:40], np.arange(700)
    query, row, score = top_vectors.best_scores(rows, ids, queries, ids[:40], 5)
    for i in range(40):
        scores = rows @ queries[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert row[query == i].tolist() == best and score[query == i].tolist() == scores[best].tolist()


def test_base_counts_match_plain_python():
    texts = ["", " ", "a a a a a a", "x\n\ny\n \nx\n y\n", "a b c d e a b c d e\n a b c d e", "#é | $5\n#é | $5", "one"]
    got = quality_rules.base_counts(Texts(pa.array(texts)))
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        again = {k for j in range(len(words) - 4) if seen[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(int(x[i]) for x in got.values()) == want


def labelled(count, seed):
    rng = draw(seed)
    good = [" ".join(rng.choice(["the", "river", "bends", "and", "meets", "old", "stones", "."], 40)) for _ in range(count)]
    junk = [" ".join(rng.choice(["BUY!!", "$$$", "cheap", "CLICK!!", "###"], 40)) for _ in range(count)]
    return pd.DataFrame({"text": good + junk, "label": [1] * count + [0] * count})


@pytest.mark.parametrize("module", [quality_rules, quality_neighbours])
def test_quality_models_on_held_out_texts(module):
    model, test = module.train(labelled(60, 5)), labelled(40, 6)
    texts = Texts(pa.array(test["text"]))
    score = model.probability(texts) if module is quality_rules else model.score(texts)
    assert ((score >= 0.5) == test["label"]).mean() > 0.95


def test_language_network_learns_and_its_gradients_are_right():
    network = language_id.ByteNetwork(["a", "b"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    data, used, language = draw().integers(97, 110, (3, language_id.SEGMENT)), np.array([64, 20, 5]), np.array([0, 1, 1])
    slopes = network.gradients(data, used, language)

    def loss():
        chosen = network.label_bytes(data)[:, language, np.arange(3)]
        return -(np.log(chosen) * (np.arange(language_id.SEGMENT)[:, None] < used)).sum() / used.sum()

    for name, at in (("bytes", (0, 3, 99)), ("bytes", (1, 20, 100)), ("state", (1, 9, 2)), ("label", (1, 4)), ("bias", (0, 0))):
        weight = network.weights[name]
        before, ends = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = before + step
            ends.append(loss())
        weight[at] = before
        assert abs((ends[0] - ends[1]) / 2e-3 - slopes[name][at]) < 1e-4

    words = {"en": ["the", "and", "house", "with", "thing"], "fr": ["le", "et", "maison", "avec", "chose"]}
    rng = draw(7)
    rows = [(" ".join(rng.choice(words[x], 30)), x) for x in ("en", "fr") * 60]
    trained = language_id.train(pd.DataFrame(rows[:80], columns=["text", "lang"]), rounds=60)
    found = trained.classify(Texts(pa.array([t for t, _ in rows[80:]]))).argmax(axis=1)
    assert [trained.languages[i] for i in found] == [x for _, x in rows[80:]]


ODD_TEXTS = ["a² x y  z\r\n\t q", " hi", " ", "", "a  b   c ", "x \n\n y  z  　", "İx é　a\x1c b \x1c", "it's 12 dogs" * 99]
ODD_TEXTS += ["<|endoftext|> a", "a  <|endoftext|>  b<|endoftext|><|startoftext|>x", "é ΑΣ ΣΑΣ. 'Sx DON'T '''s", "日本語。" * 50, "á" * 40]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_whole_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference, own = Tokenizer.from_file(path), TextTokenizer(path)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(ODD_TEXTS, own.encode(ODD_TEXTS), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text
    assert max(map(len, own.known)) <= 32


def test_latin_text_is_encoded_without_its_parts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference, own = Tokenizer.from_file(path), TextTokenizer(path)
    rng = random.Random(3)
    pieces = ["Zürich", "sail", "?!", ".", "'", "''s", "don't", "4", "27", "-", "(a)", "</w>", "<|", "ÀÉ", "ÿ", " ", "  ", "\n", "\t"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text
    assert not own.known


def test_packing_is_whole(spark):
    folder, texts = os.environ["TOKENIZER_DIR"], ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts * 20)), "doc_id BIGINT, text STRING")
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), 64).toPandas()
    for _, one in rows.groupby("doc_id"):
        one = one.sort_values("piece")
        assert (one["start"] == one["length"].cumsum() - one["length"]).all() and (one["length"].iloc[1:] == 64).all()
    for _, one in rows.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert (one["offset"] == one["length"].cumsum() - one["length"]).all() and one["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 64 + 1


def test_mix_meets_targets(spark):
    rng = draw(8)
    rows = [(i, "w " * int(rng.integers(1, 60)), s) for i, s in enumerate(rng.choice(["a", "b", "c", "d", "e"], 900, p=[0.1, 0.5, 0.1, 0.1, 0.2]))]
    rows += [(1000 + i, "w w w", None) for i in range(50)]
    out = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")).toPandas()
    out["taken"] = out["size"] * out["copies"]
    assert out["copies"].max() <= 2
    sources = out.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sources["size"] == sources["source_size"]).all()
    assert (abs(sources["taken"] - sources["target"]) <= 2).all()
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6
    # sources under their limit share by weight: 5, 2, 1 in turn
    weights = pd.Series([5, 2, 1, 5, 2, 1], sources.index)
    level = (sources["target"] / weights)[sources["target"] < 2 * sources["size"] - 1e-6]
    assert level.max() - level.min() < 1e-6 and (2 * sources["size"] / weights <= level.max() + 1e-6).sum() == 6 - len(level)


def test_cross_entropy_prefers_texts_like_the_target(spark):
    table = labelled(60, 9)
    docs = spark.createDataFrame([(i, t, int(y)) for i, (t, y) in enumerate(zip(table["text"], table["label"], strict=True))], "doc_id BIGINT, text STRING, y INT")
    scores = cross_entropy.score_documents(docs, docs.where("y = 1 AND doc_id % 2 = 0")).toPandas().set_index("doc_id")["score"]
    unseen_good, junk = scores[[i for i in range(60) if i % 2]], scores[range(60, 120)]
    assert unseen_good.min() > junk.max()


def plain_losses(texts, target):
    """Mean loss per byte of each text under a target's and the whole corpus's texts, itself left out."""
    def grams(which, size):
        return Counter(g for i in which for g in cut(texts[i], size))

    def cut(text, size):
        padded = bytes(5) + text.encode()
        return [padded[i - size + 1 : i + 1] for i in range(5, len(padded))]

    k, losses = cross_entropy.FALLBACK, []
    for group in (target, range(len(texts))):
        short = grams(group, 3)
        short_context = Counter()
        for g, n in short.items():
            short_context[g[:-1]] += n
        for i, text in enumerate(texts):
            long, context = grams([j for j in group if j != i], 6), Counter()
            for g, n in long.items():
                context[g[:-1]] += n
            fallback = {g: (short[g[3:]] + k / 256) / (short_context[g[3:-1]] + k) for g in cut(text, 6)}
            each = [-math.log((long[g] + k * fallback[g]) / (context[g[:-1]] + k)) for g in cut(text, 6)]
            losses.append(sum(each) / len(each))
    return np.array(losses).reshape(2, -1).T


@pytest.mark.parametrize("block_bytes", [1 << 25, 200])
def test_cross_entropy_matches_plain_counting(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", block_bytes)
    rng = draw(4)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 12, rng.integers(1, 30))) for _ in range(40)]
    texts[5] = texts[6] = "only here only here"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    out = cross_entropy.score_documents(docs, docs.where("doc_id % 3 = 0")).toPandas().sort_values("doc_id")
    want = plain_losses(texts, range(0, 40, 3))
    np.testing.assert_allclose(out[["target_loss", "background_loss"]], want)
    np.testing.assert_allclose(out["score"], want[:, 1] - want[:, 0], atol=1e-12)


def test_page_text_leaves_out_everything_around_it():
    # a made-up page with unclosed tags
    page = """<html><head><title>x</title></head><body><header><h1>Site</h1></header><div id="menu"><a href=1>Home</a></div>
    <div class="content"><h2>A title</h2><script>var t="</p>";</script><p>The first long paragraph, with commas, &eacute;; it goes
    on.<p>Second <i>para</i>graph here, also with text.<ul><li>One item, here.<li>Two</ul></div><ul><li><a href=x>Link</a></ul>
    <div class="comments"><p>Nice, great article, thanks!</p></div><form>Mail <input></form><div>Copyright</div></body></html>"""
    want = "A title\nThe first long paragraph, with commas, é; it goes on.\nSecond paragraph here, also with text.\nOne item, here.\nTwo"
    assert page_text.main_text(page) == want
    assert [page_text.main_text(x) for x in ("", None, "plain < text &amp; more", "<p>", "<div")] == ["", "", "plain < text & more", "", ""]


PARAGRAPH = "<p>A long paragraph, with commas, that tells what happened; it goes on for a while, and then it ends.</p>"
PARAGRAPH_TEXT = PARAGRAPH[3:-4]


def test_articles_are_not_taken_for_main_text_by_their_tag():
    # made-up pages: text in plain parts beside teasers, and a menu and a notice inside the main part
    teasers = "<div>" + '<article><h3><a href="x">Other</a></h3><p>Short, other news.</p></article>' * 3 + "</div>"
    assert page_text.main_text(f"<body><div>{PARAGRAPH * 5}</div>{teasers}</body>") == "\n".join([PARAGRAPH_TEXT] * 5)
    around = '<div><a href="x">Home</a> | <a href="y">News</a></div>', "<div><span>All rights reserved</span></div>"
    assert page_text.main_text(f"<main>{around[0]}<section>{PARAGRAPH * 5}</section>{around[1]}</main>") == "\n".join([PARAGRAPH_TEXT] * 5)


@pytest.mark.parametrize("tag", ['div class="layout with-sidebar"', 'div id="page" class="social-share"', 'form action="x"'])
def test_a_wrapper_named_like_a_side_part_keeps_its_text(tag):
    # a made-up page
    page = f'<body><{tag}><div>{PARAGRAPH * 3}</div><div class="comments"><p>Nice, great article, thanks!</p></div></{tag.split()[0]}></body>'
    assert page_text.main_text(page) == "\n".join([PARAGRAPH_TEXT] * 3)


def test_rare_languages_are_in_the_sample(spark):
    rows = [(i, f"text {i}", "is" if i % 400 == 7 else "en") for i in range(1200)]
    sample = language_id.language_sample(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), 20)
    assert sample["lang"].value_counts().to_dict() == {"en": 20, "is": 3}


STORY = "".join(f"<p>Paragraph {i} of the story says a lot, and more of it, in long lines. It ends here.</p>" for i in range(6))
EXTRAS = "<table><tr><td>year</td><td>5</td></tr></table><ul><li>one</li><li>two, <a href=x>linked</a></li></ul><pre>x = 1</pre>"
LINES = [f"Paragraph {i} of the story says a lot, and more of it, in long lines. It ends here." for i in range(6)]
LINES += ["year", "5", "one", "two, linked", "x = 1"]


@pytest.mark.parametrize("page", [
    f"<body><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><article>{STORY}{EXTRAS}<div class=ad>Buy</div></article><div>Imprint</div>",
    f"<body><div><a href=a>Home</a><a href=b>News</a></div><div>{STORY}{EXTRAS}</div><article>Teaser one</article>",
    f"<body><div class='layout sidebar'><div>{STORY}{EXTRAS}</div></div>",
])
def test_tables_lists_and_code_stay_in_the_article(page):
    assert page_text.main_text(page).split("\n") == LINES


def test_odd_quotes_lose_no_text_and_menus_are_no_text():
    assert page_text.main_text("<p class=don't>Text here.</p>") == "Text here."
    assert page_text.main_text('<p>A.</p><img alt="5" tv"><p>Between, yes.</p><img alt="5" tv"><p>End.</p>') == "A.\nBetween, yes.\nEnd."
    assert page_text.main_text("<body><a href=a>Home</a><p><a href=b>News</a></body>") == ""


@pytest.mark.parametrize("junk", ["<a ", "<div>a", '<div class="', '<a x=">" ', "</b>", "<b>x", "<article>a", "<!--", "<script>", "<p><a>"])
def test_time_grows_with_the_page_only(junk):
    start = time.perf_counter()
    page_text.main_text(junk * (200_000 // len(junk)))
    assert time.perf_counter() - start < 10
