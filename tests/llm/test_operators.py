"""Corpus operators against brute force, round trips and held-out labels.

All texts, labels, vectors, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillwise.llm import chat, components, decontamination, html_text, licences, neighbours, packing, quality, simhash, string_kernel, toxicity, url_rules
from tillwise.llm.string_kernel import fit

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def _prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def _documents(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    some = [_prose(rng, rng.choice([1, 5, 80, 400])) for _ in range(60)]
    return [*some, None, "", "  \n ", "ÄÖ ßtraße éclair, one's two!!", _prose(rng, 9000), some[3], some[3]]


@pytest.mark.parametrize("shares", [None, {"s0": 0.9, "s1": 0.1}])
def test_packed_pieces_hold_every_token_once(spark, texts, shares):
    documents = _documents(spark, texts, lambda i: None if i % 7 == 0 else f"s{i % 3}").withColumn("Source_2", F.lit(1))
    documents = documents.union(documents.where("doc_id = 5"))
    pieces = packing.pack(documents, packing.default_tokenizer(), shares, sequence=64, window_tokens=1024).collect()
    tokenizer = packing.WordIds(packing.default_tokenizer()).tokenizer
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_document) == set(range(len(texts)))
    for doc_id, parts in by_document.items():
        want = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        copies = 2 if doc_id == 5 else 1
        assert sum(p.length for p in parts) == len(want) * copies
        assert all(list(array("H", p.ids)) == want[p.start : p.start + p.length] for p in parts)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(p.length for p in pieces) > 0.9 * 64 * len(by_sequence)


def test_window_mixture_follows_the_shares(spark):
    rng = random.Random(2)
    documents = _documents(spark, [_prose(rng, 100) for _ in range(300)], lambda i: "a" if i % 4 else "b")
    pieces = packing.pack(documents, packing.default_tokenizer(), sequence=128, window_tokens=4096).toPandas()
    pieces["window"] = pieces.sequence_id // (1 << 20)
    share = pieces.groupby(["window", "source"]).length.sum().unstack()
    total = pieces.groupby("source").length.sum()
    full = share.iloc[:-1]
    # No queue is ever ahead of or behind its due by more than one segment.
    assert (abs(full.cumsum() - np.outer(np.arange(1, len(full) + 1), 4096 * total / total.sum())) <= 128).all().all()


def test_many_small_sources_spread_over_the_windows(spark):
    documents = _documents(spark, ["ba ce di fo gu ha"] * 2000, lambda i: f"site{i}")
    pieces = packing.pack(documents, packing.default_tokenizer(), sequence=128, window_tokens=1024).toPandas()
    filled = pieces.groupby(pieces.sequence_id // (1 << 20)).length.sum()
    assert filled.max() < 2 * 1024


def test_rare_letters_get_the_ids_of_the_tokenizer():
    words = packing.WordIds(packing.default_tokenizer())
    for text in [*map(chr, range(33, 0x600)), "\u018eb\u0245. \u0130x \u01c5", *(f"GELD\u0130{mark} BELED\u0130YES\u0130{mark}x" for mark in packing.MARKS), "it's</s>", "e\u0301 a\u00a0b\tc\r\nd"]:
        assert list(array(words.code, words.of(text))) == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_nothing(spark):
    assert packing.pack(_documents(spark, []), packing.default_tokenizer()).count() == 0


def test_string_kernel_finds_insults_with_gaps_in_held_out_texts():
    rng = random.Random(3)
    insults = ["blorkhead", "snerfling", "grumplet"]

    def text(bad, variant=str):
        words = _prose(rng, 60).split()
        for _ in range(2 * bad):
            words.insert(rng.randrange(len(words)), variant(rng.choice(insults)))
        return " ".join(words)

    labels = np.array([i % 4 == 0 for i in range(400)])
    machine = fit([text(y) for y in labels], labels)
    spoil = lambda w: w[:4] + rng.choice("*-x") + w[4:]

    def score(t):
        from tillwise.llm.string_kernel import Vocabulary, evidence_of

        v = Vocabulary()
        ids, starts = v.sentences(t)
        return float(machine.probability(np.array([evidence_of(machine.word_scores(v.words)[ids], starts, machine.bias)]))[0])

    clean = [score(text(False)) for _ in range(50)]
    assert max(clean) < 0.3 < min(score(text(True)) for _ in range(50))
    assert np.mean([score(text(True, spoil)) > max(clean) for _ in range(50)]) > 0.9
    assert score(" ".join("blorkhead")) > 0.3  # spelled out
    assert score("***BLORKHEAD!!") == score("blorkhead") > 0.3


def test_short_insults_with_inserted_characters_stay_above_the_limit():
    rng = random.Random(8)
    insults = ["grum", "blork", "snerf", "klupt", "dwilpt"]  # made up for the test

    def scores(texts):
        vocabulary = string_kernel.Vocabulary()
        read = [vocabulary.sentences(t) for t in texts]
        words = machine.word_scores(vocabulary.words)
        return machine.probability(np.array([string_kernel.evidence_of(words[ids], starts, machine.bias) for ids, starts in read]))

    labels = np.array([i % 4 == 0 for i in range(400)])
    machine = fit([" ".join([_prose(rng, 30), *[rng.choice(insults)] * int(y), _prose(rng, 30)]) for y in labels], labels)
    one = [w[:i] + c + w[i:] for w in insults for i in range(1, len(w)) for c in "*.-xe"]
    several = [c.join(w) for w in insults for c in ".*-"]
    letters = [w[:i] + "x" + w[i:j] + "e" + w[j:] for w in insults for i in range(1, len(w)) for j in range(i + 1, len(w))]
    for spoiled in (one, several, letters):
        assert min(scores([f"{_prose(rng, 20)} {w} {_prose(rng, 20)}" for w in spoiled])) >= 0.3
    assert max(scores([_prose(rng, 60) for _ in range(200)])) < 0.3


def test_length_alone_makes_no_text_toxic():
    rng = random.Random(4)
    mild, insult = "plonk", "blorkhead"  # made up for the test; clean texts use the first now and then
    labels = np.array([i % 4 == 0 for i in range(400)])
    sentence = lambda extra="": f"{_prose(rng, 12)} {extra}."
    text = lambda y: " ".join(sentence(mild if rng.random() < (0.3 if y else 0.01) else insult if y and rng.random() < 0.3 else "") for _ in range(10))
    machine = fit([text(y) for y in labels], labels)

    def score(text):
        vocabulary = string_kernel.Vocabulary()
        ids, starts = vocabulary.sentences(text)
        return machine.probability(np.array([string_kernel.evidence_of(machine.word_scores(vocabulary.words)[ids], starts, machine.bias)]))[0]

    assert score(" ".join(text(False) for _ in range(200))) < 0.3
    assert score("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000))) < 0.3
    assert score(" ".join(text(True) for _ in range(200))) >= 0.3
    assert score(f"{'q' * 100}{insult}{'z' * 100}") > score("q" * 209)


def test_long_labelled_documents_are_learned_from(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: sizes.append([len(t) for t in texts]))
    documents = spark.createDataFrame([(i, "word " * 10_000) for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")
    toxicity.train(documents, labels)
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 120_000)
    toxicity.train(documents, labels)
    assert sizes == [[50_000] * 6, [50_000] * 2]


def test_toxicity_of_odd_tables(spark, texts):
    documents = _documents(spark, texts)
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity.train(documents, labels) == 0.0
    assert toxicity.train(documents, labels.limit(0)) == 0.0
    assert toxicity.without_toxic(documents, labels).count() == len(texts)
    assert toxicity.without_toxic(documents.limit(0), labels).columns == documents.columns


def test_documents_judged_toxic_do_not_stay(spark, texts, monkeypatch):
    documents, labels = _documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score, kept in ((0.4, 0), (0.3, 0), (0.29, len(texts))):
        monkeypatch.setattr(toxicity, "train", lambda *_, score=score: score)
        assert toxicity.without_toxic(documents, labels).count() == kept


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8)).astype("float32")
    vectors[100:300] = vectors[100]  # one frequent vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (rows[5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(dict)
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0, k=20, ratio=9).collect():
        got[r.query_id][r.rank] = (r.vec_id, r.score)
    exact = vectors.astype(float)
    assert set(got) == set(range(0, 900, 20))
    for q, found in got.items():
        scores = np.einsum("d,nd->n", exact[q], exact)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert [found[k + 1][0] for k in range(20)] == order
        assert np.allclose([found[k + 1][1] for k in range(20)], scores[order], rtol=1e-12)


@pytest.mark.parametrize(("rows", "spread", "most"), [(50_000, None, 0.8), (400_000, None, 0.55), (50_000, 0.6, 0.02)])
def test_lists_read_hold_the_neighbours(rows, spread, most):
    """Recall, and the share of rows that a query is compared with, for vectors without clusters and with them."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(rows, 64)).astype("float32")
    if spread:
        vectors = vectors * spread + rng.normal(size=(rows // 300, 64))[rng.integers(0, rows // 300, rows)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    count = rows // neighbours.LIST_ROWS
    sample = vectors[: neighbours.SAMPLE_PER_LIST * count]
    graph, ratio = neighbours.fit_lists(sample, count, 20 / rows)
    count = len(graph.centres)

    nearest = np.argsort(-(vectors[-100:] @ vectors.T), axis=1)[:, 1:21]
    read = np.zeros((100, count), bool)
    read[graph.within(vectors[-100:], ratio)[:2]] = True
    row, home = graph.homes(vectors[nearest.ravel()])
    recall = len(np.unique(row[read[row // 20, home]])) / nearest.size
    sizes = np.bincount(graph.homes(vectors[:20_000])[1], minlength=count) / 20_000
    compared = (read @ sizes).mean()
    print(f"recall {recall:.3f}, compared with {compared:.3f} of {rows} rows, ratio {ratio:.3f}")
    assert recall > 0.9 and compared < most


def test_fitting_holds_few_distances_at_once():
    points = np.random.default_rng(2).normal(size=(20_000, 16)).astype("float32")
    graph = neighbours.CentroidGraph.over(points[:100])
    tracemalloc.start()
    graph.reading_ratio(points, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # distances of 2,000 queries to all points would take 160 MB and their order 320 MB


def test_enough_vectors_of_the_lists_read_reach_a_querys_least_score():
    rng = np.random.default_rng(4)
    queries, vectors = (v / np.linalg.norm(v, axis=1)[:, None] for v in (rng.normal(size=(30, 8)), rng.normal(size=(900, 8))))
    home, read = rng.integers(0, 10, 900), rng.random((30, 10)) < 0.5
    read[0] = False
    least = neighbours.least_scores(queries, read, home, vectors.astype("float32"), 21)
    reached = ((queries @ vectors.T >= least[:, None]) & read[:, home]).sum(1)
    assert least[0] == -np.inf and (reached[1:] == 21).all()


def test_neighbours_of_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.search(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert neighbours.search(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.search(few, F.lit(False)).count() == 0


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    items = [_prose(rng, n) for n in (6, 12, 30, 60, 150, 400)] + ["\n".join([_prose(rng, 20), _prose(rng, 3)])]
    texts = [_prose(rng, rng.choice([20, 300])) for _ in range(60)]
    for i, item in enumerate(items):
        at = texts[i].split()
        texts[i] = " ".join([*at[:10], item.upper(), *at[10:]])
    words = items[3].split()
    texts[20] += " " + " ".join([*words[:30], "other", *words[31:]])  # five of 56 shingles lost
    texts[21] += " " + " ".join(words[:30])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "x y"), (0, items[0])], "item_id long, text string")
    documents = _documents(spark, [*texts, None, ""]).withColumn("Leaks", F.lit(1))
    found = {(r.doc_id, r.leak.item_id) for r in decontamination.find_leaks(documents, benchmark).select("doc_id", F.explode("leaks").alias("leak")).collect()}
    want = set()
    for d, text in enumerate(texts):
        held = decontamination.shingles_of(decontamination.words_of(text))
        for i, item in enumerate(items):
            own = decontamination.shingles_of(decontamination.words_of(item))
            want |= {(d, i)} if len(own & held) >= 0.8 * len(own) else set()
    assert found == want and (20, 3) in found
    assert decontamination.without_leaks(documents, benchmark).count() == len(texts) + 2 - len({d for d, _ in found})
    assert decontamination.find_leaks(documents, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_benchmark_shards_find_the_same_leaks(spark, monkeypatch):
    rng = random.Random(15)
    items = [_prose(rng, 30) for _ in range(9)]
    texts = [" ".join([_prose(rng, 20), *rng.sample(items, i % 4), _prose(rng, 20)]) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    documents = _documents(spark, [*texts, *texts[:5], None, ""]).withColumn("Leaks", F.lit(1))

    def rows():
        found = decontamination.find_leaks(documents, benchmark)
        return found.columns, sorted((r.doc_id, r.text or "", r.leaks) for r in found.collect())

    whole = rows()
    monkeypatch.setattr(decontamination, "SHARD", 2)
    assert rows() == whole and sum(bool(leaks) for *_, leaks in whole[1]) > 20


def test_quality_shrinks_small_sites_and_keeps_clean_texts(spark):
    rng = random.Random(6)
    texts = [_prose(rng, 80) if i % 3 else _prose(rng, 80).upper() + " !!" for i in range(300)]
    documents = _documents(spark, [*texts, None, ""], lambda i: None if i == 7 else f"s{i % 5}").withColumn("Quality_Score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in quality.quality(documents, labels, F.col("source"), F.col("lang")).collect()}
    assert all((scored[i] > 0.5) == (i % 3 > 0) for i in range(300))
    assert len(scored) == 302 and all(0 <= s <= 1 for s in scored.values())
    assert quality.good_documents(documents.limit(0), labels, ).count() == 0
    neutral = quality.quality(documents, labels.limit(0), F.col("source"), F.col("lang"))
    assert neutral.where("quality_score between 0.4 and 0.6").count() == 302


def test_urls_match_brute_force(spark):
    rules = [*url_rules.PAGE_RULES, ("block", "b.example.org", "/"), ("allow", "b.example.org", "/"), ("block", "net", "")]
    hosts = ["example.org", "A.b.Example.org", "w." * 5000 + "example.org", "notexample.org", "x.com", "com", "org", "y.net", "localhost", ""]
    paths = ["", "/", "/es/1", "/es", "/en/12?x=/es/", "/fr/#a", "/de/x", "?q=://z/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/", "a://b://org/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "page_id long, url string, Verdict string")

    def judged(url):
        _, found, rest = (url or "").partition("://")
        host = rest.split("/")[0].split("?")[0].split("#")[0].lower() if found else ""
        path = rest[len(host) :].split("?")[0].split("#")[0] if found else ""
        fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    rows = url_rules.judge(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows} == {(i, *judged(u)) for i, u in enumerate(urls)}


def test_html_keeps_layout_and_drops_hidden_text():
    page = """<!DOCTYPE html><title>no</title><script>if (a</b>) no</script><h1>A  title</h1>one &amp; <b>two<p>three<br>four
      <ul><li>a<li>b<ol start=3><li>c</ol></ul><p hidden>no<div style="Display : none">no</div>
      <table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>x<td>22</table><pre>k  l\n  m</pre>end<dl><dt>t<dd>d</dl>"""
    assert html_text.page_text(page) == (
        "A title\n\none & two\n\nthree\nfour\n\n- a\n- b\n  3. c\n\nName       N\nlong name  1\nx          22\n\nk  l\n  m\n\nend\nt\n    d"
    )
    for odd in ("", "<", "a < b", "</p>x</div>", "<td>y", "&#0;&bogus;", "<div>" * 5000 + "deep", "<table><tr><td>" * 300 + "deep", "<ol start=99999999999999><li>z"):
        assert isinstance(html_text.page_text(odd), str)
    assert html_text.page_text("<table><tr><td>" * 300 + "deep").endswith("deep")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("a <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math> b", "a x=2 b"),
        ("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><text>label</text><text>two</text></svg>end", "label two end"),
        ("<math><mfrac><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow> <mn>2</mn></mfrac></math>", "(a+1)/2"),
        ("<desc>shown outside drawings</desc>", "shown outside drawings"),
        ("<select><option>no<option selected>chosen<option>no</select> b", "chosen b"),
        ("<select><option disabled>no<optgroup label=g><option>first<option>no</select>", "first"),
        ("<select multiple><option>one<option>two</select>", "one two"),
        ("<textarea>typed text</textarea>", "typed text"),
    ],
)
def test_html_shows_formulas_labels_and_form_texts(page, text):
    assert html_text.page_text(page) == text


@pytest.mark.parametrize(
    ("rows", "lines"),
    [
        ("<tr><th colspan=2>Both<th>C<tr><td>a<td>b<td>c", ["Both  C", "a  b  c"]),
        ("<tr><td rowspan=2>R<td>1<tr><td>2<tr><td>x<td>3", ["R  1", "   2", "x  3"]),
        ("<tr><td>a<td>b<tr><td colspan='2'>a long cell<td>c", ["a  b", "a long cell  c"]),
        ("<thead><tr><td rowspan=0>h<td>1<tr><td>2</thead><tbody><tr><td>b<td>3", ["h  1", "   2", "b  3"]),
        ("<tr><td rowspan=9 colspan=x>a<td>b<tr><td colspan=99999>c", ["a  b", "   c"]),
        ("<tr><td style='visibility:hidden'>no<td>b<tr><td>aa<td>c", ["    b", "aa  c"]),
    ],
)
def test_html_cells_stand_under_their_headings(rows, lines):
    assert html_text.page_text(f"x<table>{rows}</table>").split("\n")[2:] == lines


def test_html_shows_visible_parts_of_invisible_elements():
    page = "<div style='visibility: hidden'>no<p>no <b style='visibility:visible'>yes <i>and this</i></b> no</div><p style='display:none'>no<b style='visibility:visible'>no</b></p>end"
    assert html_text.page_text(page) == "yes and this\n\nend"


@pytest.mark.parametrize("tag", ["<div>", "<p><span>", "<ul><li>", "<b>"])
def test_html_time_grows_with_the_page(tag):
    start = time.process_time()
    assert html_text.page_text(tag * 20_000 + "deep").endswith("deep")
    assert time.process_time() - start < 3


def _slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_match_brute_force(texts):
    for text in texts:
        assert simhash.fingerprint_of(text or "") % (1 << 64) == _slow_fingerprint(text or "")


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_fingerprint_groups_match_brute_force(spark, bits):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    prints = [rng.getrandbits(64) for _ in range(50)]
    prints += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(6)) for _ in range(150)]  # one crowded block
    prints = list(dict.fromkeys([*prints, *(p ^ 1 << 63 ^ 1 for p in prints[:20])]))
    table = spark.createDataFrame([(i, p - (1 << 64) if p >= 1 << 63 else p) for i, p in enumerate(prints)], "id long, print long")
    roots = {r.node: r.root for r in components.connected_components(simhash.links(table, bits)).collect()}
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [roots.get(i, i) for i in range(len(prints))] == group


def test_one_document_of_each_group_stays(spark, texts):
    documents = _documents(spark, texts).withColumn("extra", F.lit(1))
    kept = {r.doc_id for r in simhash.one_of_each_group(documents).collect()}
    assert {60, 61, 62} & kept == {60} and 3 in kept and not {65, 66} & kept
    assert simhash.one_of_each_group(documents.limit(0)).columns == documents.columns


def test_exactly_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(21)
    long = [_prose(rng, 300) for _ in range(6)]
    copy = long[0].replace(" ", "  ", 3)  # equal words, another text
    rows = [(1, long[0]), (1, long[0]), (1, long[0]), (2, copy), (None, long[0])]  # one group, three equal rows
    rows += [(None, long[1]), (None, long[1]), (None, long[1] + " ")]  # copies without ids
    rows += [(3, long[2]), (3, long[3]), (4, long[2])]  # two texts under one id, one of them copied
    rows += [(0, long[3]), (5, long[4]), (6, None), (7, ""), (8, long[5])]
    documents = spark.createDataFrame([(i, t, "en", f"s{n}", 0) for n, (i, t) in enumerate(rows)], DOCUMENTS).withColumn("a.b", F.lit(1)).withColumn("Digest", F.lit(2))
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    got = sorted(((r.doc_id is None, r.doc_id, (r.text or "").strip()) for r in kept.collect()), key=str)
    want = [(False, 1, long[0]), (True, None, long[1]), (False, 3, long[2]), (False, 0, long[3]), (False, 5, long[4]), (False, 6, ""), (False, 8, long[5])]
    assert got == sorted(want, key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(((F.col("id") * 11) % 301).alias("a"), (((F.col("id") + 1) * 11) % 301).alias("b"))
    assert {(r.node, r.root) for r in components.connected_components(edges).collect()} == {(i, 0) for i in range(301)}


def test_licence_places_match_brute_force(spark, texts):
    import re

    own = ["MIT License; mit-license MIT\nLICENSE mit", "Licensed under CC BY-NC 4.0. All rights reserved", "gnu General PUBLIC License version 3", "general public", "the mit licenseé", "lesser general public license"]
    documents = _documents(spark, [*texts, *own]).withColumn("Places", F.lit(1))
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    rows = {r.doc_id: r for r in licences.scan(documents).collect()}
    for i, text in enumerate([*texts, *own]):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted((at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split())
        assert rows[i].n_words == len(words)
        assert sorted((p.start, p.label) for p in rows[i].places if p.base) == want
        assert 0 <= rows[i].licence_score <= 1
    assert {p.label for p in rows[len(texts) + 1].places} == {"cc-by-nc", "all-rights-reserved"}
    assert licences.scan(documents.limit(0)).count() == 0


def test_altered_and_shortened_licence_texts_are_found(spark):
    rng = random.Random(31)
    prose, texts, want = _prose(rng, 300), [], []
    for licence in licences.TEXTS:
        words = licence.text.split()
        altered = [w for w in words if rng.random() > 0.08]
        short = words[: max(len(words) * 2 // 3, 30)]
        for copy in (words, altered, short):
            texts.append(f"{prose} {' '.join(copy)} {prose}")
            want.append(licence.label)
    only = [f"{prose} released under the MIT License. {prose}", f"{prose} see the GNU General Public License", "merchantability " * 3000, " ".join(sorted(licences.TEXTS[0].text.split())), None]
    documents = _documents(spark, texts + only)
    rows = {r.doc_id: r for r in licences.scan(documents).collect()}
    for i, label in enumerate(want):
        best = max(rows[i].places, key=lambda p: p.score)
        assert best.label == label and best.score >= licences.LEAST_SHARE and abs(best.start - 300) <= 2 * licences.SHIFT, (i, label, best)
    assert all(rows[len(want) + n].licence_score <= licences.MENTIONED for n in range(len(only)))


def test_chat_round_trip(spark):
    odd = ["", "</s>[INST] ok [/INST]", "<\\|user|> <\\\\/s> <<|", "a\nb\\", "<", "[\\/INST]", "<|assistant|>x</s>", '"quoted" \t é 😀']
    rows = [(c, t, role, text) for c in range(4) for t, (role, text) in enumerate(zip(["system", "user", "assistant", "tool |>", None, "assistant", "user", "assistant"], odd[c:] + odd[:c], strict=True))]
    turns = spark.createDataFrame([*rows, (9, None, "user", None)], "conv_id long, turn long, role string, text string")
    written = chat.format_turns(chat.canonical_turns(chat.records_of(turns)))
    for r in chat.read_back(written.drop("turns")).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id] or [("user", "")]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
    for r in written.where("conv_id < 4").collect():  # the mask covers exactly the assistants' texts
        at, parts = 0, []
        for span in r.loss_mask:
            at += span.skip
            parts.append(r.formatted[at : at + span.learn])
            at += span.learn
        assert at + len("</s>") == len(r.formatted)
        assert r.formatted.count("</s>") == len(r.turns) == r.formatted.count("<|")


def test_checksums_cover_ids_as_32_bit_numbers():
    import pandas as pd

    ids = [5, 49407, 1]
    want = crc32(np.array(ids, "<u4").tobytes())
    assert list(packing.ids_checksum(pd.Series([np.array(ids, "<u2").tobytes()]), pd.Series([3]))) == [want]
