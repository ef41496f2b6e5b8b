"""Text operators against plain versions of themselves, on small rows with nulls, repeats and odd texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pitlane.llm import (components, languages, mixing, pieces, simhash, site_quality, term_prints, tool_calls, top_k,
                         url_rules, warc)

# invented texts: null, empty, white space only, one word, repeats, and one very long text
TEXTS = [None, "", " \n\t", "one", "The quick brown fox jumps over the lazy dog", "the QUICK brown fox jumps over the lazy dog",
         "Zwölf Boxkämpfer jagen Viktor", "  double  spaces ▁ and 😀 中文\x00", "The quick brown fox jumps over the lazy dog",
         "word " * 50_000]
DOCS = "doc_id long, text string, source string, lang string, pieces string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 2}", "en", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_library(model):
    mine, library, r = pieces.PieceVocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(5)
    texts = ["".join(r.choices("abcdetnhrs  ▁=-.,\n\té中😀19<>_", k=r.randint(0, 60))) for _ in range(2000)]
    texts += [" " * n + tail for n in range(70) for tail in ("", "x  y")] + ["ab" * 500, "=" * 999] + [t for t in TEXTS if t]
    ids = library.encode(texts)
    found = mine.encode(texts)
    assert [x.tolist() for x in found] == ids
    assert [mine.decode(x) for x in found] == [library.decode(x) for x in ids]


def test_pieces_column(docs, empty, model):
    rows = pieces.with_pieces(docs, model).collect()
    # the vocabulary's own sign for a space can't come back
    assert len(rows) == 11 and all(r.pieces.decoded == (r.text or "").replace(pieces.SPACE, " ") for r in rows)
    assert pieces.with_pieces(empty, model).count() == 0


def _plain_fingerprint(text):
    words = simhash.WORD.findall((text or "").translate(simhash.LOWER))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert all(int(rows[i].fingerprint, 16) == _plain_fingerprint(t) for i, t in enumerate(TEXTS[:-1]))
    assert rows[5].component_id == rows[8].component_id == 4 and rows[1].component_id == rows[2].component_id == 0
    assert rows[6].component_id == 6 and simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_trie_join_finds_every_link(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "SUBTREE", 150)
    r = random.Random(distance)
    prints = [r.getrandbits(64) for _ in range(300)]
    for p in prints[:100] + [prints[0]] * 200:
        prints.append(p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))))
    prints = sorted(set(prints))
    root = simhash.smallest_reached(len(prints), *np.nonzero(
        np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= distance))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    groups = lambda name: {frozenset(p for p in signed if name(p) == n) for n in map(name, signed)}
    place = {p: i for i, p in enumerate(signed)}
    assert groups(lambda p: found.get(p, p)) == groups(lambda p: root[place[p]])


def test_long_path_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components.connected_components(links).agg(F.min("component"), F.max("component"), F.count("*")).first() == (0, 0, 201)


def test_languages(docs, empty, spark):
    # invented words of two languages that share letters
    r = random.Random(1)
    say = lambda parts, n: " ".join("".join(r.choices(parts, k=3)) for _ in range(n))
    north, south = ["sk", "jo", "rn"], ["la", "ro", "mi"]
    taught = [(i, say(south if i % 2 else north, 40), None, "xs" if i % 2 else "xn", "", "") for i in range(60)]
    model = languages.learn_languages(spark.createDataFrame([*taught, (99, None, None, "xq", "", "")], DOCS))
    asked = [(0, say(north, 30)), (1, say(south, 30)), (2, say(north, 40) + " " + say(south, 20)), (3, None), (4, "12 !?"), (5, "")]
    rows = [x.language for x in languages.with_language(spark.createDataFrame(asked, "doc_id long, text string"), model)
            .orderBy("doc_id").collect()]
    assert [x.lang for x in rows] == ["xn", "xs", "xn", "und", "und", "und"]
    assert rows[2].languages == ["xn", "xs"] and 0.6 < rows[2].score < 0.73 and rows[0].languages == ["xn"]
    assert languages.with_language(docs, languages.learn_languages(empty)).where("language.lang = 'und'").count() == 11


def test_texts_in_other_languages_are_left_out(spark):
    # invented words of two languages; the texts asked about have no label, so nothing is learnt from them
    r = random.Random(7)
    say = lambda parts, n: " ".join("".join(r.choices(parts, k=3)) for _ in range(n))
    north, south = ["sk", "jo", "rn", "ta", "ve"], ["la", "ro", "mi", "ce", "du"]
    taught = [(i, say(south if i % 2 else north, 60), None, "xs" if i % 2 else "xn", "", "") for i in range(200)]
    known = [say(north, 1), say(south, 2), say(north, 50), say(north, 40) + " все люди рождаются свободными"]
    foreign = ["Все люди рождаются свободными и равными", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι", "人人生而自由,在尊严和权利上一律平等",
               " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)), "12 !?", None]
    asked = [(1000 + i, t, None, None, "", "") for i, t in enumerate(known + foreign)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(taught + asked, DOCS), "")
    assert {x.doc_id for x in kept.select("doc_id").collect()} == {*range(200), *range(1000, 1000 + len(known))}


def test_mix_meets_its_targets(docs, empty, spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 37))").alias("text"),
                                    F.expr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 > 0 THEN 'b' END").alias("source"))
    sizes, plan = mixing.document_plan(rows)
    taken = F.size("mix.shards") * F.col("size")
    totals = mixing.with_copies(sizes, plan).groupBy("source").agg(
        F.sum("size").alias("size"), F.first("mix.target").alias("target"), F.sum(taken).alias("taken"),
        F.max(F.size("mix.shards")).alias("most")).collect()
    assert sum(t.target for t in totals) == pytest.approx(1.5 * sum(t.size for t in totals))
    assert all(abs(t.taken - t.target) <= 37 and t.target <= 2 * t.size and t.most <= 2 for t in totals)
    assert mixing.mixed(rows, plan).count() == mixing.with_copies(rows, plan).agg(F.sum(F.size("mix.shards"))).first()[0]
    for odd in (docs, empty):
        assert mixing.with_copies(odd, mixing.document_plan(odd)[1]).count() == odd.count()


def test_quotas_are_exact():
    counts, room = np.array([500, 0, 3, 97]), np.array([100, 200, 300])
    dealt = mixing.split_quotas(counts, room, [1])
    assert (dealt.sum(0) == counts).all() and (dealt.sum(1) == room).all() and (dealt >= 0).all()


def test_top_k_equals_a_full_search(spark):
    r = np.random.default_rng(2)
    vectors = r.integers(-3, 4, (400, 6)).astype(float)
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, []), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    rows = top_k.nearest_vectors(table.where("vec_id % 20 = 0"), table, 5).collect()
    expected = []
    for q in range(0, 400, 20):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-vectors[q] @ vectors[i], i))[:5]
        expected += [(q, n + 1, i, vectors[q] @ vectors[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, rows)) == expected
    assert top_k.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    thrice = table.union(table).union(table)
    assert sorted(map(tuple, top_k.nearest_vectors(thrice.where("vec_id % 20 = 0"), thrice, 5).collect())) == expected


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://b.A.org/xy?q", "http://a.org/y", "http://aa.org/x", "http://com/", "x.com/", None, "", "http://a.com#/", "s://h.com/a://b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["a.org/x", "org/", "org/", "com/", None, None, None, None, "com/", "a.org/x"]
    assert rows[0].host == "b.a.org" and rows[0].path == "/xy" and url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_round_trip(spark):
    bodies = [b"<p>x</p>", b"<p>x</p>", None, b"", b"\r\n\r\nWARC/1.1\r\n\r\n", b"y" * 3_000_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nX: y", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, payload binary")
    folder = tempfile.mkdtemp(prefix="warc-test-")
    rows = warc.read_archives(warc.archive_pages(pages, folder), folder).orderBy("page_id").collect()
    assert [r.refers_to for r in rows] == [None, 0, None, 2, None, None]
    assert [bytes(r.payload) for r in rows if r.record_type == "response"] == [bodies[0], b"", bodies[4], bodies[5]]
    assert [r.payload_bytes for r in rows] == [len(b or b"") for b in bodies]
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(b or b"").digest()).decode() for r, b in zip(rows, bodies, strict=True))
    assert warc.read_archives(warc.archive_pages(pages.limit(0), folder), folder).count() == 0


def test_archived_pages_without_an_id_keep_their_payload(spark):
    large = 2**60 + 1  # not exact as a floating-point number
    pages = spark.createDataFrame([(None, "u", b"x"), (None, "u", b"x"), (large, "u", b"x"), (large + 1, "u", b"x"), (large + 1, "u", b"x")],
                                  "page_id long, url string, payload binary")
    folder = tempfile.mkdtemp(prefix="warc-test-")
    rows = warc.read_archives(warc.archive_pages(pages.coalesce(1), folder), folder).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, len(r.payload)) for r in rows) == [
        (0, 0, 1), (0, 0, 1), (large, 0, 1), (large + 1, large, 0), (large + 1, large, 0)]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # an invented chat: the second call waits for the first, whose result was logged late
    turns = [(1, 1, "user", "hi", None, None, None, None), (1, 2, "assistant", None, "a", "add", '{"y": 2, "x": 1}', None),
             (1, 3, "assistant", None, "b", "add", '{"x": "1"}', "a"), (1, 6, "tool", "3", "a", None, None, None),
             (1, 5, "tool", "?", "b", None, None, None), (2, 1, "tool", None, "z", None, None, None),
             (2, 2, "assistant", None, "c", "none", "{", "c"), (2, None, None, None, None, None, None, None)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, call_id string, tool string, "
                                         "arguments string, waits_for string")
    tools = spark.sql("SELECT 'add' AS tool, array(struct('x' AS name, 'integer' AS type, true AS required), "
                      "struct('y' AS name, 'number' AS type, true AS required)) AS parameters")
    rows = tool_calls.format_turns(turns, tools).orderBy("conv_id", "place", "behind", "kind", "turn").collect()
    assert [r.turn for r in rows if r.conv_id == 1] == [1, 2, 6, 3, 5]
    status = {(r.conv_id, r.turn): r.status for r in rows}
    assert status == {(1, 1): "ok", (1, 2): "ok", (1, 3): "bad_arguments", (1, 6): "ok", (1, 5): "ok", (2, 1): "no_call",
                      (2, 2): "unknown_tool", (2, None): "ok"}
    assert rows[[r.turn for r in rows].index(3)].faults == ["x", "y"]
    assert [r.message for r in rows if r.call_id == "a"][0] == (
        '{"role":"assistant","tool_call":{"arguments":{"x":1,"y":2},"id":"a","name":"add"}}')


def test_term_fingerprints(docs, spark):
    r = random.Random(3)
    texts = [" ".join(f"w{r.randint(0, 400)}" for _ in range(60)) for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0]), (101, " ".join(texts[1].split()[:45])), (102, None), (103, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    prints = term_prints.fingerprints(table, term_prints.lexicon(table, most=0.5), ["doc_id"])
    own = {x.doc_id: x.parts for x in prints.collect()}
    near = lambda a, b: prints.where(f"doc_id = {a}").select(F.col("parts").alias("p")).crossJoin(
        prints.where(f"doc_id = {b}").select("parts")).select(term_prints.likeness(F.col("p"), F.col("parts"))).first()[0]
    assert own[0] == own[100] and own[102] == own[103] and near(0, 100) == near(102, 103) == 1.0
    assert near(1, 101) > near(1, 2)
    assert term_prints.fingerprints(docs, term_prints.lexicon(docs), ["doc_id"]).count() == 10


def test_texts_without_a_term_of_any_subset_differ(spark):
    # invented texts of one term each, every text twice
    table = spark.createDataFrame([(i, f"w{i // 2}") for i in range(200)], "doc_id long, text string")
    words = term_prints.lexicon(table)
    assert words.where("subsets = 0").count() > 1
    assert len({tuple(r.parts) for r in term_prints.fingerprints(table, words, ["doc_id"]).collect()}) == 100


def test_quality_on_held_out_texts(docs, empty, spark):
    # invented texts: half of them shout and carry junk signs
    r = random.Random(4)
    words = lambda: [f"{r.choice('bdfgk')}{r.choice('aeiou')}{r.choice('lmnrs')}" for _ in range(40)]
    rows = [(i, " ".join(words()) if i % 2 else "!! ".join(words()).upper(), f"h{i % 5}", None, "", "") for i in range(300)]
    table = spark.createDataFrame(rows, DOCS)
    labels = table.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("good"))
    site = F.col("source"), F.col("lang")
    model = site_quality.fit_quality(table, labels, *site)
    right = F.col("quality.keep") == (F.col("doc_id") % 2 == 1)
    scored = site_quality.with_quality(table, model, *site).where("doc_id >= 200")
    assert scored.count() == 100 and scored.where(right).count() >= 98
    assert site_quality.with_quality(docs, model, *site).count() == 11
    # nothing to learn from: every document is kept
    for rows, known in ((empty, labels), (docs, labels.limit(0)), (docs, labels.withColumn("good", F.lit(1)))):
        kept = site_quality.with_quality(rows, site_quality.fit_quality(rows, known, *site), *site)
        assert kept.where("quality.keep AND quality.score = 0.5").count() == rows.count()


def test_quality_tests_are_judged_apart(spark):
    # invented texts: every fifth holds an abusive word made for this test, with changing endings
    r = random.Random(6)
    word = lambda: "".join(r.choices(["ba", "du", "fi", "gol", "ken", "mar"], k=3))
    texts = [" ".join([word() for _ in range(30)] + ([f"zorgu{word()}" for _ in range(4)] if i % 5 == 0 else [])) for i in range(600)]
    rows = [(i, t if i % 3 else "%% ".join(t.split()), "h", "p") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = table.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 3 > 0) AS good", "int(doc_id % 5 > 0) AS civil")
    site = F.col("host"), F.col("path")
    scored = site_quality.with_quality(table, site_quality.fit_quality(table, labels, *site), *site).where("doc_id >= 400")
    assert scored.where("quality.keep = (doc_id % 3 > 0 AND doc_id % 5 > 0)").count() >= 196
