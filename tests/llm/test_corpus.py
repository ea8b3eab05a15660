"""Corpus operators against plain Python on small rows, odd ones included."""

import hashlib
import io
import gzip
import itertools
import math
import os
import random
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from obsflow.llm import bpe, digests, licenses, mixing, quality, similar, site_text, token_counts, urls, warc
from obsflow.llm import shingles as shingle_sets
from obsflow.llm.components import connected_components
from obsflow.llm.shared import pinned

# Texts made up for these tests: nulls, empty, repeated, short, very long, odd letters.
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(1, 7))) for _ in range(400)]
LONG = " ".join(RANDOM.choices(WORDS, k=30_000))
BASE = RANDOM.choices(WORDS, k=60)
TEXTS = [None, "", " \n\t", "one", "a b c d", "a b c d", "A b C d", "a b c d e", LONG, LONG + " end",
         " ".join(BASE), " ".join(BASE[:-1]), " ".join(BASE[:30] + ["new"] + BASE[30:]),
         "Under the MIT License, or the GNU General Public License. mit license",
         "Licensed under the Apache License, Version 2.0.", "x|y # $ <b> & *\nsame\nsame\n\nsame",
         "ΟΔΟΣ İ don't <|endoftext|> 12³ \x1c \xa0 中文 Ⱥ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "own") for i, t in enumerate(TEXTS)]
    return pinned(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size string"))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)


def words(text):
    return (text or "").encode().split()


def test_quality_measures(docs):
    for row in quality.measure(docs).collect():
        found = words(TEXTS[row.doc_id])
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        many = {w for w in windows if windows.count(w) > 1} if len(found) < 1000 else None
        assert row.n_words == len(found)
        assert row.word_chars == sum(len(w.decode()) for w in found)
        if many is not None:
            covered = {i + j for i, w in enumerate(windows) if w in many for j in range(3)}
            assert row.n_repeat_words == len(covered)
        lines = [x for x in (TEXTS[row.doc_id] or "").split("\n") if words(x)]
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_binomial_bound_is_exact(spark):
    cases = [(k, n, p) for n in (10, 500) for k in (0, 1, 3) for p in (0.01, 0.2)]
    for k, n, p in cases:
        frame = spark.createDataFrame([(k, n)], "k long, n long")
        got = frame.select(quality.chance_of_at_most(frame.k, frame.n, p)).first()[0]
        want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert got == (1.0 if k >= n * p else pytest.approx(want, rel=1e-9))


def test_rules_reject_bad_and_keep_good(spark):
    good = [(i, " ".join(f"w{j}" for j in range(60)), "en") for i in range(4000)]
    bad = [(i, " ".join(f"w{j}##" for j in range(60)), "en") for i in range(4000, 4400)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 4000)) for i in range(4400)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(4000))
    assert quality.keep_good(docs, labels.limit(0)).count() == 4400  # nothing proven, nothing cut


def test_license_places(docs):
    found = docs.select("doc_id", licenses.licence_words(docs.text).alias("words"))
    rarity = licenses.word_rarity(found)
    rows = {r.doc_id: r for r in licenses.find_licenses(found, licenses.build_index(rarity), rarity).collect()}
    assert [(b.label, b.at) for b in sorted(rows[13].base, key=lambda b: b.at)] == [("mit", 2), ("gpl", 6), ("mit", 10)]
    assert [n.label for n in rows[14].notices] == ["Apache-2.0"] and rows[14].notices[0].share == pytest.approx(1)
    assert not rows[0].base and not rows[8].base


def test_license_without_its_first_words(spark):
    text = "hereby granted, free of charge, to any person obtaining a copy"
    found = spark.createDataFrame([(text,)], "text string").select(licenses.licence_words(F.col("text")).alias("words"))
    rarity = {w: 1.0 for t in licenses.templates() for w in t.words} | {"permission": 3.0, "hereby": 2.0, "granted": 2.0}
    row = licenses.find_licenses(found, licenses.build_index(rarity), rarity).first()
    assert [(n.label, n.at) for n in row.notices] == [("MIT", -2)]


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * 10, f"s{i % 4}") for i in range(8000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, weight in zip(("s0", "s1", "s2", "s3"), (5, 2, 1, 5), strict=True):
        assert taken[source] == pytest.approx(8000 * weight / 13, rel=0.1)
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokens_equal_the_library(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    for row in bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_round_trip_equals_both_steps(docs, tokenizer):
    apart = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    together = bpe.round_trip(docs.withColumn("decoded", F.lit(1)), tokenizer)
    assert together.columns == apart.columns
    assert sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))


def test_decomposed_letters_equal_the_library(spark, tokenizer):
    # Made up for the test: letters as base and combining marks.
    texts = [unicodedata.normalize("NFD", t) for t in ("Tiếng Việt, (Việt). Đẹp!", "Été, déjà: «ΐ»", "Ạ́,b")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer)
    for row in bpe.encode(docs, tokenizer).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    library = Tokenizer(models.Unigram(pieces, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for row in token_counts.count_tokens(docs, pieces).collect():
        assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)


def test_unbroken_text_is_counted_in_little_memory():
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    library = Tokenizer(models.Unigram(pieces, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.TokenCounter(pieces)
    text = "".join(random.Random(1).choices("etaoinshré中", k=200_000))  # made up, without a space
    tracemalloc.start()
    n_tokens = counter.count(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_tokens == len(library.encode(text, add_special_tokens=False).ids)
    assert peak < 20 * len(text) and not counter


def shingles(text):
    found = words("" if text is None else text.encode().lower().decode())
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_similar_groups_equal_all_pairs(spark):
    texts = list(TEXTS)
    for size, copies in ((4, 8), (7, 12), (40, 60), (200, 30)):  # edited copies of one text each
        base = RANDOM.choices(WORDS, k=size)
        for _ in range(copies):
            edit = list(base)
            for _ in range(RANDOM.randint(0, max(1, size // 40))):
                edit[RANDOM.randrange(size)] = RANDOM.choice(WORDS)
            texts.append(" ".join(edit))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert {r.doc_id for r in similar.keep_one_of_each(docs).collect()} == set(root)


def test_components_of_chains_and_stars(spark):
    edges = ([(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 230)]
             + [(i, 300) for i in range(250, 260)] + [(7, 7)])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 141)} | {i: 200 for i in range(200, 230)}
                   | {i: 250 for i in [*range(250, 260), 300]})


def test_page_text():
    html = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head</h1>"
            "<p><b>One &amp;  two<br>three<p>Four<div class='comments'>me</div></article><footer>f</footer>")
    assert site_text.Page(html).text() == "Head\nOne & two three\nFour"
    assert site_text.Page("<div>" * 50_000 + "deep" + "</div>" * 50_000).text() == "deep"
    assert site_text.Page("").text() == "" and site_text.Page("plain").text() == "plain"


def test_site_template_is_removed(spark):
    pages = spark.createDataFrame(
        [(i, f"http://h/{i}", f"<body><div>Our site</div><div>Page {i} says so</div></body>") for i in range(20)]
        + [(20, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_text.extract_text(pages).collect()}
    assert got == {i: f"Page {i} says so" for i in range(20)} | {20: ""}


def test_templates_in_articles_go_and_copied_pages_stay(spark):
    own = random.Random(5)
    say = lambda n: " ".join("".join(own.choices("abcdefgh", k=5)) for _ in range(n))
    notice, copied = say(12), [say(30) for _ in range(8)]
    texts = [[say(30) for _ in range(4)] for _ in range(20)]
    texts += [[*copied[:i % 8], copied[i % 8] + f" edit{i}", *copied[i % 8 + 1:]] for i in range(15)]
    for tag in ("main", "div"):
        pages = spark.createDataFrame([(i, f"http://h/{i}", f"<body><{tag}><div>{notice}</div>" + "".join(
            f"<p>{p}</p>" for p in text) + f"</{tag}></body>") for i, text in enumerate(texts)],
            "page_id long, url string, html string")
        got = {r.page_id: r.text for r in site_text.extract_text(pages).collect()}
        assert got == {i: "\n".join(text) for i, text in enumerate(texts)}


def test_archives_round_trip(spark, scratch):
    html = [None, "short", "short", "é" * 800, "é" * 800, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = f"file://{scratch}"
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert rows[i].payload_bytes == len(payload) and rows[i].payload_digest == hashlib.sha1(payload).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 4) if i == 3 else ("response", None))
    archive = next(f for f in os.listdir(scratch) if f.endswith(".warc.gz"))
    with open(os.path.join(scratch, archive), "rb") as file:
        assert gzip.GzipFile(fileobj=io.BytesIO(file.read())).read().startswith(b"WARC/1.1\r\n")


def test_archives_are_rewritten_by_several_tasks(spark, scratch):
    pages = spark.range(40).selectExpr("id as page_id", "'http://h/' as url", "repeat('x', 50) as html").repartition(8)
    written = warc.write_archives(pages, f"file://{scratch}")
    tasks = written.withColumn("task", F.spark_partition_id()).collect()
    assert len(tasks) == 8 and len({r.task for r in tasks}) > 4


def test_fingerprints(docs):
    rows = {r.doc_id: r for r in digests.fingerprint_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        changed = digests.edited(text or "", TEXTS[(i + 1) % len(TEXTS)] or "")
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1
    assert rows[8].near_next > 0.9 and rows[9].near_next < 0.2 < 0.6 < rows[9].near_edited


def test_every_text_has_a_feature():
    letters = random.Random(3)
    ranks = np.array(letters.sample(range(digests.LEVELS), digests.LEVELS))
    made_up = lambda n: "".join(letters.choices("abcdefghij klmnop", k=n)).encode()
    for size in range(64, 201):
        for _ in range(5):
            a, b = (digests.fingerprint(made_up(size), ranks) for _ in range(2))
            assert a.any() and b.any() and digests.likeness(a, b) < 0.5
    for phrase in (b"a", b"ab", b"so on, "):
        short, long = (digests.fingerprint(phrase * n, ranks) for n in (100, 3000))
        assert short.any() and len(long) == 1 and digests.likeness(short, long) == 1


def test_urls(spark):
    cases = [("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("http://a.net/fr/#x", "a.net", "/fr/", "net/fr/", "block"), ("http://b.com", "b.com", "", None, None),
             (None, "", "", None, None), ("no scheme", "", "", None, None),
             ("http://c.org" + "/a" * 5000, "c.org", "/a" * 5000, None, None)]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    for row in urls.filter_urls(pages).collect():
        _, host, path, rule, verdict = cases[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_similar_siblings_are_judged_together(spark):
    # Known and blocked pages by template: two alike, one apart, one unknown, one below another parent.
    rows = [("/a/x", 40, 36), ("/a/y", 4, 3), ("/a/z", 40, 2), ("/a/new", 0, 0), ("/b/x", 4, 1)]
    tree = spark.createDataFrame([("h", *r) for r in rows], "host string, template string, known long, blocked long")
    got = {r.template: r.blocked_share for r in urls.judge_templates(tree).collect()}
    overall = 42 / 88
    for template, known, blocked in rows:
        prior = (blocked + 10 * overall) / (known + 10)
        together = (44, 39) if template in ("/a/x", "/a/y") else (known, blocked)
        assert got[template] == pytest.approx((together[1] + 10 * prior) / (together[0] + 10))


def test_batches_are_cut_by_length_without_losing_rows(monkeypatch):
    monkeypatch.setattr(shingle_sets, "PART", 10)
    texts = [b"", None, b"abc", b"x" * 35, None, b"y" * 9, b"z" * 9, b""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["id", "text"])
    parts = list(shingle_sets.by_length([batch.slice(0, 0), batch]))
    assert [row for part in parts for row in part.column(0).to_pylist()] == list(range(len(texts)))
    assert max(sum(len(t or b"") for t in part.column(1).to_pylist()[1:]) for part in parts) < 10


@pytest.mark.parametrize("room,found", [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")])
def test_lexicon_takes_whole_classes_of_counts(spark, room, found):
    counts = spark.createDataFrame([("a", 900), ("b", 40), ("c", 40), ("d", 1)], "word string, n long")
    assert "".join(sorted(r.word for r in bpe.most_frequent(counts, room).collect())) == found


def test_near_duplicates_of_no_documents(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_are_dealt_to_one_task_per_part(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sizes = digests.with_next(many).groupBy(F.spark_partition_id()).count().collect()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(sizes) == parts and max(r["count"] for r in sizes) < 2 * 4000 / parts
