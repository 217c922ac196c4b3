"""Each corpus operator against a plain version on small rows, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartfold.llm import bpe, decontamination, html_text, license_scan, line_dedup, near_dedup, quality
from chartfold.llm import repeated_spans, sharding, topk
from chartfold.llm.jobs import ranks_path

WORDS = "river stone light garden window quiet paper metal summer coffee yellow travel market bridge".split()
DOCS = "doc_id long, text string, n_words string, shard string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts):
    """Texts under ids from 0, with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "Ünï çödé 中文 😀 don't", "x" * 5000, prose(1, 3000)]


def test_round_trip_equals_greedy_merging(spark):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = bpe.Vocabulary.read(ranks_path())
    plain = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoded = bpe.encode_texts(documents(spark, ODD), ranks_path())
    for row in bpe.decode_ids(encoded, ranks_path()).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.n_words == "clash"


def test_edits_equal_fresh_encoding():
    vocabulary, rng = bpe.Vocabulary.read(ranks_path()), random.Random(2)
    for _ in range(200):
        data = bytes(rng.choice(b"aabetinsr") for _ in range(rng.randrange(200)))
        edited = bpe.PrefixEncoding(vocabulary, data)
        start = rng.randint(0, len(data))
        stop, new = rng.randint(start, len(data)), bytes(rng.choice(b"then") for _ in range(rng.randrange(9)))
        edited.replace(start, stop, new)
        edited.append(b"tion")
        assert edited.last == bpe.PrefixEncoding(vocabulary, data[:start] + new + data[stop:] + b"tion").last


def test_full_encoder_stores_are_small():
    vocabulary, rng = bpe.Vocabulary.read(ranks_path()), random.Random(3)
    words = {"".join(rng.choice("aabetinsr") for _ in range(rng.randint(5, 20))) for _ in range(8000)}
    encoder, text = bpe.TextEncoder(vocabulary), " ".join(words)
    tracemalloc.start()
    encoder.encode(text)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used / max(len(words), len(vocabulary.fits)) * bpe.REMEMBERED < 30e6


def test_benchmark_windows(spark):
    items = [(1, prose(5, 30)), (1, prose(5, 30)), (2, "Two words"), (None, "one"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = " ".join(prose(5, 30).split()[4:17])
    texts = [*ODD, f"{prose(8, 20)} {inside.upper()} end", "two, WORDS two words", " ".join(inside.split()[:9])]
    for pass_bytes in (decontamination.PASS_BYTES, 100):
        rows = decontamination.find_benchmark_text(documents(spark, texts), benchmark, pass_bytes=pass_bytes).collect()
        found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows}
        assert found[0] == (0, 0, []) and found[3] == (1, 0, [])
        assert found[7] == (34, 13, [1]) and found[8] == (4, 4, [2]) and found[9] == (9, 0, [])
    assert decontamination.find_benchmark_text(documents(spark, texts), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_license_places(spark):
    texts = [*ODD, "MIT License, mit license", "under the GNU General Public License", "released under that the mit license"]
    found = {r.doc_id: r for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, [], 0)
    assert (found[7].n_base, found[7].first_word, found[7].last_word, found[7].base_labels) == (2, 0, 2, ["mit"])
    assert (found[8].n_base, found[8].first_word, found[8].base_labels) == (1, 2, ["gpl"])
    assert found[9].base_labels == ["mit"]


@pytest.mark.parametrize(("text", "labels"), [
    ("Redistribution and use in source and binary form, with or without modification, are permitted", ["bsd"]),
    ("licensed under the GNU General Public Licence version 3", ["gpl-3.0"]),
    ("licensed under the GNU General Public License version 2", ["gpl"]),
    ("licensed under the GNU Affero General Public License, version 3", ["agpl-3.0"]),
    ("Licensed under CC BY-SA 4.0", ["cc-by", "cc-by-sa-4.0"]),
    ("the MIT license, the MIT license", ["mit"]),
    ("distributed under the MIT license", ["mit", "mit-release"]),
])
def test_licence_statements(spark, text, labels):
    assert license_scan.find_licenses(documents(spark, [text])).first().labels == labels


def test_base_phrases_equal_counting(spark):
    rng = random.Random(9)
    parts = [*license_scan.PHRASES.values(), "gnu general", "license", "cc", "by", "mit"]
    texts = [", ".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(60)]
    for row in license_scan.find_licenses(documents(spark, texts)).collect():
        words = re.findall("[a-z]+", texts[row.doc_id])
        found = [(i, label) for label, p in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in found]
        want = (len(words), len(found), min(places, default=None), max(places, default=None), sorted({label for _, label in found}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want


def test_columns_of_any_name_stay(spark):
    names = ["start", "kept", "lines", "row", "piece", "stay", "key", "size", "doc", "id"]
    docs = spark.createDataFrame([(i, f"{prose(1, 30)}\nown {prose(i, 20)}", *names) for i in range(3)], ["doc_id", "text", *names])
    shards = sharding.shard_rows(docs, 2, F.length("text"), F.xxhash64("doc_id"))
    lines = line_dedup.drop_repeated_lines(docs)
    for out in (shards, lines, near_dedup.drop_near_duplicates(docs)):
        assert out.count() == 3 and tuple(out.select(*names).first()) == tuple(names)
    assert lines.agg(F.sum("n_kept")).first()[0] == 4


def test_small_groups_stay_in_one_shard(spark):
    key = F.xxhash64(F.floor(F.col("id") / 4)).bitwiseAND(F.lit(-1 << 32)) + F.xxhash64("id").bitwiseAND(F.lit((1 << 32) - 1))
    rows = sharding.shard_rows(spark.range(4000), 7, F.lit(10), key, together=32)
    assert rows.groupBy(F.floor(F.col("id") / 4)).agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert all(abs(r["count"] - 4000 / 7) < 10 for r in rows.groupBy("shard").count().collect())


def test_first_of_like_lines_stays(spark):
    line = prose(3, 40)
    like = line.replace(line.split()[20], "changed")
    texts = [None, "", f"{line}\n\nother words here", f"{like}\n\n{line}", "other words here"]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", texts[2], "", ""]
    assert [r.n_lines for r in rows] == [0, 1, 3, 3, 1] and rows[0].n_words == "clash"
    assert line_dedup.drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_like_lines_without_spaces(spark):
    rng = random.Random(6)
    made = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    cjk = [chr(c) for c in range(0x4E00, 0x5200)]
    # made-up addresses, encoded bytes and characters, each with one character changed near the start or the end
    lines = [f"https://example.org/{made('abcdefghij/', 90)}" for _ in range(20)]
    lines += [made("ABCDEFGHabcdefgh01234567+/", 100) for _ in range(20)] + [made(cjk, 80) for _ in range(20)]
    like = [f"{x[:3]}~{x[4:]}" if i % 2 else f"{x[:-3]}~{x[-2:]}" for i, x in enumerate(lines)]
    rows = line_dedup.drop_repeated_lines(documents(spark, ["\n".join(lines), "\n".join(like)])).orderBy("doc_id").collect()
    assert [r.n_kept for r in rows] == [60, 0]


@pytest.mark.parametrize("paired", [64, 2])
def test_rare_lines_of_a_band_are_compared(spark, monkeypatch, paired):
    monkeypatch.setattr(line_dedup, "PAIRED", paired)
    rare = prose(5, 40)
    lines = [prose(4, 40), rare, prose(6, 40), f"{rare} more"]
    different = spark.createDataFrame([(i, 0, 9 - i, [7]) for i in range(4)], "id long, at int, n long, bands array<long>")
    texts = spark.createDataFrame([(i, 0, x) for i, x in enumerate(lines)], "id long, at int, line string")
    assert [tuple(r) for r in line_dedup._later_alike(different, texts, 80).collect()] == [(3, 0)]


def test_bit_sums_rule_out_only_unlike_lines(spark):
    rng = random.Random(8)
    lines = []
    for i in range(12):
        words = prose(i, 60).split()
        lines += [" ".join("changed" if rng.random() < share else w for w in words) for share in (0, 0.02, 0.04, 0.06, 0.5)]
    texts = spark.createDataFrame([(i, 0, x) for i, x in enumerate(lines)], "id long, at int, line string")
    sums = line_dedup._shingle_sums(texts.select("id", "at"), texts).select(F.col("line.id").alias("id"), "sum").join(texts, "id")
    pairs = sums.alias("a").join(sums.alias("b"), F.col("a.id") < F.col("b.id"))
    near = line_dedup._may_be_alike(F.col("a.sum"), F.col("b.sum"), 80).alias("near")
    rows = pairs.select(F.col("a.line").alias("one"), F.col("b.line").alias("other"), near).collect()
    shingles = {x: {x[i : i + 5] for i in range(len(x) - 4)} for x in lines}
    alike = [len(shingles[r.one] & shingles[r.other]) >= 0.8 * len(shingles[r.one] | shingles[r.other]) for r in rows]
    assert any(alike) and all(r.near for r, same in zip(rows, alike, strict=True) if same)
    assert sum(r.near for r in rows) < 0.1 * len(rows)


def test_like_lines_of_repeated_rows_go(spark):
    docs = documents(spark, [prose(3, 40), f"{prose(3, 40)} more"])
    rows = line_dedup.drop_repeated_lines(docs.unionByName(docs.where("doc_id = 1"))).collect()
    assert sorted((r.doc_id, r.n_kept) for r in rows) == [(0, 1), (1, 0), (1, 0)]


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-200, 200, (300, 16))
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, []), (903, [7] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_inner_products(df.where("vec_id % 10 = 0"), df, 5).collect()
    want = []
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        want += [(q, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_inner_products(df.limit(0), df, 5).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    df = spark.range(5000).withColumn("size", F.when(F.col("id") < 20, 3000).otherwise(100 + F.col("id") % 50))
    rows = sharding.shard_rows(df.withColumn("shard", F.lit("clash")), 7, F.col("size"), F.xxhash64("id")).collect()
    assert len(rows) == 5000
    for shard in range(7):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - sum(r["size"] for r in rows) / 7) <= 3100
    assert sharding.shard_rows(df.limit(0), 7, F.col("size"), F.xxhash64("id")).count() == 0


def test_groups_of_near_duplicates(spark):
    base = prose(7, 120).split()
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in (10, 60, 100)]
    texts = [*ODD, " ".join(base), *edited, " ".join(base), prose(9, 120), "", "one"]
    got = {r.doc_id: r.component_id for r in near_dedup.link_near_duplicates(documents(spark, texts)).collect()}
    assert got == {**{i: i for i in range(len(texts))}, **{i: 7 for i in range(7, 12)}, 14: 3}
    assert near_dedup.drop_near_duplicates(documents(spark, texts)).count() == len(texts) - 5
    assert near_dedup.link_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_light_members_of_a_large_bucket_are_compared(spark):
    texts = [prose(i, 60) for i in range(40)]
    texts += [f"{x} more" for x in texts[30:]]
    docs = spark.createDataFrame([(i, x.encode()) for i, x in enumerate(texts)], "id long, text binary")
    buckets = spark.createDataFrame([(1, i, 100 - i) for i in range(50)], "bucket long, id long, weight long")
    links = near_dedup._links(buckets, docs, 5, 80).distinct().collect()
    assert sorted((r.src, r.dst) for r in links) == [(i + 10, i) for i in range(30, 40)]


def test_a_group_takes_one_comparison_for_each_member(spark, monkeypatch):
    base, compared, confirmed = prose(7, 400).split(), [], near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.where("src != dst").distinct().count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(5, 395, 10)]
    rows = near_dedup.link_near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0} and sum(compared) <= 2 * len(texts)


def test_article_text(spark):
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class="cookie notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>\n line<p>Second</p><script>var x = "</p>";</script></article><footer>end</footer>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "", "plain &lt;text"), (3, "", "plain &lt;text")]
    shared = "read all about our many offers in the shop of this house today"
    rows += [(10 + i, "http://b.example/", f"<div>{prose(i, 30)}</div><div>{shared}</div>") for i in range(6)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in html_text.extract_text(df).collect()]
    want = [(1, "A & B\nFirst bold line\nSecond"), (2, ""), (3, "plain <text"), (3, "plain <text")]
    assert sorted(got) == want + [(10 + i, prose(i, 30)) for i in range(6)]


@pytest.mark.parametrize("page", [
    '<body><nav>Home</nav><div class="site has-sidebar"><article><p>The text</p></article><div class="sidebar">x</div></div>',
    '<body><nav>Home</nav><div class="content no-sidebar"><p>The text</p></div><div id="site-footer">x</div>',
    '<body><div id="page-notice"><div class="ad-1">x</div><main><p>The text</p></main>x</div>',
    '<form action="/"><input name="q"><article><p>The text</p></article></form>',
    '<form action="/">x<h1>The text</h1></form><form>x</form>',
    '<p class="notice">We use cookies<p>The text</p>',
    '<ul><li class="ad">x<ul><li>x</li></ul><li>The text</ul>',
    '<article><p class="related-work">The text</p><p class="related">x</p></article><section class="comments"><article>x</article></section>',
    '<div class="header">x</div><article><div class="header">The text</div></article>',
])
def test_wrappers_and_open_elements(page):
    assert html_text.article_blocks(page)[0] == ["The text"]


def test_hosts_give_the_same_text_however_they_are_split(spark, monkeypatch):
    shared = "read all about our many offers in the shop of this house today"
    near = [prose(99, 60), prose(98, 60)]
    # half of the pages have the shared block, and three are near copies of an article that mark-up names
    rows = [(i, "http://c.example/", f"<p>{prose(i, 12)}</p>" + f"<p>{shared}</p>" * (i % 2)) for i in range(450)]
    rows += [(1000 + i, "http://d.example/", f"<main><p>{near[0]}</p><p>{near[1]}</p><p>{i}</p></main>") for i in range(3)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (400, 40):
        monkeypatch.setattr(html_text, "GROUP_PAGES", size)
        got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
        assert got == {**{i: prose(i, 12) for i in range(450)}, **{1000 + i: f"{near[0]}\n{near[1]}\n{i}" for i in range(3)}}
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_text_of_the_host_leaves_marked_articles(spark):
    notice, headline, shared = prose(70, 12), prose(71, 12), prose(72, 30)
    own = [f"<p>{prose(i, 20)}</p>" for i in range(8)]
    aside = f"<aside><p>{notice}</p><p>{headline}</p></aside>"
    # half of the articles hold the notice of the sidebar, one has the headline that all sidebars name, and all share a paragraph
    pages = [f"{aside}<article>{f'<h1>{headline}</h1>' * (i == 1)}{p}<p>{shared}</p>{f'<div>{notice}</div>' * (i % 2)}</article>" for i, p in enumerate(own)]
    df = spark.createDataFrame([(i, "http://e.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert got == {i: f"{headline}\n" * (i == 1) + f"{prose(i, 20)}\n{shared}" for i in range(8)}


def test_quality_on_held_out_rows(spark):
    noisy = lambda i: "\n".join(re.sub(" ", "$$$ ", prose(i * 9 + k, 12)) for k in range(4))  # made-up junk lines
    clean = lambda i: "\n".join(prose(i * 9 + k, 12) for k in range(4))
    texts = [noisy(i) if i % 4 == 0 else clean(i) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(None, 1), (999, 0)], "doc_id long, quality int")
    field = quality.train(documents(spark, texts), labels)
    rows = quality.score_quality(documents(spark, [*texts, *ODD]), field).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in rows if 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality.train(documents(spark, texts), labels.limit(0)).score([b"x"])[0] == 0.5


@pytest.mark.parametrize("bucket_runs", [repeated_spans.BUCKET_RUNS, 2])
def test_repeated_spans_equal_counting(spark, bucket_runs):
    shared = prose(11, 60)
    texts = [*ODD, shared, f"{prose(12, 50)} {shared} {prose(13, 9)}", shared[:240] + "!" + shared[240:], shared[:199], shared]
    texts += [f"{prose(20 + i, 9)} {shared[30 + 5 * i : 290]}{'ab'[i % 2]} {prose(40 + i // 3, 9)}" for i in range(12)]
    count = Counter(t[i : i + 200] for t in (x.encode() for x in texts if x) for i in range(len(t) - 199))
    for row in repeated_spans.remove_repeated_spans(documents(spark, texts), bucket_runs=bucket_runs).collect():
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if count[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert row.n_spans == np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)


def test_texts_are_dealt_out_once_for_repeated_spans(spark):
    texts = [f"{prose(i, 9)} {prose(60, 9)} {prose(80 + i, 9)}" for i in range(9)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_spans.remove_repeated_spans(documents(spark, texts), length=12)
        assert all(prose(60, 9).encode() not in r.kept for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in plan.split("== Initial Plan ==")[0]


def test_pipeline_keeps_clean_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = pipeline.run(spark, folder)
    assert 100 < out.count() <= 200 and "token_ids" in out.columns
