"""Token files, cross-tokenizer alignment and periodic passages against plain versions on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartfold.llm import alignment, jobs, periodic_runs, wavelet, words
from tests.llm.test_operators import ODD, documents, prose

TEXTS = [*ODD, "A  b\n\n c\t\td   e", "say <|endoftext|> or </s> ▁ now", " lead", "trail  ", "\n", "zażółć gęślą don't 1234", prose(4, 40), prose(4, 40)]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_wavelet_matrix_equals_the_sequence(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 300, n) ** 2 // 7).astype(np.uint32)
    matrix = wavelet.WaveletMatrix(n, wavelet.WaveletMatrix.planes(ids))
    assert (matrix.tokens() == ids).all()
    places = rng.integers(0, n, 50) if n else np.zeros(0, int)
    assert (matrix.access(places) == ids[places]).all()
    for token in (0, 3, int(ids.max(initial=7)), 99_999):
        assert (matrix.find(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, n // 2) == np.count_nonzero(ids[: n // 2] == token)


@pytest.mark.parametrize("block_tokens", [wavelet.BLOCK_TOKENS, 50])
def test_token_files_round_trip(spark, tmp_path, block_tokens):
    path, plain = f"{tmp_path}/tokens", Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = documents(spark, TEXTS).unionByName(spark.createDataFrame([(None, "no id", "x", None), (3, "one", "x", None)], documents(spark, []).schema))
    wavelet.write_tokens(docs.repartition(5), path, tokenizer("word_bpe_49k.json"), 1, block_tokens)
    encode = lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    rows, at, want = wavelet.read_tokens(spark, path).orderBy("start").collect(), 0, Counter()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, *range(3, len(TEXTS))]
    for row in rows:
        ids = encode("no id" if row.doc_id is None else TEXTS[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == at
        want.update((token, row.doc_id, place) for place, token in enumerate(ids) if token in (1, 320))
        at += len(ids)
    assert Counter(map(tuple, wavelet.find_tokens(spark, path, [1, 320, 9]).where("token_id != 9").collect())) == want
    assert dict(wavelet.count_tokens(spark, path, [1]).collect()) == {1: len(rows)}


def test_token_files_of_an_empty_table(spark, tmp_path):
    wavelet.write_tokens(documents(spark, ["x"]).limit(0), f"{tmp_path}/none", tokenizer("word_bpe_49k.json"))
    assert wavelet.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_word_ids_are_asked_for_once(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED", 8)
    asked = []
    ids = words.WordIds(lambda word: asked.append(word) or [len(asked)], lower=True)
    assert ids["réré%%%"] == ids["réré"] + ids["%%%"] and ids["And,"] == ids["and"] + ids[","]
    for i in range(20):  # a word that is met again and again stays, however many others come
        assert ids["and"] == ids["And"] and ids[f"{i}'s"]
    assert asked == ["réré", "%%%", "and", ",", *(f"{i}'s" for i in range(20))]


def test_word_ids_equal_those_of_the_library(monkeypatch):
    monkeypatch.setattr(words.SparkFiles, "get", tokenizer)
    plain, known = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), words.json_word_ids.__wrapped__("word_bpe_49k.json")
    text = "İstanbul ÀÉ%% x<|endoftext|> a's, don't! ǅungla ŉ ẞ ß ſ МОСКВА Ёлка, ӂ %%%'s a' 12,, 3½. x_y_ é́ é, `a` b12.. k<="
    for word in [*text.split(), *(f"{letter}é" for letter in words.LETTERS)]:
        assert np.frombuffer(known[word], "<u4").tolist() == plain.encode(word, add_special_tokens=False).ids


def plain_alignment(texts):
    """Groups of each text by a walk over both lists of tokens, and how many texts link each pair of ids."""
    a_side, b_side = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    vocabulary = a_side.get_vocab()
    length = {i: len(entry) for entry, i in vocabulary.items()}
    groups = []
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        pieces = [b_side.id_to_piece(i) for i in b]
        sizes = [1 if b_side.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b, pieces)]
        found = []
        if text and "▁" not in text:
            ends = {int(x) for x in np.cumsum([length[i] for i in a])} & {int(x) for x in np.cumsum(sizes)}
            start = 0
            for end in sorted(ends):
                inside = lambda ids, lengths: [i for i, e in zip(ids, np.cumsum(lengths)) if start < e <= end]
                found.append((inside(a, [length[i] for i in a]), inside(b, sizes)))
                start = end
        groups.append(found)
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    return groups, links, Counter(pair for found in links for pair in found)


@pytest.mark.parametrize("chunk_bytes", [alignment.CHUNK_BYTES, 200])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    groups, links, counts = plain_alignment(TEXTS)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    docs = documents(spark, TEXTS).withColumn("weight", F.lit("clash")).withColumn("chunk", F.lit("stays"))
    rows = alignment.align_tokens(docs, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found, pairs = groups[row.doc_id], links[row.doc_id]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert (row.alignment, row.n_groups, row.chunk, row.text) == (written, len(found), "stays", TEXTS[row.doc_id])
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in found) for side in (0, 1))
        assert row.n_links == sum(pairs.values())
        assert row.n_best == sum(n for pair, n in pairs.items() if counts[pair] == best[pair[0]])
        assert row.weight == sum(n * counts[pair] for pair, n in pairs.items())


def test_links_are_made_for_a_few_documents_at_a_time(monkeypatch):
    monkeypatch.setattr(alignment, "LINKED_BYTES", 2000)
    rng = np.random.default_rng(1)
    ids = [pa.array(rng.integers(0, 50, (60, 40)).astype(np.int32).tolist(), pa.list_(pa.int32())) for _ in range(2)]
    sizes = pa.array([[3, 1, 6] * 4] * 60, pa.list_(pa.int32()))
    rows = pa.table(dict(zip(alignment._LISTS, map(alignment._packed, [*ids, sizes, sizes]), strict=True)))
    pairs = np.unique(np.add.outer(np.arange(50) << 32, np.arange(50)))
    known = pairs, rng.integers(1, 9, len(pairs)), rng.random(len(pairs)) < 0.5
    parts = list(alignment._parts(rows))
    assert len(parts) > 3 and max(part.nbytes for part in parts) < 3000
    assert pa.concat_tables([alignment._weighed(part, *known) for part in parts]).equals(alignment._weighed(rows, *known))


def test_alignment_of_an_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert alignment.align_tokens(docs, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")).count() == 0


def plain_runs(words, repeats, shortest):
    """Every stretch of every period by comparing all words that lie a period apart."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at + period - start >= max(shortest, repeats * period):
                    found.setdefault((start, at + period - start), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (2, 2), (3, 5), (5, 1)])
def test_runs_equal_comparing_all_words(repeats, shortest):
    rng = random.Random(repeats)
    for _ in range(300):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(90))]
        words += words[-rng.randrange(1, 12) :] * rng.randrange(7)
        finder = periodic_runs.RunFinder(repeats, shortest)
        for at in range(0, len(words), 7):
            finder.extend(words[at : at + 7])
        assert finder.runs() == plain_runs(words, repeats, shortest)


def test_runs_of_documents(spark):
    texts = [*ODD, "so " + "we go " * 5 + "home", "a a a a a", "a\ta\na a  a a b"]
    rows = {r.doc_id: r for r in periodic_runs.find_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and all(rows[i].runs == [] for i in range(len(ODD))) and rows[0].collapsed == ""
    assert [tuple(x) for x in rows[7].runs] == [(1, 10, 2)] and rows[7].collapsed == "so we go home" and rows[7].n_words == "clash"
    assert rows[8].runs == [] and rows[9].collapsed == "a b"
    assert periodic_runs.find_runs(documents(spark, texts).limit(0)).count() == 0
    summary = {r.doc_id: tuple(r)[1:6] for r in jobs.periodic_passages(documents(spark, texts)).collect()}
    assert summary[0] == (0, None, None, None, None) and summary[7] == (1, 1, 10, 2, 5000)
