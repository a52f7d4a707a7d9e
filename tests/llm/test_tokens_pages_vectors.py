"""Packing, token files, main text and vector search."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sitelens.llm import html_text, packing, tokens, vector_search

TEXTS = [None, "", "  ", "a\n\n b", "x <|endoftext|> y", "中文 😀 'S don't I'LL", "\r\n\t x", " " * 500 + "x", "word " * 5000]
LONG_SPACES = [" " * 1_000_000, "a" + " \n" * 100_000 + "b"]


def test_ids_equal_those_of_the_tokenizers_library():
    plain, encoder = Tokenizer.from_file(tokens.default_tokenizer()), tokens.load_encoder(tokens.default_tokenizer())
    for text in TEXTS + LONG_SPACES:
        assert tokens.token_ids(encoder, text).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_plans_fill_sequences_without_gaps():
    rng = random.Random(1)
    for capacity in [7, 30, 2048] * 30:
        counts = {n: rng.randint(0, 40) for n in rng.sample(range(1, capacity + 1), min(capacity, rng.randint(1, 100)))}
        filled: dict[int, list[tuple[int, int]]] = {}
        for run in packing.plan(counts, capacity):
            for i in range(run.count):
                filled.setdefault(run.sequence + i // run.each, []).append((run.offset + i % run.each * run.length, run.length))
        assert sorted(filled) == list(range(len(filled)))
        for places in filled.values():
            places.sort()
            assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
            assert sum(n for _, n in places) <= capacity
        placed = [n for places in filled.values() for _, n in places]
        assert {n: placed.count(n) for n in set(placed)} == {n: c for n, c in counts.items() if c}


def test_packed_documents_come_back_whole(documents):
    docs = documents([*enumerate(TEXTS), (0, None)])
    encoder = tokens.load_encoder(tokens.default_tokenizer())
    back: dict[int, list] = {}
    for r in packing.pack_documents(docs, tokens.default_tokenizer()).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) // 4 <= packing.CAPACITY and (r.piece == 0 or r.length == packing.CAPACITY)
        back.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert back.pop(0) == [0, 0]  # two rows of the same empty document
    assert back == {i: [*tokens.token_ids(encoder, text), 0] for i, text in enumerate(TEXTS) if i}
    assert packing.packing_list(docs.limit(0), tokens.default_tokenizer()).count() == 0


def test_last_stage_of_the_pipeline_gives_full_sequences(spark, documents):
    docs = documents([(1, "a b"), (2, "word " * 3000), (3, "é")])
    encoder = tokens.load_encoder(tokens.default_tokenizer())
    sequences: dict[int, list] = {}
    for r in corpus_pipeline.pack(spark, docs, "").orderBy("sequence_id", "offset").collect():
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        assert len(sequences[r.sequence_id]) == r.offset + r.length
    want = [i for r in docs.collect() for i in [*tokens.token_ids(encoder, r.text), 0]]
    assert sorted(i for ids in sequences.values() for i in ids) == sorted(want)


def test_documents_in_token_files_stretch_over_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_TOKENS", 5)
    files = {"a": [1, 2, 9, 9, 3, *[4] * 17, 9], "b": [9, 5, 5], "c": [], "d": [7] * 12}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    blocks = spark.createDataFrame(
        [(name, i // 5, bytearray(np.array(ids[i : i + 5], "<u2").tobytes())) for name, ids in files.items() for i in range(0, len(ids), 5)],
        "file string, block long, ids binary",
    )
    want = {("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 18, True), ("b", 0, 0, 0, True), ("b", 1, 1, 2, False), ("d", 0, 0, 12, False)}
    assert {tuple(r) for r in tokens.document_lengths(blocks, 9).collect()} == want
    read = tokens.document_lengths(tokens.read_token_files(spark, str(tmp_path)), 9)
    assert {(r.file[-1], *r[1:]) for r in read.collect()} == want


def test_main_text_without_the_rest():
    page = """<head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
    <div class="cookie-banner">We use cookies for many good reasons that nobody reads.</div><!-- <p>old</p> -->
    <article><h1>A &amp; B</h1><p>First <b>bold</b>
      line<br>goes on.<p>Short.<ul><li><a href="/x">A linked item</a></li></ul><section id="comments"><p>I disagree with all of this.</p></section></article>
    <form><p>Leave your address and we will write to you every day.</p></form><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst bold line goes on.\nShort.\nA linked item"
    for odd in (None, "", "<", "<p", "<!--" * 1000, "<div>" * 3000, "<script>x"):
        assert html_text.main_text(odd) in ("", "<")


def test_main_text_inside_wrappers_named_after_other_parts():
    text = "<h1>Title</h1><p>The first of two paragraphs, with some more words in it.</p><p>Short.</p>"
    other = '<{0} class="{1}"><p>Something else that has nothing to do with the text of this page.</p></{0}>'
    for start, end in (
        ('<div class="has-sidebar"><article>', "</article>"), ('<div><article class="post comments-open">', "</article>"),
        ('<div class="with-footer"><div class="content">', "</div>"), ('<div class="content-sidebar-wrap"><main>', "</main>"),
        ('<div id="page-footer-layout"><article class="commentary">', "</article>"), ('<div class="no-comments"><div class="entry-content">', "</div>"),
    ):
        for name in ("sidebar", "left-sidebar", "comment-list", "site-footer", "cookie-notice", "commentlist", "sidebar-right"):
            page = f"<body>{start}{text}{end}{other.format('div', name)}</div>{other.format('section', 'comments')}</body>"
            assert html_text.main_text(page) == "Title\nThe first of two paragraphs, with some more words in it.\nShort.", (start, name)
    comments = '<div id="comments"><ol class="comment-list"><li class="comment"><article class="comment-body"><p>I was there too, and I saw it all.</p></article></li></ol></div>'
    assert html_text.main_text(f"<body><main><article>{text}</article>{comments}</main></body>").endswith("Short.")


def test_recall_and_scores_of_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 24)) + 2 * rng.standard_normal((10, 24))[rng.integers(0, 10, 700)]
    vectors[100:140] = vectors[100]  # equal vectors rank by id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 24), (1060, [float("nan")] * 24), (1080, [None] * 24), (1100, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, "vec_id % 20 = 0", 10).collect()
    hits = 0
    for query in range(0, 700, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(700), -scores.round(9)))[:10].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], [scores[i] for _, i, _ in own])
        hits += len(set(best) & {i for _, i, _ in own})
    assert hits >= 0.97 * 350 and {r.query_id for r in found} == set(range(0, 700, 20))
    assert vector_search.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_vectors_meet_in_blocks_of_small_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(2).standard_normal((1000, 16)) * np.random.default_rng(3).lognormal(0, 1, (1000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert vector_search.encode(vector_search.usable(table)).selectExpr("count(*)", "max(length(code))").first()[:] == (1000, 32)
    found = {(r.query_id, r.rank): r.vec_id for r in vector_search.nearest(table, "vec_id % 20 = 0", 5).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(50), np.arange(0, 1000, 20)] = -np.inf
    assert found == {(20 * i, rank): j for i, row in enumerate(scores) for rank, j in enumerate(np.argsort(-row)[:5].tolist(), 1)}


def test_the_packing_list_tells_the_same_as_the_packed_pieces(documents):
    docs = documents([*enumerate(TEXTS), (50, LONG_SPACES[0]), (51, None), (51, None)])
    packed = {(r.doc_id, r.piece, r.length, zlib.crc32(r.ids)) for r in packing.pack_documents(docs, tokens.default_tokenizer()).collect()}
    listed = packing.packing_list(docs, tokens.default_tokenizer()).collect()
    assert {(r.doc_id, r.piece, r.length, r.ids_crc32) for r in listed} == packed
    total = sum(r.length for r in listed)
    assert len({r.sequence_id for r in listed}) <= -(-total // packing.CAPACITY) + 1


ARTICLE = "<h1>A title</h1><p>The first paragraph has quite a few words in it, as most of them do.</p><p>Short end.</p>"
TEXT = "A title\nThe first paragraph has quite a few words in it, as most of them do.\nShort end."


def test_articles_that_odd_markup_surrounds():
    whole = f"<article>{ARTICLE}</article>"
    for page in (
        f"<svg-icon name='x'></svg-icon>{whole}", f"<title-bar></title-bar>{whole}", f"<svg class='i' viewBox='0 0 1 1'/>{whole}",
        f"<svg a='b'><path d='m'/>text</svg>{whole}", f"<form id='page'><nav><a href='/'>Home</a></nav>{whole}<input></form>",
        f"<form id='page'><div class='content'>{ARTICLE}</div></form>", f"<p class='ad'>Buy this now<div class='content'>{ARTICLE}</div>",
        f"<body><nav><a href='/'>Home</a></nav>{whole}<div>&copy; 2024 Some Firm. All rights reserved.</div></body>",
        f"<body><div>{ARTICLE}</div><div>&copy; 2024 Some Firm. All rights reserved.</div></body>",
        f"<ul><li class='ad'>Buy this<li class='ad'>And that</ul>{whole}<form><p>Get our letter</p></form>",
    ):
        assert html_text.main_text(page) == TEXT, page


def test_main_text_of_tables(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{ARTICLE}</article>", "x"), (2, None, None, "y"), (2, None, "", "z")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract(pages).collect()), key=str) == [(1, "u", TEXT), (2, None, ""), (2, None, "")]
    assert html_text.extract(pages.limit(0)).count() == 0
