"""Mixing, page texts, backoff scores and the pipeline on small made-up tables."""

import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stratalake.llm.backoff_scores import _packed, _unpacked, backoff_scores
from stratalake.llm.mixing import mix_sources
from stratalake.llm.page_text import extract_main_text, main_text


@pytest.mark.parametrize("shard_docs", [200_000, 50])
def test_mix_meets_targets(spark, shard_docs):
    sizes = {"a": 30, "b": 20, "c": 10, None: 5}
    rows = [(i, " ".join(["w"] * (n + i % 7)), s) for k, (s, n) in enumerate(sizes.items())
            for i in range(1000 * k, 1000 * k + 300)]
    rows += [(9000, None, "a"), (9001, "", "empty"), (None, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, shard_docs=shard_docs).collect()
    assert len(mix) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in mix)
    total, taken, target, size = sum(r.size for r in mix), defaultdict(int), {}, {}
    for r in mix:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(taken[s] == pytest.approx(target[s], rel=0.01, abs=20) for s in target)
    # Weights 5, 2, 1, 5, 2 for a, b, c, empty and NULL: the capped sources reach twice their size.
    level = {s: target[s] / w for s, w in {"a": 5, "b": 2, "c": 1, None: 2}.items()}
    free = [s for s in level if target[s] < 2 * size[s] - 1e-6]
    assert all(level[s] == pytest.approx(level[free[0]]) and level[s] >= max(level.values()) - 1e-6 for s in free)
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(7), shard_docs=shard_docs).collect()))


def test_mix_takes_words_of_small_sources(spark):
    sizes = {"large": 500_000, "small": 300, "tiny": 30, "word": 1}
    rows = [(100 * k + i, "w " * (n // 10 or n), s) for k, (s, n) in enumerate(sizes.items()) for i in range(min(n, 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, weights=(1,), share=1, repeats=1).groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert {r.source: r[2] for r in mix} == pytest.approx({r.source: r.target for r in mix}, rel=0.01)
    assert {r.source: r[2] for r in mix} == pytest.approx(sizes, rel=0.01)


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_page_text_follows_the_hosts_path(spark):
    def page(body):
        return ("<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><a>Menu</a></nav>"
                f"<div class='cookie-notice'>Cookies</div>{body}<footer>&copy; us</footer></body></html>")

    story = "<div class='post-{}'><h1>Title&nbsp;&amp; more</h1><p>First  long\nparagraph of the story.<p>Second <b>one</b>.</div>"
    teaser = "<div class='teasers'><p>" + "Read this other long story now. " * 20 + "</p></div>"
    pages = [(1, "http://h.example/1", page(story.format(1))), (2, "http://H.example/2", page(story.format(22) * 1)),
             (3, "http://h.example/3", page(story.format(3) + teaser)), (4, "http://h.example/4", None),
             (5, None, page("")), (6, "no address", "plain &lt;text&gt;"), (7, "http://h.example/5", page(story.format(5) * 9))]
    text = "Title & more\nFirst long paragraph of the story.\nSecond one."
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(table).collect()}
    assert got == {1: text, 2: text, 3: text, 4: "", 5: "", 6: "plain <text>", 7: "\n".join([text] * 9)}


def test_page_text_keeps_headers_of_the_article():
    page = ("<body><div class='site-header'>Site</div><article><div class='entry-header'><h1 class='page-header'>Title</h1>"
            "<p>By line</p></div><h2 class='section-header'>Part</h2><p>Text.</p><h3 class='header related'>More</h3></article></body>")
    assert main_text(page, None) == "Title\nBy line\nPart\nText."


@pytest.mark.parametrize(("page", "text"), [
    ("<p>One <svg class='i'/> two.</p><p>Three.</p>", "One two.\nThree."),
    ("<p>One <svg-icon></svg-icon> two.</p><p>Three.</p>", "One two.\nThree."),
    ("<p>One <button>two.</p><p>Three.</p><button>Buy</button>", "One two.\nThree."),
    ("<p>One <select><option>x</select> two.</p><script>if (a<b) '<p>no</p>'</script>", "One two."),
    ("<main><h2 id='related-work'>Related work</h2><section id='related-work'><p>Text.</p></section></main>", "Related work\nText."),
    ("<main><p>Text.</p><section id='comments'><p>First!</p></section></main>", "Text."),
    ("<table><tr class='ad'><td>Buy now</td></tr><tr><td>Kept</td></tr></table>", "Kept"),
    ("<ul><li class='share'><p>Share it</p><ul><li>here</ul><li>Kept</ul><p>Also</p>", "Kept\nAlso"),
    ("<p>See <span class='advert'>Buy <span>it</span></span> this</p>", "See this"),
    ("<p title='a > b' class=x>1 &lt; 2 <!-- <p>no</p> --> end <a href='x", "1 < 2 end"),
])
def test_page_text_keeps_the_article_and_nothing_else(page, text):
    assert main_text(page, None) == text


def test_page_text_of_broken_markup_takes_linear_time():
    for unit in ("<a href=\"x> ", "<a 'b ", "<button>", "<a title=\"<a '", "<!", "<a <", "<script>"):
        start = time.process_time()
        main_text(unit * (300_000 // len(unit)), None)
        assert time.process_time() - start < 5


def test_backoff_scores_equal_brute_force(spark):
    texts = {1: "a b c a b", 2: "A b d", 3: "e", 4: None, 5: "", 6: "a b c x", 7: "y z y z y z", 8: "b b a b b"}
    docs = {i: (t or "").lower().split() for i, t in texts.items()}
    pairs = {i: list(zip(["^", *w], w, strict=False)) for i, w in docs.items()}
    total, expected = sum(map(len, docs.values())), {}
    for i, own in pairs.items():
        others = [p for j, d in pairs.items() if j != i for p in d]
        times, before, count = Counter(others), Counter(p[0] for p in others), Counter(p[1] for p in others)
        scores = [times[p] / before[p[0]] if times[p] else 0.4 * max(1, count[p[1]]) / total for p in own]
        expected[i] = sum(map(math.log, scores)) / len(own) if own else None
    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(w) for i, w in docs.items()}
    assert {i: r.score for i, r in got.items()} == pytest.approx(expected)


def test_backoff_scores_send_few_bytes_and_agree_over_many_blocks(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(vocabulary, range(300), k=draw.randint(0, 60)))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (5, "w1 w2"), (None, "w1 w2")], "doc_id long, text string")
    one = {(r.doc_id, r.n_words): r.score for r in backoff_scores(docs).collect()}
    monkeypatch.setattr("stratalake.llm.backoff_scores.BLOCK_BYTES", 5000)
    many = {(r.doc_id, r.n_words): r.score for r in backoff_scores(docs).collect()}
    assert many == pytest.approx(one)
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 100_000, dtype=np.uint64))
    steps = _packed(np.diff(hashes, prepend=np.uint64(0)))
    assert (np.cumsum(_unpacked(steps), dtype=np.uint64) == hashes).all()
    assert len(zlib.compress(steps, 1)) < 6.5 * len(hashes)


def test_pipeline_stages_keep_columns(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert set(docs.columns) == set(columns)
        assert 0.8 * rows < docs.count() <= rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("taken > 2 * size").count() == 0


def test_mixed_documents_keep_their_text(spark):
    rows = [(1, "a b c", "x", "old"), (2, "d e", "x", "old"), (2, "f g", None, "old"), (None, "h", "y", "old"), (3, None, "y", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    mix = corpus_pipeline.mixed(spark, docs, "").collect()
    assert sorted((r.text, r.size) for r in mix) == [("a b c", 3), ("d e", 2), ("f g", 2), ("h", 1)]
    assert all(0 < r.taken <= 2 * r.size for r in mix)
