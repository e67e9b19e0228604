"""Corpus operators against the tokenizers library and plain recounts."""

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualis.llm import bpe, licenses, pages, sharding, sketches, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, source string, n_words string"
CHARACTERS = list("ab 'sTX\n\t.,é́中\x1c\x85​　0½<|>") + ["<|endoftext|>", "don't", "  ", "<|ENDOFTEXT|>", "İß", "Ɏǅ"]


def odd_texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(CHARACTERS, k=rng.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "a", "aaaa aaaaaaa", "same text twice", "same text twice", "long word " * 30_000, "x" * 5_000, *made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(odd_texts())], SCHEMA).repartition(3)


def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_bpe_matches_the_library_and_decodes_to_the_text(docs):
    spec = definition("byte_bpe_50k.json")
    rows = docs.select("doc_id", "text", bpe.encode("text", spec).alias("ids")).withColumn("back", bpe.decode("ids", spec)).collect()
    library = Tokenizer.from_str(spec)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_token_counts_match_the_library(docs):
    spec = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    for row in docs.select("text", token_counts.count_tokens(docs, spec).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_token_files_hold_all_ids_in_id_order(spark, docs, scratch):
    spec = definition("word_bpe_49k.json")
    token_files.write(docs, f"{scratch}/tokens", spec, end=1)
    library = Tokenizer.from_str(spec)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in odd_texts()]
    found = token_files.positions(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(x) for x in ids]
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]
    assert token_files.read(spark, f"{scratch}/tokens").where("doc_id = 5").first().tokens == ids[5]


def test_fingerprints_estimate_containment_of_unequal_texts(spark):
    words = [f"w{i}" for i in range(20_000)]
    part, whole, other = " ".join(words[:2_000]), " ".join(words), " ".join(words[::-1])
    rows = spark.createDataFrame([(part, whole), (whole, whole), (part, other), ("", ""), ("two words", "two words"), (None, "a")], "a string, b string")
    prints = rows.select(sketches.fingerprint("a").alias("a"), sketches.fingerprint("b").alias("b"))
    shares = [r[0] for r in prints.select(sketches.containment("a", "b")).collect()]
    assert shares == [1.0, 1.0, 0.0, 1.0, 1.0, 0.0]
    halves = sketches.keep(np.concatenate([sketches.keep(x) for x in np.array_split(np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64), 2)]))
    assert (halves == sketches.keep(np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64))).all()


def test_shards_keep_the_mixture(docs):
    placed = sharding.interleaved(docs.select("doc_id", "source", F.lit(9).alias("slot")), 4).toPandas()
    assert sorted(placed.doc_id) == list(range(len(odd_texts())))
    sizes = placed.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    by_source = placed.fillna("none").groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1)).max() <= 2
    assert sharding.interleaved(docs.limit(0), 4).count() == 0


def test_license_notices_are_found_exactly_and_with_edits(spark):
    texts = ["Under the Apache License.", "GNU Generel Public Licence v2", "cc\nby cc-by", "MIT License, mit license", "a submit license", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.scan("text").alias("r")).collect()
    found = [[(m.label, m.first, m.last, m.edits) for m in r.r.matches] for r in rows]
    assert found[0] == [("apache", 2, 3, 0)]
    assert found[1] == [("gpl", 0, 3, 2)]
    assert found[2] == [("cc-by", 0, 1, 0), ("cc-by", 2, 3, 0)]
    assert found[3] == [("mit", 0, 1, 0), ("mit", 2, 3, 0)]
    assert found[4:] == [[], [], []]
    assert [r.r.n_words for r in rows] == [4, 5, 4, 4, 3, 0, 0]


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Menu</a></nav>
<div class="post-{0}"><h1>Title {0}</h1><p><b>First  &amp;<br> second<p>Third</div>
<div class="comments"><p>A reader says more than the whole article does, at length</p></div><footer>&copy; us</footer>"""


def test_page_text_is_the_article_alone(spark):
    rows = [(i, "https://a.example/x", PAGE.format(i)) for i in range(5)] + [(5, None, PAGE.format(5)), (6, "https://b.example", None), (7, "odd", "plain text"), (8, "https://a.example/y", "<p>no container")]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found[:6]] == [f"Title {i}\nFirst & second\nThird" for i in range(6)]
    assert [r.text for r in found[6:]] == ["", "plain text", "no container"]


def test_wrappers_and_headings_named_like_asides_are_read():
    def read(html):
        return [text for _, text in pages.Page(html).blocks]

    whole = "<h1>Title</h1><p>The article's text</p>"
    for name in ("layout has-sidebar", "post comments-open", "widget"):
        assert read(f'<nav>Menu</nav><div class="{name}">{whole}</div><footer>us</footer>') == ["Title", "The article's text"]
        assert read(f'<h1>Site</h1><div class="{name}"><article>{whole}</article></div>')[-2:] == ["Title", "The article's text"]
    assert read(f'<form id="form">{whole}<div class="site-footer">us</div></form>') == ["Title", "The article's text"]
    assert read('<article><h2 id="market-share">Market share</h2><h2 id="share">Share</h2><p>Text</article>') == ["Market share", "Share", "Text"]
    comments = '<div id="comments" class="comments-area"><article class="comment-body">A much longer comment by a reader</article></div>'
    assert read(f"<div>{whole}</div>{comments}") == read(f"<article>{whole}</article>{comments}") == ["Title", "The article's text"]


def test_pages_of_another_template_keep_their_article(spark):
    usual = [f'<div class="post"><h1>Title {i}</h1><p>Text {i}</div>' for i in range(5)]
    other = [f'<div class="post">Caption</div><div class="story"><p>{f"A long story {i}. " * 20}</div>' for i in range(2)]
    rows = [(i, "https://a.example/x", html) for i, html in enumerate(usual + other)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found[:5]] == [f"Title {i}\nText {i}" for i in range(5)]
    assert all(r.text.endswith((f"A long story {i}. " * 20).strip()) for i, r in enumerate(found[5:]))


def test_headings_and_intros_outside_the_main_container_stay(spark):
    page = '<div class="top">All about gardens, every day</div><div class="post"><h1>Title {0}</h1><p>Intro {0}</p><div class="entry"><p>{1}</div></div>'
    stories = [f"Story {i}. " * (1 if i == 5 else 30) for i in range(6)]
    rows = [(i, "https://a.example/x", page.format(i, story)) for i, story in enumerate(stories)]
    copies = [(i, "https://b.example/x", page.format(0, stories[0])) for i in range(6, 10)]
    found = pages.main_text(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found[:6]] == [f"Title {i}\nIntro {i}\n{story.strip()}" for i, story in enumerate(stories)]
    assert all(r.text == f"All about gardens, every day\n{found[0].text}" for r in found[6:])


def test_toxic_texts_are_told_from_examples(spark):
    # Made-up texts: every tenth has one of two invented insults.
    rng = random.Random(2)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ([rng.choice(["blorkish", "snarfy"])] if i % 10 == 0 else []))) for i in range(2_000)]
    docs = spark.createDataFrame([*rows, (None, None), (5_000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(0, 1_000)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scores = docs.select("doc_id", toxicity.score("text", toxicity.train(docs, labels)).alias("score")).where("doc_id >= 1000").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 10 == 0 and r.doc_id < 5_000) for r in scores)
    nothing = toxicity.train(docs.limit(0), labels.limit(0))
    assert all(r[0] < 0.5 for r in docs.select(toxicity.score("text", nothing)).collect())


def test_words_are_split_at_white_space_only():
    assert token_files.words("A\x1cb c") == ["A\x1cb", "c"]
    assert not re.search(r"\s", "".join(token_files.words(" a　b\n")))


def test_hosts_agree_on_marked_and_unmarked_articles(spark):
    aside = '<div class="related-posts">Read this too</div><div class="reader-comments"><p>A reader\'s long comment on all of this</div>'
    marked = '<div class="teaser">Today: {0}</div><article><h1>Title {0}</h1><div class="text"><p>Text {0} of some length</div></article>' + aside
    # A host of a second template, whose story stands in several containers, and one with columns that the operator uses itself.
    split = '<div class="note">Written by the staff of this site</div><div class="a"><h1>Title {0}</h1></div><div class="b">Part {0} one, which is long</div><div class="c">Part {0} two, which is long</div>'
    rows = [(i, "https://a.example", marked.format(i), "x") for i in range(5)] + [(i, "https://b.example", split.format(i), "x") for i in range(5, 10)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, _host string")).orderBy("page_id").collect()
    assert [r.text for r in found[:5]] == [f"Title {i}\nText {i} of some length" for i in range(5)]
    assert all(r.text.endswith(f"Title {r.page_id}\nPart {r.page_id} one, which is long\nPart {r.page_id} two, which is long") for r in found[5:])
    assert found[0]._host == "x" and pages.main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_long_clean_texts_are_no_more_toxic_than_short_ones(spark):
    # Made-up texts: invented insults in toxic ones, of which long clean ones have one by chance.
    rng = random.Random(3)
    words, insults = [f"word{i}" for i in range(3_000)], [f"insult{chr(97 + i) * 6}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words, k=60) + (rng.choices(insults, k=4) if i % 10 == 0 else []))) for i in range(2_000)]
    rows += [(i, " ".join(rng.choices(words, k=20_000) + rng.choices(insults, k=1))) for i in range(3_001, 3_010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1_000)], "doc_id long, toxic int")
    scores = docs.where("doc_id >= 1000").select("doc_id", toxicity.score("text", toxicity.train(docs, labels)).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 3_000 and r.doc_id % 10 == 0) for r in scores)
