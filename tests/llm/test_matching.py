"""Near-duplicate groups, components and benchmark passages against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from qualis.llm import contamination, simhash
from qualis.llm.components import connected

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: r for n, r in roots(links, {n for link in links for n in link}).items() if n != r}
    assert found == want


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for c in centres for _ in range(20)}
    values = np.array(sorted(prints), np.uint64).view(np.int64)
    close = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 2
    a, b = np.nonzero(close)
    want = roots(zip(a.tolist(), b.tolist(), strict=True), range(len(values)))
    points = spark.createDataFrame(list(zip(values.tolist(), range(len(values)), strict=True)), "fingerprint long, node long")
    for crowded in (256, 3):  # compared in pairs, or linked at the points between them
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = [tuple(r) for r in simhash.links(points).collect()]
        assert roots(links, range(len(values))) == want


def test_near_duplicate_groups_of_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(3, text), (1, text.upper()), (1, text), (7, None), (8, " "), (None, text), (9, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 1), (1, 1), (1, 1), (3, 1), (7, 7), (8, 7), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def recount(texts, items):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    split = [[WORDS.findall((t or "").translate(lower)) for t in part] for part in (texts, items)]
    result = []
    for words in split[0]:
        hit, found = set(), set()
        for number, item in enumerate(split[1]):
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    found.add(str(number))
                    hit.update(range(i, i + size))
        result.append((len(words), len(hit), sorted(found)))
    return result


def test_benchmark_passages_match_a_recount(spark, monkeypatch):
    rng = random.Random(6)
    some = lambda n: " ".join(rng.choices("the of a to in on Red green; blue 7 é".split(), k=n))
    items = [some(25) for _ in range(12)] + [None, "", "only three words", "the of"]
    texts = [None, "", "the of the of the", *(some(rng.randint(1, 80)) + " " + (rng.choice(items) or "") + ", " + some(5) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (contamination.BLOCK_BYTES, 400):  # one search, or several over the stored index
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        found = contamination.search(contamination.index(docs), tests).withColumn("hit", contamination.words_hit("matches")).collect()
        got = [(r.n_words, r.hit, sorted({m.item_id for m in r.matches if m.exact})) for r in sorted(found, key=lambda r: int(r.id))]
        assert got == recount(texts, items)


def test_proximity_matches_allow_moved_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, "x " + item.replace("delta epsilon", "epsilon delta")), (2, item), (3, item.replace("kappa", "other"))], "doc_id long, text string")
    found = contamination.search(contamination.index(docs), spark.createDataFrame([(1, item)], "item_id long, text string"))
    kinds = {r.id: [m.exact for m in r.matches] for r in found.select("id", F.col("matches")).collect()}
    assert kinds == {"1": [False], "2": [True], "3": []}
