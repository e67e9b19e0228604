"""Sentencepiece encoding, whitening and spelling variants against the library, numpy and brute force."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from qualis.llm import eigen, jobs, piece_bpe, spelling, whitening

CHARACTERS = list("ab 'sTX\n\t\r.,;é́中\x1c\x85​　0½<|>▁_-") + ["</s>", "<0x0A>", "();\r", "    ", "don't"]


def test_pieces_match_the_library_and_decode_like_it(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "▁", "same text", "same text", "a" * 30_000, "long word " * 20_000, *("".join(rng.choices(CHARACTERS, k=rng.randint(1, 60))) for _ in range(500))]
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = docs.select("text", piece_bpe.encode("text", model).alias("ids"), piece_bpe.encode("text", model, begin=False, end=False).alias("bare"))
    for row in rows.select("*", piece_bpe.decode("ids", model).alias("back"), piece_bpe.as_bytes("ids").alias("data")).collect():
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.bare == row.ids[1:-1]
        assert row.back == library.decode(row.ids)
        assert bytes(row.data) == np.array(row.ids, "<i4").tobytes()


def test_documents_are_encoded_once_for_ids_and_decoded_text(spark, scratch):
    texts = [None, "", "a text", "中 text  twice", "▁"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.piece_encoded_documents(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ArrowEvalPython \[(.*?)\], \[", plan)[0].count("(text#") == 1 == plan.count("ArrowEvalPython")
    library = SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for row in found.collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        digests = (sha256(part).hexdigest() for part in (np.array(ids, "<i4").tobytes(), library.decode(ids).encode()))
        assert row == (row.doc_id, len(ids), *digests)


def test_words_of_usual_length_are_merged_side_by_side(monkeypatch):
    rng = random.Random(6)
    words = {"".join(rng.choices("aehinorstéж中😀\x00" + "e" * 9, k=rng.randint(1, piece_bpe.LONG - 1))) for _ in range(20_000)}
    pieces = piece_bpe.Pieces(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    monkeypatch.delattr(piece_bpe.Pieces, "merge")
    texts = [*words, " ".join(words)]
    assert pieces.encode(texts, True, True).to_pylist() == pieces.library.encode(texts, add_bos=True, add_eos=True)


def test_a_difference_from_the_library_is_an_error():
    pieces = piece_bpe.Pieces(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    del pieces.order["he"]
    with pytest.raises(ValueError, match="other ids"):
        pieces.encode(["hello there, he said"], True, True)


@pytest.mark.parametrize("matrix", [np.diag([5.0, 5, 5, 5, 5, 1, 1]), np.eye(1), np.zeros((3, 3)), np.diag([3.0, 0, 0]), np.cov(np.random.default_rng(1).normal(size=(70, 500))), np.diag([30.0, 9, *np.linspace(1.3, 0.6, 60)]), np.eye(40)])
def test_largest_eigenvalues_match_a_full_decomposition(matrix):
    values, vectors = eigen.largest(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, atol=1e-13 * max(1, want[0]), rtol=0)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)


def test_whitened_vectors_match_a_recount(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(200, 6)) * [9, 7, 5, 3, 2, 1]).astype(np.float32).tolist()
    # Repeated vectors count once; those without all entries, or of another length, are left out.
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] + [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(made + made[:20] + odd)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(3)).toPandas()
    x = np.floor(256 * np.array(made, float))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert sorted(set(found.vec_id)) == list(range(220)) and len(found) == 880
    for i, part in found.groupby("component"):
        part = part.sort_values("vec_id").whitened.to_numpy()[:200]
        want = centred @ vectors[:, -i] / values[-i] ** 0.5
        assert np.allclose(part * np.sign(part @ want), want, atol=1e-10)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    deviations = {i: sum((200 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for i, row in enumerate(x)}
    assert all(deviations[i % 200] == d for i, d in zip(found.vec_id, found.deviation, strict=True))
    assert set(found.n) == {200} and found.identity_error.max() < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_large_entries_are_summed_exactly():
    x = np.array([[2**40, -3], [2**41 + 1, 5]])
    assert whitening.products(x).tolist() == [[2**80 + (2**41 + 1) ** 2, -3 * 2**40 + 5 * (2**41 + 1)]] * 1 + [[-3 * 2**40 + 5 * (2**41 + 1), 34]]


def is_single_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a in shorter if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1


@pytest.mark.parametrize("crowded", [spelling.CROWDED, 3])  # compared by halves, or by single letters
def test_spelling_variants_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "BLOCK", 16)
    rng = random.Random(8)
    # Made-up words over few letters, so that many are a single edit apart.
    counts = Counter({"".join(rng.choices("aabé😀", k=rng.randint(4, 8))): rng.choice([1, 2, 3, 4, 8, 20, 50]) for _ in range(700)})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if is_single_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert found == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}


def test_words_of_texts_and_empty_tables(spark):
    texts = spark.createDataFrame([("Déjà-VU, İt's ÀB\n", 1), (None, 2), ("", 3)], "text string, i int")
    assert [r[0] for r in texts.orderBy("i").select(spelling.words("text")).collect()] == [["déjà", "vu", "t", "s", "Àb"], None, []]
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
