"""Stages of the corpus pipeline on small tables."""

import random
from hashlib import sha256

import corpus_pipeline


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_one_row_of_each_group_stays_if_ids_repeat(spark, scratch):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two), (4, three), (4, three), (5, ""), (6, None), (None, one)]
    docs = stored(spark, scratch, [(*row, "en", "s") for row in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (1, one), (2, two), (4, three), (5, "")]


def test_encoded_documents_tell_what_they_decode_to(spark, scratch):
    texts = ["Plain words, and 12 numbers.", "é中 \n\t<|endoftext|>", "", None]
    docs = stored(spark, scratch, [(i, text, "en", "s") for i, text in enumerate(texts)])
    found = corpus_pipeline.encode(spark, docs, scratch).orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in found] == [sha256((text or "").encode()).hexdigest() for text in texts]
    assert all(r.n_tokens == len(r.ids) for r in found)


PASSAGE = "one two three four five six seven eight nine ten"


def test_rows_with_benchmark_passages_go_whatever_their_ids(spark, scratch):
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"before {PASSAGE} after"), (1, "clean"), (None, PASSAGE), (None, "clean too"), (2, None)]
    docs = stored(spark, scratch, [(*row, "en", "s") for row in rows])
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean too"), (1, "clean"), (2, "")]


def test_all_stages_keep_clean_documents_once(spark, scratch):
    # Made-up texts: every tenth has invented insults.
    rng = random.Random(4)
    words, insults = [f"word{i}" for i in range(500)], ["blorkish", "snarfy", "grumplet"]
    texts = [" ".join(rng.choices(words, k=60) + (insults if i % 10 == 0 else [])) for i in range(600)]
    rows = list(enumerate(texts)) + [(1_000, texts[1]), (1_001, f"{texts[2]} {PASSAGE}"), (None, "kept without an id")]
    spark.createDataFrame([(*row, "en", "s") for row in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows if i is None or i % 10 or i == 1_000}
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, *(i for i in range(600) if i % 10)]
