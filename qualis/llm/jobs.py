"""The operators applied to whole tables: each function takes the session and
the folder that holds the tables, and returns one row per document or page.

Tokenizer definitions are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.llm import bpe, contamination, licenses, pages, piece_bpe, sharding, simhash, token_counts, token_files, toxicity, whitening
from qualis.session import new_work_dir

#: The id that ends each document in token files.
END = 1
TOKEN_LIMIT = 1024
SHARDS = 16
#: Labels that are reported on their own, by the exact notices that give them.
NAMED_LICENSES = ("gnu general public license", "apache license", "cc by", "mit license")


def tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, from which no label is learned."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    ids = documents(spark, root).select("doc_id", bpe.encode("text", definition).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", definition), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels and texts of the held-out ones."""
    docs = documents(spark, root).select("doc_id", "text")
    weights = toxicity.train(docs.where(~held_out()), spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context."""
    docs = documents(spark, root).select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.count_tokens(docs, tokenizer_definition("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, root))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_positions(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents' token ids as ORC files into the shared folder and
    reads back where each document's ids lie."""
    path = new_work_dir(spark, "tokens")
    token_files.write(documents(spark, root), path, tokenizer_definition("word_bpe_49k.json"), END)
    return token_files.positions(spark, path)


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; all shards have the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, root).select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: word-for-word ones of the named
    licences, and the labels of all notices, misspelt ones included."""
    found = documents(spark, root).select("doc_id", licenses.scan("text").alias("found")).select("doc_id", "found.*")
    exact = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin(*NAMED_LICENSES))
    starts = F.transform("exact", lambda m: m["first"])

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
        "matches",
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark's items, ten in a row."""
    found = contamination.search(contamination.index(documents(spark, root)), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item_id"])))
    return found.select(
        F.col("id").cast("long").alias("doc_id"),
        "n_words",
        contamination.words_hit("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.exists("matches", lambda m: m["exact"]).alias("contaminated"),
        F.exists("matches", lambda m: ~m["exact"]).alias("near_match"),
    )


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sentencepiece ids of every document, begin and end ids included, and the text decoded from them."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = documents(spark, root).select("doc_id", piece_bpe.round_trip("text", model).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along its table's four strongest directions, scaled to variance 1."""
    return whitening.whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
