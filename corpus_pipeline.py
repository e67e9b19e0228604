"""Cleans a corpus of documents for training and encodes it.

Stages, in order: toxic documents go; one document of each group of near
duplicates stays; documents with passages of the benchmark go; the rest is
encoded. Each stage's result is written as Parquet and read by the next.

Every stage function takes the session, the documents that the stage before
kept, and the folder of the tables (``labels`` and ``benchmark`` are read from it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.llm import bpe, contamination, simhash, toxicity
from qualis.llm.components import connected
from qualis.llm.jobs import documents, tokenizer_definition
from qualis.session import checkpointed, new_work_dir

#: Rows that the encoding stage hands to Python at once, and bytes of words that each worker keeps.
BATCH, CACHE_BYTES = 1000, 24 << 20


def place() -> list[Column]:
    """Where a stage's row stands in the files that it reads: its identity, also if ids are repeated or missing."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from the labels table, doesn't hold to be toxic."""
    weights = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.score("text", weights) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts without words count as one group. Documents without an id stay. Rows
    are told apart by their place in the files that ``docs`` is read from, so
    one row of each group stays even if ids are repeated."""
    prints = checkpointed(docs.where("doc_id IS NOT NULL").select("doc_id", *place(), simhash.fingerprint("text").alias("node")))
    first = F.min(F.struct("doc_id", "_file", "_row")).alias("first")
    firsts = prints.groupBy("node").agg(first)
    groups = connected(simhash.links(firsts.select("node", F.col("node").alias("fingerprint"))))
    kept = firsts.join(groups, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("first").alias("first")).select("first.*")
    copies = prints.join(kept, ["_file", "_row"], "left_anti").select("_file", "_row")
    return docs.select("*", *place()).join(copies, ["_file", "_row"], "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of ten words from a benchmark item (or a
    whole item that is shorter). Proximity matches don't count. Each row is judged
    by its own text, also if it has no id or shares it with others."""
    key = F.concat_ws(" ", *place()).alias("_key")
    found = contamination.search(contamination.index(docs.select(key, "text"), id="_key"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = found.where(F.exists("matches", lambda m: m["exact"])).select(F.col("id").alias("_key"))
    return docs.select("*", key).join(hit, "_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids (``ids``, ``n_tokens``) in place of their texts,
    with the SHA-256 of the text decoded from them (``decoded_sha256``), which
    is that of the document's text if nothing was lost."""
    # Texts may be long; workers and their executor keep less of them at once.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
    definition = tokenizer_definition("byte_bpe_50k.json")
    ids = docs.select("doc_id", "lang", "source", bpe.encode("text", definition, CACHE_BYTES).alias("ids"))
    return ids.select("*", F.size("ids").alias("n_tokens"), F.sha2(bpe.decode("ids", definition), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs, folder = documents(spark, root), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
