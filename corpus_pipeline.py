"""Turn raw documents into packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a stored table, and all but the last return the same
columns. Rows with null or repeated ids are documents of their own, null texts stay null, and columns that a stage
doesn't know pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontaminate import remove_test_items
from reelstats.llm.packing import pack_documents
from reelstats.llm.quality import SAMPLE, learn_rules, text_statistics
from reelstats.llm.queries import KEEP_FROM, held_out
from reelstats.llm.simhash import near_duplicates
from reelstats.llm.storage import stored
from reelstats.llm.suffix_dedup import remove_repeated_bytes


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that rules learned from the table of labels score at 0.3 or more. Rules are learned from 20,000 labels of
    these documents at most; all documents are scored."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id") & F.col("quality").isin(0, 1))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    labels = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "labels")  # used twice
    labelled = docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    rules = learn_rules(text_statistics(labelled), labels)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return text_statistics(rows, "row").where(rules.score() >= KEEP_FROM).select("id.*")


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints are linked by differences of 3 bits or fewer."""
    key = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    groups = near_duplicates(rows, "key", shingle=3, bits=3)
    first = groups.where("key = component_id").select("key").distinct()
    # Rows with the same id and text are the same document.
    return rows.select("row", "key").dropDuplicates(["key"]).join(first, "key", "left_semi").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes or more that occur twice; characters are removed whole."""
    found = remove_repeated_bytes(_nested(docs), "row", length=200, whole_characters=True)
    return _with_text(docs, found, F.when(~F.col("row.no_text"), F.col("kept").cast("string")))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without what they share with benchmark items: ten words or more, a whole shorter item, or four fifths of one in
    stretches of five words or more."""
    found = remove_test_items(_nested(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row", length=10, coverage=0.8)
    return _with_text(docs, found, F.col("kept"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=0, capacity=2048)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_kind),
    ("repeats", without_repeats),
    ("test_items", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _nested(docs: DataFrame) -> DataFrame:
    """Text, and all other columns in the column row."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(F.struct(others.alias("others"), F.isnull("text").alias("no_text")).alias("row"), "text")


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """The columns of docs with a new text, and n_chars counted anew."""
    rows = found.select("row.others.*", text.alias("text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))
