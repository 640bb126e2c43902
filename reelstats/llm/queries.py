"""The operators as queries over a folder of tables, each giving one digest row per document, vector or piece."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.conversations import repair_conversations
from reelstats.llm.decontaminate import remove_test_items
from reelstats.llm.licences import file_licences
from reelstats.llm.main_text import page_texts
from reelstats.llm.nearest import nearest_neighbours
from reelstats.llm.packing import pack_documents
from reelstats.llm.passage_dedup import remove_repeated_passages
from reelstats.llm.quality import learn_rules, text_statistics
from reelstats.llm.shards import assign_shards
from reelstats.llm.simhash import near_duplicates
from reelstats.llm.storage import new_folder, stored
from reelstats.llm.suffix_dedup import remove_repeated_bytes
from reelstats.llm.token_files import read_token_files, write_token_files
from reelstats.llm.whitening import whiten

#: Documents with at least this quality score are kept.
KEEP_FROM = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without its passages of 35 words or more that repeat anywhere."""
    found = remove_repeated_passages(_table(spark, sf_dir, "documents"), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without its strings of 200 bytes or more that repeat anywhere."""
    found = remove_repeated_bytes(_table(spark, sf_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of three-word shingles for each document, and its group of documents within 3 bits of each other."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, bits=3)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which words of each document stand in runs of ten words or more of benchmark items, and in which items."""
    found = remove_test_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), length=10)
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    digest = F.sha2(names, 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document's ids are, with a checksum."""
    folder = new_folder(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=2)
    found = read_token_files(spark, folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0, capacity=2048)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = assign_shards(_table(spark, sf_dir, "documents"), shards=16)
    same = [F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")]
    return found.select("doc_id", "size", "text_crc32", *same)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document has quality label 1, learned from the labels of four fifths of the ids."""
    statistics = stored(text_statistics(_table(spark, sf_dir, "documents")), "statistics")
    labels = _table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    score = learn_rules(statistics, labels).score()
    found = statistics.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def held_out(id_col: str) -> Column:
    """Whether labels of this id are kept from learning."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def page_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence of each web page: from a notice on it, or from the nearest page that speaks for a directory above."""
    path = F.regexp_replace(F.regexp_replace("url", r"[?#].*$", ""), r"^\w+://", "")
    hidden = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(F.regexp_replace(hidden, r"(?i)</?(p|div|br|li|h\d|tr|article|footer|header|section|title|pre)\b[^>]*>", "\n"), r"<[^>]*>", " ")
    pages = _table(spark, sf_dir, "pages").select("page_id", path.alias("path"), text.alias("text"))
    return pages.select("page_id", "path").join(file_licences(pages), "path", "left").select("page_id", "path", "licence", "score", "origin")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page, without menus, notices, adverts and readers' comments."""
    return page_texts(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's first 32 whitened components."""
    return whiten(_table(spark, sf_dir, "embeddings"), components=32)


def conversation_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each of these conversations; those without turns have neither."""
    found = conversations.join(repair_conversations(turns), "conv_id", "left")
    return found.na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
