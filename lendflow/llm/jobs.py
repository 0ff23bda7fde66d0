"""The operators applied to the corpus tables of one folder, a function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendflow.llm.chat_format import format_conversations, learned_text, read_turns
from lendflow.llm.decontamination import find_benchmark_text, is_contaminated
from lendflow.llm.html_text import extract_main_text
from lendflow.llm.packing import pack
from lendflow.llm.prefix_tree import prefix_tree
from lendflow.llm.quality import judge_quality
from lendflow.llm.ranked_search import rank_documents
from lendflow.llm.secrets import find_secrets, listed
from lendflow.llm.sharding import assign_shards
from lendflow.llm.simhash import near_duplicates
from lendflow.llm.substring_dedup import remove_repeated_windows
from lendflow.llm.token_counts import count_tokens
from lendflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXIC_FROM = 0.7
SHARDS = [f"shard-{i:03}" for i in range(128)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id and text."""
    docs = _table(spark, folder, "documents")
    placed = assign_shards(docs, [docs["doc_id"], docs["text"]], SHARDS)
    return placed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "placement.*")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept of each document once windows of 50 words that an earlier document has are gone."""
    kept = remove_repeated_windows(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of each document."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_path()).select("kept.doc_id", "n_words", "n_tokens")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the training sequences."""
    return pack(_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select("kept.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows in each document."""
    found = find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "kept.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts and digests of the known shapes, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    known, random = F.col("secrets.known"), F.col("secrets.random")
    count = lambda kind: F.size(F.filter(known, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.concat(known, random)).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document; texts labelled good are the trusted ones."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formatted conversations, described by what can be read back from them."""
    talks = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def shared_beginnings(talks: DataFrame) -> DataFrame:
    """The tree of turns that conversations (`conv_id`, `turns`) share from their start, with a digest of those that end at each node."""
    tree, ends = prefix_tree(talks)
    # A digest of many ids needs them in one place: 8 bytes for each conversation that equals others.
    ended = ends.groupBy("node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("conv_id")), ","), 256).alias("ends_sha256"))
    return tree.join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents most like each benchmark item."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out(doc_id: Column) -> Column:
    """A third of the documents is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fitted_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    labels = _table(spark, folder, "labels")
    return fit_toxicity(docs, labels.where(~_held_out(labels["doc_id"])))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, fitted_toxicity(spark, folder, docs))
    return scored.select("kept.doc_id", _held_out(F.col("kept.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
