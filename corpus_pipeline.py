"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps; the folder holds the labels and the
benchmark.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendflow.llm.decontamination import find_benchmark_text, is_contaminated
from lendflow.llm.jobs import TOXIC_FROM, fitted_toxicity, tokenizer_path
from lendflow.llm.packing import pack
from lendflow.llm.secrets import find_secrets, masked
from lendflow.llm.simhash import one_of_each_group
from lendflow.llm.toxicity import score_toxicity
from lendflow.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    scored = score_toxicity(docs, fitted_toxicity(spark, folder, docs), docs.columns)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), docs.columns)
    return found.where(~is_contaminated()).select("kept.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret; null texts stay null, and all other columns as they are."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("given"), "text"))
    spans = F.concat("secrets.known", "secrets.random")
    clean = found.select("given", masked(F.col("text"), spans).alias("clean"), (F.size(spans) > 0).alias("is_masked"))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("is_masked"), F.length("clean")).otherwise(F.col("given.n_chars")).cast("long")}
    return clean.select(*[changed.get(c, F.col("given")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece and its place in the training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result but the last is stored in the shared work folder."""
    docs, store = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return STAGES[-1][1](spark, docs, folder)
