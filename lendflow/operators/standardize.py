"""Map free-text categories onto a fixed vocabulary.

A value's match key (lowercased, spaces, '-' and '_' removed) is looked up
among short codes first; otherwise the best partial-ratio category wins if
its score passes the threshold.  Scores are computed once per distinct key,
not once per row, and stored.  Spark knows the stored table's size, so it
broadcasts the scores while they are small and otherwise shuffles both sides,
splitting hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.functions.cleaning import match_key
from lendflow.functions.fuzzy import best_category
from lendflow.session import new_run_dir


@dataclass(frozen=True)
class Vocabulary:
    """Categories, short codes and the acceptance threshold of one column."""

    categories: tuple[str, ...]
    short_codes: Mapping[str, str]
    threshold: float
    inclusive: bool

    def accepts(self, score: Column) -> Column:
        return score >= self.threshold if self.inclusive else score > self.threshold

    def short_code(self, key: Column) -> Column:
        out = None
        for code, cat in self.short_codes.items():
            out = F.when(key == code, F.lit(cat)) if out is None else out.when(key == code, F.lit(cat))
        return out if out is not None else F.lit(None).cast("string")

    def needs_score(self, key: Column) -> Column:
        return (key != "") & ~key.isin(*self.short_codes.keys())


# Employment types: codes 'ft' and 'pt'; a fuzzy match must score above 70.
EMPLOYMENT_TYPES = Vocabulary(
    ("Full Time", "Part Time", "Contractor", "Self Employed"),
    {"ft": "Full Time", "pt": "Part Time"},
    70.0,
    inclusive=False,
)

# Loan types: codes 'cc', 'hl' and 'pl'; a fuzzy match must score 70 or more.
LOAN_TYPES = Vocabulary(
    ("Credit Card", "Home Loan", "Mortgage", "Personal Loan"),
    {"cc": "Credit Card", "hl": "Home Loan", "pl": "Personal Loan"},
    70.0,
    inclusive=True,
)


def key_scores(keys: DataFrame, key_col: str, vocab: Vocabulary) -> DataFrame:
    """Add the best category and its score to each row of a table of match keys.

    Empty keys and short codes get NULL for both.
    """
    key = F.col(key_col)
    best = best_category(key, vocab.categories)
    return keys.select(
        "*",
        F.when(vocab.needs_score(key), best["best_category"]).alias("best_category"),
        F.when(vocab.needs_score(key), best["best_score"]).alias("best_score"),
    )


def resolve(key: Column, best_cat: Column, best_score: Column, vocab: Vocabulary) -> Column:
    """The standard value: NULL for an empty key, a short code, else an accepted match."""
    return (
        F.when(key == "", F.lit(None).cast("string"))
        .when(key.isin(*vocab.short_codes.keys()), vocab.short_code(key))
        .when(vocab.accepts(best_score), best_cat)
    )


def standardize(df: DataFrame, column: str, vocab: Vocabulary) -> DataFrame:
    """Replace ``column`` with its standard category (or NULL)."""
    key_name = f"__{column}_key"
    keyed = df.withColumn(key_name, match_key(column))
    key = F.col(key_name)
    distinct_keys = keyed.select(key).where(vocab.needs_score(key)).distinct()
    store = new_run_dir(df.sparkSession, "category_scores")
    key_scores(distinct_keys, key_name, vocab).write.parquet(store)
    joined = keyed.join(df.sparkSession.read.parquet(store), key_name, "left")
    best_cat, best_score = F.col("best_category"), F.col("best_score")
    return joined.withColumn(column, resolve(key, best_cat, best_score, vocab)).select(*df.columns)


def match_audit(df: DataFrame, column: str, vocab: Vocabulary, domain: str) -> DataFrame:
    """One row per distinct raw value: rows, match key, best category and score, result.

    The table is grouped to distinct raw values first, so scoring runs once
    per distinct value.
    """
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.withColumn("match_key", match_key("raw_value"))
    return key_scores(keyed, "match_key", vocab).select(
        F.lit(domain).alias("domain"),
        "raw_value",
        F.col("rows").cast("bigint"),
        "match_key",
        "best_category",
        F.col("best_score").cast("double"),
        resolve(F.col("match_key"), F.col("best_category"), F.col("best_score"), vocab).alias("result"),
    )
