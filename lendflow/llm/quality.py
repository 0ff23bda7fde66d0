"""Quality rules: counts that describe a text, and how much more it resembles trusted texts than the corpus.

The resemblance is the log-likelihood ratio of its words and word pairs, hashed into buckets, under the
trusted and the raw bucket frequencies, divided by their number.  Every text is kept or not by the
same threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from lendflow.llm.secrets import let

BUCKETS = 1 << 14
LEAST_RATIO = -0.25
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_window_words(tokens: Column, size: int = 5) -> Column:
    """Words in windows of `size` words that the text has twice or more, the first included."""
    at = F.sequence(F.lit(0), F.size(tokens) - size)
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]))

    def repeated(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        places = let(ordered, lambda s: F.array_sort(F.filter(
            F.transform(s, lambda x, i: F.when(same(s, i, i - 1) | same(s, i, i + 1), x["at"])), lambda x: x.isNotNull())))
        covered = lambda acc, x: F.struct((acc["n"] + F.least(F.lit(size), x + size - acc["end"])).alias("n"), (x + size).alias("end"))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), covered, lambda acc: acc["n"])

    counted = let(hashes, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(repeated(x)))
    return F.when(F.size(tokens) < size, 0).otherwise(counted)


def describe(text: Column, tokens: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    return {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.length(text) - F.length(plain),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_window_words(tokens),
    }


def grams(text: Column) -> Column:
    """Buckets of the text's tokens (runs of letters and digits, or of other marks) and of neighbouring pairs."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(BUCKETS)).cast("int")
    return let(tokens, lambda t: F.flatten(F.transform(t, lambda x, i: F.array(bucket(x), bucket(x, F.coalesce(F.get(t, i + 1), F.lit("")))))))


def bucket_counts(texts: DataFrame) -> list[int]:
    """How often each bucket occurs in all `text`s."""
    counts, found = [0] * BUCKETS, texts.select(F.explode(grams(F.coalesce("text", F.lit("")))).alias("bucket")).groupBy("bucket").count()
    for bucket, count in found.collect():
        counts[bucket] = count
    return counts


def ratios(docs: DataFrame, trusted: DataFrame, trusted_texts: int | None) -> list[float]:
    """For each bucket log(trusted share / raw share), from all documents and the trusted ones."""
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    if trusted_texts is not None:
        ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_texts))
    texts = docs.select("doc_id", "text")
    good, raw = bucket_counts(texts.join(ids, "doc_id", "left_semi")), bucket_counts(texts)
    total_good, total_raw = sum(good), sum(raw) + BUCKETS
    shares = [(b + 1) / total_raw for b in raw]
    # With few trusted texts the trusted shares stay close to the raw ones.
    return [round(math.log((a + BUCKETS * share) / (total_good + BUCKETS) / share), 5) for a, share in zip(good, shares)]


def judge_quality(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO, trusted_texts: int | None = 20_000) -> DataFrame:
    """`doc_id`, the counts of `describe`, `base_failed`, `ratio` and `kept` of every document.

    Texts with fewer than ten words, or with over a fifth of their words in repeated windows, fail the
    base rules.  The others are kept if their ratio is at least `least_ratio`.  Null texts count as
    empty, and repeated rows each count and give a row.  Texts are read whole, however long.

    `trusted` holds doc_ids of texts known to be good; without any, all ratios are about 0.  At most
    `trusted_texts` of them, chosen by a hash of the id, are learned from; None takes all, at the price of one
    shuffle of the documents.
    """
    weights = F.split(F.lit(",".join(map(str, ratios(docs, trusted, trusted_texts)))), ",").cast("array<double>")
    given = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    score = let(grams(F.col("text")), lambda x: F.aggregate(
        x, F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket)) / F.greatest(F.size(x), F.lit(1)))
    counted = given.withColumn("tokens", words(F.col("text"))).select(
        "doc_id", *[v.cast("long").alias(k) for k, v in describe(F.col("text"), F.col("tokens")).items()], score.alias("ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))
