"""Partial-ratio similarity as a native Spark expression.

The score of two strings compares the shorter one, ``s`` of length ``m``,
with every window of the longer one ``t``: each substring of length ``m``
plus each shorter prefix and suffix.  A window ``w`` scores
``200 * LCS(s, w) / (m + len(w))`` where LCS is the length of the longest
common subsequence; the score is the best window.  Equal lengths take the
better direction.  Comparison is case-sensitive.

LCS uses the bit-vector recurrence of Hyyrö (2004) inside ``aggregate``:
start from ``v = 2^m - 1``; for each window character with position bits
``p`` in ``s``, ``v = ((v + (v & p)) | (v - (v & p))) & (2^m - 1)``; then
``LCS = m - popcount(v)``.  This needs ``m <= 62``, which holds because the
shorter string is never longer than a category name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CATEGORY_LENGTH = 62


def _bit(i: Column) -> Column:
    """2^i as a long, for a column i."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), i)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _chars(s: Column, n: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(s, i, 1))


def _oriented_ratio(s: Column, t: Column) -> Column:
    """Best window score of ``s`` (the shorter, non-empty) inside ``t``."""
    m = F.length(s)
    n = F.length(t)
    zero = F.lit(0).cast("long")

    def with_chars(s_chars: Column) -> Column:
        # Position bits in s of every character of t, computed once per pair.
        masks = F.transform(
            _chars(t, n),
            lambda ch: F.aggregate(
                F.sequence(F.lit(0), m - 1),
                zero,
                lambda acc, i: acc.bitwiseOR(F.when(F.element_at(s_chars, i + 1) == ch, _bit(i)).otherwise(zero)),
            ),
        )
        return _let(masks, with_masks)

    def with_masks(t_masks: Column) -> Column:
        full = _bit(m) - 1

        def window_score(j: Column) -> Column:
            start = F.greatest(j, F.lit(1))
            width = F.least(n, j + m - 1) - start + 1
            v = F.aggregate(
                F.slice(t_masks, start, width),
                full,
                lambda acc, p: (acc + acc.bitwiseAND(p)).bitwiseOR(acc - acc.bitwiseAND(p)).bitwiseAND(full),
            )
            return F.lit(200.0) * (m - F.bit_count(v)) / (m + width)

        return F.array_max(F.transform(F.sequence(2 - m, n), window_score))

    return _let(_chars(s, m), with_chars)


def partial_ratio(a: Column, b: Column) -> Column:
    """Partial-ratio score of two non-empty strings, 0..100."""
    la, lb = F.length(a), F.length(b)
    shorter = F.when(la <= lb, a).otherwise(b)
    longer = F.when(la <= lb, b).otherwise(a)
    return _let(
        _oriented_ratio(shorter, longer),
        lambda r: F.when(la == lb, F.greatest(r, _oriented_ratio(b, a))).otherwise(r),
    )


def best_category(key: Column, categories: Sequence[str]) -> Column:
    """Struct(best_category, best_score) of a non-empty key; ties go to the earlier category."""
    for c in categories:
        if not c or len(c) > MAX_CATEGORY_LENGTH:
            raise ValueError(f"category must have 1..{MAX_CATEGORY_LENGTH} characters: {c!r}")
    cats = F.array(*[F.lit(c) for c in categories])
    scores = F.transform(cats, lambda c: partial_ratio(key, c))

    def pick(sc: Column) -> Column:
        best = F.array_max(sc)
        return F.struct(
            F.element_at(cats, F.array_position(sc, best).cast("int")).alias("best_category"),
            best.alias("best_score"),
        )

    return _let(scores, pick)
