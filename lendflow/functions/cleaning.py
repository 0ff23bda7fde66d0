"""Value-cleaning column expressions for raw loan feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing number in the financial feed (besides NULL,
# the empty string and white space).
MISSING_NUMBER_TOKENS = ("nan", "NaN", "NULL", "null", "n/a", "N/A", "NA", "None")

# Text that a CSV reader treats as a missing cell.
MISSING_CSV_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

_WHOLE_NUMBER = r"^\s*(-?[0-9]+)\s*$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_money(c: Column | str) -> Column:
    """Remove every dollar sign and thousands separator."""
    return F.translate(_col(c), "$,", "")


def whole_dollars(c: Column | str) -> Column:
    """Money text to a whole number of dollars, or NULL when it is not one.

    ``$45,000``, ``45,000`` and `` 45000 `` give 45000; cents, letters,
    percentages, NULL and the empty string give NULL.
    """
    s = strip_money(c)
    return F.when(s.rlike(_WHOLE_NUMBER), F.regexp_extract(s, _WHOLE_NUMBER, 1).try_cast("bigint"))


def whole_dollars_unparsed(c: Column | str) -> Column:
    """True where a non-NULL money text does not parse as whole dollars."""
    return _col(c).isNotNull() & whole_dollars(c).isNull()


def decimal_text(c: Column | str) -> Column:
    """Text after money stripping and trimming of surrounding white space."""
    return F.regexp_replace(strip_money(c), r"^\s+|\s+$", "")


def is_missing_number(c: Column | str) -> Column:
    """True for NULL, blank text and the usual not-a-number tokens."""
    t = decimal_text(c)
    return _col(c).isNull() | (t == "") | t.isin(*MISSING_NUMBER_TOKENS)


def number_or_null(c: Column | str) -> Column:
    """Amount or ratio text to a finite double; anything unparseable is NULL."""
    t = decimal_text(c)
    value = t.try_cast("double")
    return F.when(
        ~is_missing_number(c) & t.rlike(_DECIMAL_NUMBER) & ~F.isnan(value) & (F.abs(value) < float("inf")),
        value,
    )


def missing_text(t: Column) -> Column:
    """True for stripped text that counts as a missing number (NULL, empty, a token)."""
    return t.isNull() | (t == "") | t.isin(*MISSING_NUMBER_TOKENS)


def parse_decimal_text(t: Column) -> Column:
    """Stripped decimal text to a finite double; NULL when missing or unparseable."""
    value = F.when(~missing_text(t) & t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def number_unparsed(c: Column | str) -> Column:
    """True where the text is neither missing nor a finite decimal number."""
    return ~is_missing_number(c) & number_or_null(c).isNull()


def round_tenth_half_even(c: Column | str) -> Column:
    """Round to one decimal, ties to even as judged on the double x*10.

    ``rint`` rounds half to even, so 0.25 gives 0.2 and floating noise such
    as 123.60000000000001 gives 123.6.
    """
    return F.rint(_col(c) * 10) / 10


def trim_spaces(c: Column | str) -> Column:
    """Trim U+0020 spaces only; tabs survive."""
    return F.trim(_col(c))


def lower_trim(c: Column | str) -> Column:
    """Trim spaces and lowercase."""
    return F.lower(F.trim(_col(c)))


def separators_to_spaces(c: Column | str) -> Column:
    """Each '_' and '-' becomes a space, then trim and lowercase; runs stay."""
    return F.lower(F.trim(F.translate(_col(c), "_-", "  ")))


def binary_flag(c: Column | str) -> Column:
    """True only where the value is 1; NULL and every other value are false."""
    return _col(c).eqNullSafe(F.lit(1))


def keyword_bucket(c: Column | str, keywords: Iterable[str]) -> Column:
    """The first keyword contained in the lowercased value, else lower_trim."""
    lowered = F.lower(_col(c))
    out = None
    for k in keywords:
        out = F.when(lowered.contains(k), F.lit(k)) if out is None else out.when(lowered.contains(k), F.lit(k))
    return lower_trim(c) if out is None else out.otherwise(lower_trim(c))


def match_key(c: Column | str) -> Column:
    """Lowercase and delete spaces, '-' and '_'; NULL becomes the empty string."""
    return F.translate(F.lower(F.coalesce(_col(c), F.lit(""))), " -_", "")


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space (spaces, tabs, breaks)."""
    return _col(c).rlike(r"^\s*$")


def present_names(named: dict) -> Column:
    """Array of the names whose condition is true, in order (empty when none is).

    Built with ``concat_ws`` and ``split`` rather than an array filter so it
    stays inside generated code.  Names must not contain commas.
    """
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in named.items()])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
