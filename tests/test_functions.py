"""Column cleaning edge cases and the fuzzy scorer against a brute-force definition."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.functions import cleaning as C
from lendflow.functions.fuzzy import partial_ratio
from lendflow.operators.standardize import EMPLOYMENT_TYPES, LOAN_TYPES, standardize


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_dollars(spark):
    vals = ["$45,000", "45,000", "45000", " 45000 ", "-$1,200", "$1,234,567", "$1,234.50", "abc", None, "", "12%"]
    assert _one(spark, C.whole_dollars, vals) == [45000, 45000, 45000, 45000, -1200, 1234567, None, None, None,
                                                  None, None]


def test_number_or_null(spark):
    vals = ["$1,234.50", " 18804.21 ", "1e3", "-1,649.21", "0.35", None, "nan", "NULL", "", "12%", "(500)",
            "12d", "inf"]
    assert _one(spark, C.number_or_null, vals) == [1234.5, 18804.21, 1000.0, -1649.21, 0.35, None, None, None,
                                                   None, None, None, None, None]
    assert _one(spark, C.number_unparsed, vals)[-4:] == [True, True, True, True]


def test_round_tenth_half_even(spark):
    vals = [62.400000000000006, 35.99999999999999, 0.25, 123.60000000000001, None]
    assert _one(spark, C.round_tenth_half_even, vals, "double") == [62.4, 36.0, 0.2, 123.6, None]


def test_text_rules(spark):
    assert _one(spark, C.lower_trim, [" Married ", "\tMarried"]) == ["married", "\tmarried"]
    assert _one(spark, C.trim_spaces, [" REF01 "]) == ["REF01"]
    assert _one(spark, C.separators_to_spaces, ["Self-Employed", "_FULL_TIME_", "a_-b"]) == \
        ["self employed", "full time", "a  b"]
    assert _one(spark, C.match_key, ["FULL_TIME", "Full-time", " Full Time", None]) == \
        ["fulltime", "fulltime", "fulltime", ""]
    assert _one(spark, C.binary_flag, [1, 0, 2, None], "int") == [True, False, False, False]
    def bucket(c):
        return C.keyword_bucket(c, ("personal", "mortgage", "auto"))

    assert _one(spark, bucket, ["Personal Loan", "Auto Mortgage", "AUTO loan", " Home Loan", None]) == \
        ["personal", "mortgage", "auto", "home loan", None]


def test_standard_categories(spark):
    emp = ["FT", "p-t", None, "", "-_ ", "FULL_TIME", "part-time", "Contract", "Self Emp", "time", "Unemployed",
           "Retired", "elfxxmxloy"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(emp)], "i int, employment_type string")
    got = [r[0] for r in standardize(df, "employment_type", EMPLOYMENT_TYPES).orderBy("i").select(
        "employment_type").collect()]
    assert got == ["Full Time", "Part Time", None, None, None, "Full Time", "Part Time", "Contractor",
                   "Self Employed", "Full Time", "Self Employed", None, None]
    loans = ["CC", "HL", "PL", "CreditCard", "home_loan", "MORTGAGE", "personal", "Auto Loan", "Car Loan",
             "crexitcard"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(loans)], "i int, loan_type string")
    got = [r[0] for r in standardize(df, "loan_type", LOAN_TYPES).orderBy("i").select("loan_type").collect()]
    assert got == ["Credit Card", "Home Loan", "Personal Loan", "Credit Card", "Home Loan", "Mortgage",
                   "Personal Loan", None, "Personal Loan", "Credit Card"]


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def brute_partial_ratio(a: str, b: str) -> float:
    def oriented(s, t):
        m, n = len(s), len(t)
        windows = [t[i:i + m] for i in range(0, n - m + 1)] + [t[:k] for k in range(1, m)] + \
                  [t[n - k:] for k in range(1, m)]
        return max(200.0 * _lcs(s, w) / (m + len(w)) for w in windows)

    if len(a) < len(b):
        return oriented(a, b)
    if len(a) > len(b):
        return oriented(b, a)
    return max(oriented(a, b), oriented(b, a))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text("abcAB é", min_size=1, max_size=9), st.text("abcAB é", min_size=1, max_size=9)),
                min_size=1, max_size=25))
def test_partial_ratio_matches_definition(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(partial_ratio(F.col("a"), F.col("b")).alias("s")).collect()
    for (a, b), row in zip(pairs, got):
        assert abs(row["s"] - brute_partial_ratio(a, b)) < 1e-9, (a, b)
