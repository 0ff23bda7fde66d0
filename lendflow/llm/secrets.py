"""Secrets in texts: known shapes by pattern, and further strings that look random.

A candidate is a long string with letters.  Its alphabet is inferred, and three tests ask
whether it could be a uniformly random string over it: a chi-squared test of the symbol counts, the
number of runs in the upper and lower half of the alphabet, and the correlation of neighbours.
Without digits it may be a long word, so a fourth test asks whether letters common in words prevail.
Strings that fail are dismissed as ordinary text.  The rest are still reported only if ordinary text
would hardly look like them: its letters are mostly common ones, and digits seldom stand right beside
letters in it.  How small a p-value must be is set for each class of lengths, with and without digits:
at most a given share of the strings dismissed there may be random after all, and at most a given
share of those reported may be ordinary text.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, functions as F

#: Kind, pattern, group whose length counts, least length of it.
KNOWN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from narrow to wide; the first that holds all characters is taken.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER.lower(), UPPER, DIGITS + UPPER.lower(), DIGITS + UPPER,
             UPPER + UPPER.lower(), UPPER + UPPER.lower() + "+/", UPPER + UPPER.lower() + "-_", UPPER + UPPER.lower() + DIGITS,
             UPPER + UPPER.lower() + DIGITS + "+/", UPPER + UPPER.lower() + DIGITS + "-_"]
#: Letters that make up most of a word, and those that are rare in words, in languages with Latin script.
COMMON, RARE = "aeinorst", "bfgjkpqvwxyz"
LENGTH_CLASSES = (32, 48, 64, 128)
#: Largest expected share of random strings among those dismissed, and of ordinary text among those reported.
FALSE_SHARE, FALSE_REPORTS = 0.05, 0.2
#: Shares of COMMON and RARE among the letters of ordinary text, and places per character where a digit adjoins a letter.
ORDINARY_COMMON, ORDINARY_RARE, ORDINARY_SWITCHES = 0.63, 0.15, 0.1
#: p-values are counted in steps of a tenth of a power of ten, down to 10^-STEPS/10.
STEPS = 300


def let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine) -> Column:
    """The combination of all values up to each place, in as many rounds as the array's length has binary digits."""
    reaches = F.filter(F.lit([1 << k for k in range(31)]), lambda reach: reach < F.size(values))
    return F.aggregate(reaches, values, lambda got, reach: F.transform(
        got, lambda x, i: F.when(i >= reach, combine(x, F.get(got, i - reach))).otherwise(x)))


def find(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as start, end (code points) and text."""
    def placed(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(matches, lambda match, i: F.length(match) + F.length(F.get(gaps, i)))
        return let(lengths, lambda all_lengths: let(running(all_lengths, lambda x, y: x + y), lambda ends: F.transform(
            matches, lambda match, i: F.struct(
                (F.get(ends, i) - F.length(match)).alias("start"), F.get(ends, i).alias("end"), match.alias("text")))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(matches, gaps))
    ).otherwise(F.array().cast("array<struct<start:int,end:int,text:string>>")))


def known_secrets(text: Column) -> list[Column]:
    """For each kind an array of kind, start and end."""
    def of(kind, pattern, group, least):
        long = lambda x: F.length(F.regexp_extract(x["text"], pattern, group)) >= least
        # A shorter run can't hold a longer one, so only assignments need the loose pattern.
        tight = pattern if group else f"{pattern[:-1]}{{{least - (4 if kind == 'access' else 0)},}}"
        return F.transform(F.filter(find(text, tight), long), lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return [of(*x) for x in KNOWN]


def _tail(z: Column) -> Column:
    """Probability of a normal value beyond |z| on either side, within a few per cent."""
    z = F.abs(z)
    return F.least(F.lit(1.0), F.exp(-0.717 * z - 0.416 * z * z))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _common_letters(text: Column, common: float, rare: float) -> Column:
    """How many standard deviations more common than rare letters it holds than text with these shares of both."""
    count = lambda letters: F.length(text) - F.length(_without(text, letters + letters.upper()))
    n = F.greatest(count(UPPER.lower()), F.lit(1)).cast("double")
    return (count(COMMON) - count(RARE) - n * (common - rare)) / F.sqrt(n * (common + rare - (common - rare) ** 2))


def _wordlike(text: Column) -> Column:
    """Probability that random letters hold so many common and so few rare ones."""
    return _tail(F.greatest(_common_letters(text, len(COMMON) / 26, len(RARE) / 26), F.lit(0.0)))


def ordinariness(text: Column) -> Column:
    """p-value: small if ordinary text would hardly hold such letters, and digits so mixed with them."""
    letters = -_common_letters(text, ORDINARY_COMMON, ORDINARY_RARE)
    switches = F.size(F.split(text, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) - 1
    expected = F.length(text) * ORDINARY_SWITCHES
    mixed = (letters + (switches - expected) / F.sqrt(expected)) / 2**0.5
    return _tail(F.greatest(F.when(_has_digit(text), mixed).otherwise(letters), F.lit(0.0)))


def _has_digit(text: Column) -> Column:
    return _without(text, DIGITS) != text


def randomness(text: Column) -> Column:
    """p-value of the battery: small if the string is no uniform draw from its alphabet."""
    alphabet = F.coalesce(*[F.when(_without(text, x) == "", F.lit(x)) for x in ALPHABETS], F.lit(ALPHABETS[-2] + "-_"))

    def tests(letters: Column) -> Column:
        m, n = F.length(letters).cast("double"), F.length(text).cast("double")
        squares = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda total, c: total + F.pow(
            (F.length(text) - F.length(F.replace(text, c, F.lit("")))).cast("double"), F.lit(2.0)))
        chi = squares * m / n - n
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (m - 1), F.lit(1 / 3)) - (1 - 2 / (9 * (m - 1)))) / F.sqrt(2 / (9 * (m - 1)))
        middle = (m - 1) / 2

        def step(acc, c):
            x = F.instr(letters, c) - 1 - middle
            turned = F.when(acc["last"].isNull() | (acc["last"] * x > 0), 0.0).otherwise(1.0)
            return F.struct(x.alias("last"), (acc["runs"] + turned).alias("runs"),
                            (acc["product"] + F.coalesce(acc["last"] * x, F.lit(0.0))).alias("product"))

        walk = F.aggregate(F.split(text, ""), F.struct(
            F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("product")), step)
        ranked = lambda x: F.array(
            _tail(F.greatest(uniform, F.lit(0.0))),
            _tail((x["runs"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)),
            _tail(x["product"] / ((m * m - 1) / 12 * F.sqrt(n - 1))))
        least = lambda x: F.when(_has_digit(text), 3 * F.array_min(ranked(x))).otherwise(4 * F.least(F.array_min(ranked(x)), _wordlike(text)))
        return let(walk, lambda x: F.least(F.lit(1.0), least(x)))

    return let(alphabet, tests)


def _class_of(text: Column) -> Column:
    """Class of lengths; strings without digits have classes of their own after the others."""
    return sum((F.length(text) >= x).cast("int") for x in LENGTH_CLASSES) + F.when(_has_digit(text), 0).otherwise(len(LENGTH_CLASSES) + 1)


def _step_of(p: Column) -> Column:
    return F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))).cast("int"))


def rejection_steps(counts: list[tuple[int, int, int]], share: float = FALSE_SHARE) -> list[int]:
    """For each class the smallest step (-10 log10 p, rounded down) at which strings are rejected.

    counts: class, step and number of strings.  Step by step from the smallest p-values, the largest
    p-value whose expected false rejections stay below `share` of all rejections.
    """
    by = defaultdict(dict)
    for of, step, n in counts:
        by[of][step] = n
    out = []
    for k in range(2 * len(LENGTH_CLASSES) + 2):
        total, seen, least = sum(by[k].values()), 0, STEPS + 1
        for step in sorted(by[k], reverse=True):
            seen += by[k][step]
            if total * 10 ** (-step / 10) <= share * seen:
                least = step
        out.append(least)
    return out


def replaced(text: Column, spans: Column, filler) -> Column:
    """The text with filler(length) in place of every span, or group of overlapping spans.

    Pieces are cut from four bytes a character, so that a cut costs the same wherever it lies.
    """
    mark = F.unhex(F.lit("0000FEFF"))
    cut = lambda wide, start, end: F.decode(F.concat(mark, F.substring(wide, 4 * start + 1, 4 * (end - start))), "UTF-32")

    def parts(ordered: Column, reached: Column, wide: Column) -> Column:
        before = lambda i: F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
        pieces = F.transform(ordered, lambda x, i: F.when(
            # Spans that touch or overlap an earlier one add to its filler.
            (i > 0) & (x["start"] < before(i)), filler(F.greatest(x["end"] - before(i), F.lit(0)), F.lit(False))
        ).otherwise(F.concat(cut(wide, before(i), x["start"]), filler(x["end"] - x["start"], F.lit(True)))))
        return F.concat(F.array_join(pieces, ""), cut(wide, F.element_at(reached, -1), F.length(text)))

    def whole(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda x: x["end"]), lambda x, y: F.greatest(x, y))
        return let(reached, lambda ends: let(F.encode(text, "UTF-32"), lambda wide: parts(ordered, ends, wide)))

    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    return F.when(F.size(spans) > 0, let(ordered, whole)).otherwise(text)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else keeps its position."""
    return replaced(text, spans, lambda length, _: F.repeat(F.lit(" "), length))


def find_secrets(docs: DataFrame, share: float = FALSE_SHARE, false_reports: float = FALSE_REPORTS) -> DataFrame:
    """The rows with `secrets`: `known` and `random`, arrays of kind, start and end (code points, end exclusive).

    Strings of a known shape are always reported.  Random strings are looked for in what they leave.  Null and empty
    texts have none; repeated rows are judged alike.  Time grows in proportion to a text's length and, but for a
    logarithm, its matches.  The p-values of all candidates of all texts set the thresholds; only their counts by class
    and step reach the driver.  `share` bounds the random strings among those dismissed, `false_reports` the
    ordinary ones among those reported.  An existing column named `secrets` is replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rest = let(F.concat(*known_secrets(text)), lambda spans: _blanked(text, spans))
    candidates = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(CANDIDATE), F.lit(0))).alias("found"))
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("test"), _step_of(test(F.col("found"))).alias("step"))
                                for name, test in (("random", randomness), ("ordinary", ordinariness))]))
    counts = candidates.select(_class_of(F.col("found")).alias("k"), steps.alias("of")).groupBy("of.test", "k", "of.step").count().collect()
    limits = {name: rejection_steps([tuple(x)[1:] for x in counts if x["test"] == name], bound)
              for name, bound in (("random", share), ("ordinary", false_reports))}
    rejected = lambda test, name, x: _step_of(test(x)) >= F.get(F.lit(limits[name]), _class_of(x))

    known = docs.withColumn("secrets", let(F.concat(*known_secrets(text)), lambda spans: F.struct(
        spans.alias("known"), let(_blanked(text, spans), lambda rest: find(rest, CANDIDATE)).alias("random"))))
    random = F.transform(
        F.filter("secrets.random", lambda x: rejected(ordinariness, "ordinary", x["text"]) & ~rejected(randomness, "random", x["text"])),
        lambda x: F.struct(F.lit("random").alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return known.withColumn("secrets", F.struct(F.col("secrets.known").alias("known"), random.alias("random")))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then by kind in the order of KNOWN."""
    order = F.array(*[F.lit(x[0]) for x in KNOWN], F.lit("random"))
    ranked = F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced."""
    return replaced(text, spans, lambda _, is_first: F.when(is_first, F.lit(mask)).otherwise(""))
