"""The main text of web pages, found with a template that each site's own pages reveal.

A page is read into elements, each named by the path of elements around it.  How often an element
occurs on each page of a site is its occurrence vector; elements with equal vectors form a class, and
those of frequent classes that occur once a page are the site's template, nested by their paths.  The
template's regions are judged over all pages: one that holds the articles is the main one, and regions
made of links or with the same text everywhere are furniture, like elements whose name or class says so.
What stands in the remaining slots of the main region is the page's text.

Words never belong to the template: a site full of copies of one article would lose it.  Sites with few
pages share one template.
"""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendflow.llm.text import cut_lineage, text_slices
from lendflow.session import new_run_dir

#: Sites with fewer pages than this learn their template together.
LEAST_PAGES = 8

#: Text nested deeper than this belongs to the element at this depth, so that broken pages with endless nesting stay cheap.
DEEPEST = 256

#: A quoted value may hold ">"; without a second quote nearby the tag ends at the first one.
TAG = re.compile(r"""<!--.*?-->|(<!--)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)((?:[^"'>]|"[^"]{0,9999}+"|'[^']{0,9999}+')*+|[^>]*+)>""", re.S)
NAMING = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is no markup, and elements without content.
RAW = set("script style title textarea iframe noscript noembed noframes xmp".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others start and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
             "img".split())
FURNITURE = set("nav aside footer form button select option dialog menu svg template object video audio canvas head".split())
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split())
MAIN = ("article", "main")
#: An element ends when one of these starts inside it, unless an element of the second set lies between.
ENDED_BY_LIKE = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                 "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}


class Element(NamedTuple):
    """`parent` is a place in the page's list of elements; `furniture` holds for all elements inside too."""

    path: str
    parent: int
    furniture: bool
    link: bool
    main: bool


class Run(NamedTuple):
    """Text between two tags: its innermost element and the number of its block."""

    element: int
    block: int
    text: str


def read_page(page: str) -> tuple[list[Element], list[Run]]:
    """All elements that hold blocks or links, and all runs of text outside scripts, styles and the like."""
    elements, runs = [Element("", -1, False, False, False)], []
    stack, block, at, last = [("", 0)], 0, 0, page.rfind(">") + 1

    def close(names: set, within: set | None = None) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if within is not None and stack[depth][0] in within:
                return

    def add(text: str) -> None:
        if text:
            runs.append(Run(stack[-1][1], block, text))

    while at < last and (found := TAG.search(page, at, last)):
        add(page[at : found.start()])
        unclosed, ending, name, naming = found.groups(default="")
        # A comment without end hides the rest.
        at, name = len(page) if unclosed else found.end(), name.lower()
        if not name:
            continue
        block += name not in INLINE and name != "br"
        if name == "br":
            add(" ")
        elif ending:
            close({name})
        elif name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and name not in ("html", "body") and (name == "a" or name not in INLINE) and len(stack) < DEEPEST:
            if name == "a":
                close({"a"}, {x for x, _ in stack} - {"a"})
            else:
                # A paragraph ends where another block starts.
                close({"p"}, {x for x, _ in stack} - {"p", "a"})
                close(*ENDED_BY_LIKE.get(name, (set(), set())))
            given = {k.lower(): v.strip("\"'").lower() for k, v in NAMING.findall(naming)} if "=" in naming else {}
            parent = stack[-1][1]
            above = elements[parent]
            main = name in MAIN or given.get("role") == "main"
            words = set(re.findall(r"[a-z]+", " ".join(given.values())))
            # An article's own header holds its title.
            furniture = above.furniture or name in FURNITURE or not main and bool(words & FURNITURE_WORDS) or name == "header" and not above.main
            label = name + "".join(f" {k}={re.sub('[0-9]+', '', v)}" for k, v in sorted(given.items()))
            elements.append(Element(f"{above.path}/{label}", parent, furniture, above.link or name == "a", above.main or main))
            stack.append((name, len(elements) - 1))
    add(page[at:].partition("<!--")[0])
    return elements, runs


def describe_elements(page: str) -> list[dict]:
    """For each path outside known furniture: its occurrences, characters of text, those in links, and a checksum of the text."""
    elements, runs = read_page(page)
    found: dict[str, dict] = {}
    for x in elements:
        if not x.furniture:
            found.setdefault(x.path, {"path": x.path, "times": 0, "chars": 0, "link_chars": 0, "checksum": 0, "main": x.main})["times"] += 1
    for run in runs:
        text = "".join(run.text.split())
        x = elements[run.element]
        if text and not x.furniture:
            size, link, at, data = len(text), x.link, run.element, text.encode("utf-8", "replace")
            for path in {elements[i].path for i in _around(elements, at)}:
                entry = found[path]
                entry["chars"] += size
                entry["link_chars"] += size * link
                entry["checksum"] = zlib.crc32(data, entry["checksum"])
    return list(found.values())


def _around(elements: list[Element], at: int) -> list[int]:
    """The element and all elements around it."""
    places = []
    while at >= 0:
        places.append(at)
        at = elements[at].parent
    return places


def main_text(page: str, main: str | None = None, furniture: frozenset[str] | set[str] = frozenset()) -> str:
    """The page's blocks of text inside the element `main` and outside furniture, one a line.

    A page without that element is read inside its articles, or whole if it has none.
    """
    elements, runs = read_page(page)
    inside, left_out = [False] * len(elements), [False] * len(elements)
    roots = {i for i, x in enumerate(elements) if x.path == main and not x.furniture} or {i for i, x in enumerate(elements) if x.main and not x.furniture} or {0}
    for i, x in enumerate(elements):
        inside[i] = i in roots or x.parent >= 0 and inside[x.parent]
        left_out[i] = x.furniture or x.path in furniture or x.parent >= 0 and left_out[x.parent]
    blocks: dict[int, list[str]] = {}
    for run in runs:
        if inside[run.element] and not left_out[run.element]:
            blocks.setdefault(run.block, []).append(html.unescape(run.text))
    lines = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n".join(x for x in lines if x)


def site_templates(pages: DataFrame) -> DataFrame:
    """`site`, the path of its `main` region and its `furniture` paths; site '' stands for all with few pages.

    Occurrence vectors are compared by a sum of hashes over pages, so no task sees a whole site.
    """
    described = pages.select(F.struct("site", "page_id").alias("kept"), "text")

    def describe(batches):
        for rows, _, _ in text_slices(batches):
            texts = rows.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.array([describe_elements(x) for x in texts], element)], ["kept", "elements"])

    element = pa.list_(pa.struct([("path", pa.string()), ("main", pa.bool_()), *[(x, pa.int64()) for x in ("times", "chars", "link_chars", "checksum")]]))
    schema = StructType([described.schema["kept"], *StructType.fromDDL(
        "elements array<struct<path:string, main:boolean, times:bigint, chars:bigint, link_chars:bigint, checksum:bigint>>")])
    seen = described.mapInArrow(describe, schema).select("kept.*", F.inline("elements"))
    # As decimals, the sums cannot overflow.
    vector = F.sum(F.xxhash64("page_id", "times").cast("decimal(20,0)")).alias("vector")
    sums = lambda: [F.sum(x).alias(x) for x in ("chars", "link_chars")]
    by_site = cut_lineage(seen.groupBy("site", "path", "main").agg(
        vector, F.count(F.lit(1)).alias("pages"), F.max("times").alias("times"), *sums(), F.min("checksum").alias("low"), F.max("checksum").alias("high")))
    whole = by_site.where("path = ''").select("site", F.when(F.col("pages") >= LEAST_PAGES, F.col("site")).otherwise("").alias("group"))
    regions = by_site.join(whole, "site").groupBy(F.col("group").alias("site"), "path", "main").agg(
        F.sum("vector").alias("vector"), F.sum("pages").alias("pages"), F.max("times").alias("times"), *sums(), F.min("low").alias("low"), F.max("high").alias("high"))
    total = regions.where("path = ''").select("site", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    region = F.struct("path", "main", "chars", "link_chars", "low", "high")
    classes = regions.join(total, "site").where("times = 1 AND path != '' AND 2 * pages > all_pages").groupBy("site", "vector").agg(
        F.collect_list(region).alias("regions"), F.first("all_chars").alias("all_chars"), F.first("pages").alias("pages"))
    template = classes.select("site", "all_chars", "pages", F.inline("regions"))
    # The outermost article region with the most text; of equal ones the first by path.
    best = F.max_by("path", F.when(F.col("main"), F.struct("chars", (-F.length("path")).alias("short"), "path"))).alias("main")
    dull = (2 * F.col("chars") < F.col("all_chars")) & ~F.col("main") & (
        (2 * F.col("link_chars") > F.col("chars")) | (F.col("low") == F.col("high")) & (F.col("pages") >= LEAST_PAGES))
    return template.groupBy("site").agg(best, F.collect_list(F.when(dull, F.col("path"))).alias("furniture"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and the main `text` of every page, which has `page_id`, `url` and `html`.

    A null or empty page has an empty text; a null url belongs to a site of its own.  Repeated rows each give a
    row.  A long page is read whole, in time proportional to its length.  Other columns are not looked at.
    """
    spark = pages.sparkSession
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    given = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"), site.alias("site"))
    # Spark knows the size of a stored table: few templates are broadcast, many are joined by site.
    store = new_run_dir(spark, "site_templates")
    site_templates(given).write.parquet(store)
    templates = spark.read.parquet(store)
    shared = templates.where("site = ''").first()
    known = given.join(templates.where("site != ''"), "site", "left").select(
        F.struct("page_id", "url").alias("kept"), "text", "main", "furniture")

    def extract(batches):
        for rows, _, _ in text_slices(batches):
            texts = []
            for page, main, furniture in zip(*(rows.column(c).to_pylist() for c in ("text", "main", "furniture"))):
                if furniture is None and shared:
                    main, furniture = shared.main, shared.furniture
                texts.append(main_text(page, main, set(furniture or ())))
            yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.array(texts, pa.string())], ["kept", "text"])

    return known.mapInArrow(extract, StructType([known.schema["kept"], StructField("text", StringType())])).select("kept.*", "text")
