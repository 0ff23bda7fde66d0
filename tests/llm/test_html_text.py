"""Main text of made-up web pages: furniture by name, furniture that only a site's pages reveal, and broken markup."""

from __future__ import annotations

import time

from lendflow.llm.html_text import LEAST_PAGES, extract_main_text, main_text, read_page
from tests.llm.rows import prose

PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>if (a<b) "</p>"</script></head><body class="header-fixed">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>gone</p> --><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>
 line<br>broken &lt;here&gt;<p title="a > b">Two&nbsp; <i>words</i><ul><li>first<li>second</ul><aside>Aside</aside>
<form><p>Mail <input></form><div id="comments"><p>Nice!</div><table><tr><td>x<td>y</table>tail < end</article><footer>&copy; us</footer>"""


def test_article_without_furniture():
    assert main_text(PAGE).split("\n") == ["A & B", "One bold line broken <here>", "Two words", "first", "second", "x", "y", "tail < end"]


def test_pages_without_an_article_or_markup():
    assert main_text("just text &amp; more") == "just text & more"
    assert main_text("<div>a<div>b</div>c</div><nav>d") == "a\nb\nc"
    assert main_text("") == main_text("<script>never closed <p>x") == main_text("<!-- never closed <p>x") == ""


def page(i: int, text: str) -> str:
    links = "".join(f'<a href="/{i + k}">topic {i * k}</a> ' for k in range(6))
    return f"<body><div class='top'>{links}</div><div class='box'>Open every day</div><div class='text'><p>{text}</p><p>More of {i}.</p></div>"


def test_regions_are_learned_from_the_pages_of_a_site(spark):
    """Nothing in these pages' names tells menus from text."""
    rows = [(i, f"https://Plain.example/{i}", page(i, prose(i, 60)), i) for i in range(20)]
    copies = [(100 + i, f"http://copies.example/{i}", f"<article><h1>Same</h1><p>{prose(1, 30)}</p></article><nav>x</nav>", 0) for i in range(LEAST_PAGES + 2)]
    odd = [(200, None, None, 1), (201, "", "", 1), (202, "no url", "<p>Alone", 1), (202, "no url", "<p>Alone", 1)]
    table = spark.createDataFrame(rows + copies + odd, "page_id long, url string, html string, text int")
    got = [tuple(x) for x in extract_main_text(table).collect()]
    expected = ([(i, u, f"{prose(i, 60)}\nMore of {i}.") for i, u, _, _ in rows] + [(i, u, f"Same\n{prose(1, 30)}") for i, u, _, _ in copies]
                + [(200, None, ""), (201, "", ""), (202, "no url", "Alone"), (202, "no url", "Alone")])
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert extract_main_text(table.limit(0)).collect() == []


def test_long_and_endlessly_nested_pages_take_linear_time():
    began = time.time()
    assert main_text("<p>word" * 100_000).count("\n") == 99_999
    assert main_text("<div>x" * 50_000).count("x") == 50_000
    assert len(read_page('<a title="' * 20_000)[1]) <= 20_000
    assert time.time() - began < 30


def test_extracted_pages_are_the_documents_they_were_made_from(spark, data_root):
    """The sample pages wrap sample documents, below a headline."""
    lines = lambda text: "\n".join(x for x in (" ".join(x.split()) for x in text.split("\n")) if x)
    known = {lines(x.text or "") for x in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    texts = [x.text for x in extract_main_text(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")).collect()]
    assert texts and all(x.partition("\n")[2] in known for x in texts)
