"""Repeated passages and main texts of pages, on made-up rows and against the given pages."""

from __future__ import annotations

import html as html_codes
import random
import re

import numpy as np
from plantmetrics.llm import jobs, main_text, passages
from pyspark.sql import functions as F

RNG = random.Random(8)
DRAW = lambda n: " ".join("".join(RNG.choice("abcdeé") for _ in range(RNG.randint(4, 9))) for _ in range(n))


def test_gear_hash_equals_its_recurrence():
    data = np.frombuffer(DRAW(40).encode(), np.uint8)
    h, expected = 0, []
    for byte in data:
        h = (2 * h + int(passages._GEAR[byte])) % 2**32
        expected.append(h)
    assert passages.gear_hashes(data).tolist() == expected


def test_repeated_passages_are_found_wherever_they_stand(spark):
    shared, everywhere = [DRAW(60) for _ in range(10)], DRAW(55)
    texts = {i: f"{DRAW(20 + i)} {shared[i // 2]} {DRAW(9)}" for i in range(20)}
    texts |= {i: f"{DRAW(i % 7)} {everywhere} {DRAW(30)}" for i in range(100, 160)}
    texts |= {i: DRAW(300) for i in range(200, 220)}  # clean
    texts |= {300: None, 301: "", 302: "one two", 303: "one two", 304: f"{texts[200][:0]}{DRAW(20)}"}
    texts[305], texts[306] = texts[304], " ".join([line := DRAW(30)] * 3)  # a copy; repeats only within itself
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    rows = passages.repeated_passages(documents).collect()
    assert {row.doc_id for row in rows} == {*range(20), *range(100, 160), 304, 305}
    for row in rows:
        found, first = texts[row.doc_id][row.start:row.end], texts[row.first_doc_id]
        assert found.strip() in first and len(found.split()) >= 12
    kept = {row.doc_id: row for row in passages.without_repeats(documents).collect()}
    assert kept.keys() == texts.keys() and kept[0].text == texts[0] and kept[200].text == texts[200] and kept[0].start == 0
    assert len(kept[101].text.split()) < len(texts[101].split()) - 12 and kept[305].text == "" and kept[300].text is None
    assert passages.repeated_passages(documents.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><div id="cookie-notice">We use cookies here.</div>
<article><header><h1>A &amp; B</h1></header><p>First   <b>part</b> of<br>it.<p>Second&nbsp;part.<script>var x = "<p>no</p>";</script><form>Name <input></form>
<section class="comments"><p>I liked reading this article very much indeed.</p></section></article><aside>Related</aside><footer>&copy; us</footer>"""


def test_main_text_of_given_and_odd_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    html = {row.page_id: row.html for row in pages.collect()}
    rows = jobs.page_texts(spark, sf001).collect()
    assert len(rows) == len(html)
    squeeze = lambda text: re.sub(r"\W+", "", text)
    for row in rows:
        article = re.search(r"<article>(.*)</article>", html[row.page_id], re.S)[1]
        assert squeeze(row.text) == squeeze(html_codes.unescape(re.sub("<[^>]*>", " ", article))) and row.n_chars == len(row.text)
    odd = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>" * 3000 + "deep"), (5, "<")], "page_id long, html string")
    text = {row.page_id: row.text for row in odd.select("page_id", main_text.main_text(F.col("html"), main_text.fit_labeller(pages)).alias("text")).collect()}
    assert text[1] == "A & B\nFirst part of it.\nSecond part." and text[2] == text[3] == ""
    none = main_text.fit_labeller(odd.limit(0))
    assert odd.where("page_id = 1").select(main_text.main_text(F.col("html"), none)).first()[0].startswith("Site\n")


def test_article_inside_a_part_around_the_whole_page(spark, sf001):
    """A form or a layout named after its sidebar may hold the article; comments that are articles stay out."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").limit(50)
    labeller = main_text.fit_labeller(pages)
    texts = lambda html: [row.text for row in pages.select("page_id", main_text.main_text(html, labeller).alias("text")).orderBy("page_id").collect()]
    plain = texts(F.col("html"))
    assert all(plain)
    for start, end in (("<form>", "</form>"), ('<div class="has-sidebar">', "</div>")):
        assert texts(F.replace(F.replace("html", F.lit("<body>"), F.lit("<body>" + start)), F.lit("</body>"), F.lit(end + "</body>"))) == plain
    comment = '<div class="comments"><article><p>Me too.</p></article></div>'
    assert texts(F.replace("html", F.lit("</body>"), F.lit(comment + "</body>"))) == plain
