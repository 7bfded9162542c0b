"""Page text and web archives, on pages made up for the tests."""

import hashlib
import io
import re
import struct
import zipfile

import pyarrow as pa
import pytest
from landed import data_dir
from pyspark.sql import functions as F

from restweave.llm import html_text, warc
from restweave.llm.tables import read

PAGES = "page_id long, url string, html string, host int"


def article(body, before="", after=""):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/x'>Menu</a></nav>{before}<article>{body}</article>{after}<footer>&copy; x</footer></body></html>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (article("<h1>Title</h1><p>One <b>two</b>\n three<br>four</p><p><b>open<p>next"), "Title\nOne two three four\nopen\nnext"),
        (article("<p>a&nbsp;&#8364;&lt;b&gt;</p>", "<script>if(a<b) t='</p>';</script><div class='ad x'>Buy</div>"), "a €<b>"),
        (article("<p>text</p><aside>side</aside><form>f</form><div id=comments><p>me too</p></div><!-- <p>no</p> --><p>end</p>"), "text\nend"),
        ("<body><header>h</header><div><p>no article</p></div><p title='a>b'>here", "no article\nhere"),
        ("<article><p>cut off &am", "cut off &am"),
        ("<article><p>cut off <a href='x", "cut off"),
        ("<p>a</b></i></div>b<", "a\nb<"),
        ("<nav>only a menu</nav>", ""),
        ("<html><head><title>T</title><body><p>text", "text"),
        ("<head><meta charset=utf-8><title>T</title><script>x</script>\n<p>text<div>more</div>", "text\nmore"),
        ("<head><title>T</title> bare text", "bare text"),
        ("<body class='search'><div class='Cookie-Notice'>We use cookies</div><p>found</p>", "found"),
        ("<div role=navigation>menu</div><section id='comments'><article class='comment'>no</article></section><p>yes</p>", "yes"),
        ("<main><p>" + "x " * 50_000 + "</p></main>", ("x " * 50_000).strip()),
    ],
)
def test_main_text(html, text):
    assert html_text.Page(html).text(set()) == text


def test_templates_of_a_site_are_removed(spark):
    box = "<div><p>We use this box on every page</p></div>"
    pages = [(i, f"http://a.org/{i}", f"<body>{box}<p>said by many</p><div><p>Story {i}</p></div></body>", 1) for i in range(30)]
    pages += [(99, "http://b.org/", f"<body>{box}</body>", 1), (100, None, None, None), (0, "http://a.org/0", pages[0][2], 1)]
    found = html_text.main_texts(spark.createDataFrame(pages, PAGES).repartition(3)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(pages)
    assert all(texts[i] == f"said by many\nStory {i}" for i in range(30))
    assert texts[99] == "We use this box on every page" and texts[100] == ""
    assert html_text.main_texts(spark.createDataFrame([], PAGES)).count() == 0


def test_a_template_of_few_pages_of_a_large_site_is_removed(spark):
    box = "<div><p>Notice of one section</p></div>"
    pages = [(i, f"http://a.org/{i}", f"<body>{box if i < 25 else ''}<p>Story {i}</p></body>", 1) for i in range(1000)]
    found = html_text.main_texts(spark.createDataFrame(pages, PAGES).repartition(3)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(1000)}


def test_copies_of_a_page_make_no_template(spark):
    body = "<body><article><h1>Title</h1><div><p>The whole story</p></div></article></body>"
    pages = [(i, f"http://a.org/story?from={i}", body, 1) for i in range(30)]
    found = html_text.main_texts(spark.createDataFrame(pages, PAGES).repartition(3)).collect()
    assert [r.text for r in found] == ["Title\nThe whole story"] * 30


def test_menus_footers_and_notices_go_by_recurrence_alone(spark):
    """With all rules about names off, what is left is the article."""
    pages = read(spark, data_dir("sf0.1"), "pages")
    found = html_text.main_texts(pages, rules=False).collect()
    articles = {r.page_id: re.search("<article>.*?</article>", r.html, re.S)[0] for r in pages.collect()}
    right = sum(r.text == html_text.Page(articles[r.page_id]).text(set()) for r in found)
    assert len(found) == len(articles) and right >= 0.98 * len(found)


def test_varying_boxes_of_a_slot_are_removed_and_wrapped_paragraphs_stay(spark):
    """A third of the notices recurs; every paragraph has a box of its own, and
    one of these boxes recurs, too."""
    pages = []
    for i in range(40):
        story = "".join(f"<div><p>Part {part} of the long story number {i}</p></div>" for part in range(4))
        notice = f"<section>News {i if i % 3 else 0}</section>"
        pages.append((i, f"http://a.org/{i}", f"<body>{notice}{story}<div>{'Thanks' if i < 3 else f'End {i}'}</div></body>", 1))
    found = html_text.main_texts(spark.createDataFrame(pages, PAGES).repartition(3)).collect()
    for r in found:
        parts = [f"Part {part} of the long story number {r.page_id}" for part in range(4)]
        assert r.text.split("\n") == [*parts, "Thanks" if r.page_id < 3 else f"End {r.page_id}"]


def test_archives_give_every_page_back(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 300
    pages = [(5, "http://a/5", long, 0), (3, "http://a/3\nx", long, 0), (3, "http://a/3", long, 0), (9, None, long, 0), (None, "u", long, 0)]
    pages += [(20, "u", None, 0), (21, "u", "", 0), (22, "u", "short", 0), (23, "u", "short", 0), (24, "u", "y" * 3_000_000, 0)]
    pages += [(i, f"http://b/{i}", f"page {i} " * 20, 0) for i in range(100, 1000)]
    packages = warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), str(tmp_path))
    found = warc.read_archives(spark, packages, str(tmp_path)).collect()
    expected = []
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        refers = "3" if html == long and i != 3 else None
        expected.append((None if i is None else str(i), "revisit" if refers else "response", refers, hashlib.sha256(payload).hexdigest(), len(payload), None if refers else payload))
    columns = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == sorted(expected, key=repr)
    for name in tmp_path.glob("*.zip"):
        assert zipfile.ZipFile(name).testzip() is None
    none = warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert warc.read_archives(spark, none, str(tmp_path)).count() == 0


def test_members_are_found_with_and_without_zip64():
    for wide in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.comment = b"a comment"
            for name in ("one", "two"):
                with package.open(name, "w", force_zip64=wide) as member:
                    member.write(name.encode() * 10)
        data = out.getvalue()
        found = warc.members(pa.PythonFile(io.BytesIO(data), "r"))
        assert {n: data[at : at + size] for n, (at, size) in found.items()} == {"one": b"one" * 10, "two": b"two" * 10}


def test_wide_directories_are_read(monkeypatch):
    # With the limit lowered, the standard writer makes ZIP64 records for
    # small files, as it would for files of over 4 GB.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"x" * 50)
        package.writestr("second", b"y" * 60)
    data = out.getvalue()
    assert struct.pack("<I", 0x06064B50) in data
    found = warc.members(pa.PythonFile(io.BytesIO(data), "r"))
    assert {n: data[at : at + size] for n, (at, size) in found.items()} == {"first": b"x" * 50, "second": b"y" * 60}


def test_a_payload_that_was_changed_is_an_error(spark, tmp_path):
    good = warc.record("1", "u", b"payload", "0" * 64, None, "2026-01-01T00:00:00Z")
    with zipfile.ZipFile(tmp_path / "bad.zip", "w") as package:
        package.writestr(warc.RECORDS, good)
        package.writestr(warc.INDEX, f"0\n{len(good)}")
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archives(spark, spark.createDataFrame([("bad.zip",)], "package string"), str(tmp_path)).collect()
