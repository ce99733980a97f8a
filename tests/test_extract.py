"""Container href extraction in lenient and strict mode, and record rejects."""

import tracemalloc

import pyarrow as pa
import pytest

from linkrank.functions.html import lenient_hrefs, read_page, strict_hrefs
from linkrank.operators.links import record_links
from linkrank.operators.extract import extract_links, extract_links_strict, lenient_hrefs_udf
from linkrank.plans.dump import named_records, parse_records

# A small page dump covering the usual defects: links outside the body,
# nested divs, upper-case markup, a bare "&", an unclosed tag, the body id on
# a span, an empty duplicate, a bad escape, a namespaced name, no colon and an
# empty name.
DUMP = [
    'A:<html><body><a href="./Out.html">x</a><div id="bodyContent"><div><a href="../b/B.html">x</a></div>'
    '<a href="./B.html">x</a><a href="./C.html">x</a><a href="./A.html">x</a></div><a href="./Foot.html">x</a></body></html>',
    'B:<html><body><DIV id="BODYCONTENT">x & y: z<a href="./%43.html">x</a><a href="./E.html">x</a>'
    '<a href="./Talk~B.html">x</a><a name="top">x</a></DIV></body></html>',
    'C:<html><body><div id="bodyContent"><br><a href="./A.html">x</a></div></body></html>',
    'D:<html><body><span id="bodyContent"><a href="./A.html">x</a></span></body></html>',
    'F:<html><body><div id="bodyContent"><a href="./C.html">x</a></div></body></html>',
    "F:<html><body></body></html>",
    'G:<html><body><div id="bodyContent"><a href="./100%.html">x</a><a href="./A.html">x</a></div></body></html>',
    'Talk~A:<html><body><div id="bodyContent"><a href="./Z.html">x</a></div></body></html>',
    "no separator",
    ":<html/>",
]

LENIENT = [["B", "C"], ["C", "E"], ["A"], [], ["C"], [], "bad_escape", "bad_name", "no_separator", "bad_name"]
STRICT = [["B", "C"], ["C", "E"], "malformed_xml", [], ["C"], [], ["100%", "A"], "bad_name", "no_separator", "bad_name"]


def _lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(DUMP)], "line_no long, value string")


def _outcome(rows):
    return [r.error if r.error else r.links for r in sorted(rows, key=lambda r: r.line_no)]


def test_lenient_records(spark):
    assert _outcome(parse_records(_lines(spark), "lenient").collect()) == LENIENT


def test_strict_records(spark):
    assert _outcome(parse_records(_lines(spark), "strict").collect()) == STRICT


def test_lenient_parser_edge_cases():
    html = (
        '<div id=" BodyContent "><p>text<a href="x&amp;y">q</a><!-- <a href="in-comment"> -->'
        '<div>inner</div><a href>empty</a><script><a href="s"></script><a HREF="k">'
    )
    # Unclosed container runs to the end; comment and script give nothing.
    assert lenient_hrefs(html) == ["x&y", "", "k"]
    assert lenient_hrefs('<div id="bodyContent"><div id="bodyContent"><a href="n">x</a></div></div>') == ["n"]
    assert lenient_hrefs('<div id="mw-head"><a href="h">x</a></div>', element_id="mw-head") == ["h"]
    assert lenient_hrefs('<nav><a href="/w">x</a></nav>', tag="nav", element_id=None) == ["/w"]
    assert lenient_hrefs("<p>no container</p>") == []
    assert lenient_hrefs(None) is None


BODY = '<div id="bodyContent">'


@pytest.mark.parametrize(
    ("html", "hrefs"),
    [
        # A table cell ends what was left open in it, so the container's own end tag counts.
        (f'{BODY}<table><tr><td><div>x</td></tr></table></div><a href="foot">x</a>', []),
        # An end tag inside a cell cannot close what is open around the table.
        (f'{BODY}<table><tr><td></div><a href="cell">x</a></td></tr></table></div>', ["cell"]),
        # An <a> left open by an ended paragraph goes on in the next text.
        (f'<p><a href="open">x{BODY}text</div>', ["open"]),
        (f'<a href="open">x{BODY}text</a></div>', ["open"]),
        (f'<a href="open">x{BODY}text</div>', []),
        (f"{BODY}<b><a href=x>text</b>more</a></div>", ["x", "x"]),
        # "&copy=" in a query string is text, "&copy;" is a character.
        (f'{BODY}<a href="./x.html?a=1&copy=2">x</a><a href="&copy;&#65;&amp;">x</a>', ["./x.html?a=1&copy=2", "©A&"]),
        (f'{BODY}<textarea><!-- </textarea><a href="after">x</a>', ["after"]),
        (f"{BODY}3 < 4 <a href=1>x</a></span></div><a href=2>x</a>", ["1"]),
        (f'{BODY}<a href="1">x</a><a href="unfinished', ["1"]),
        (f"{BODY}<ul><li><a href=1>x<li><a href=2>x</a></ul></div>", ["1", "2"]),
        (f"{BODY}<a href=1>{'<div>x' * 20}</a>", ["1"] * 9),
        (f"{BODY}{'<div>x' * 20000}<a href=1>x</a>", ["1"]),
        # An ended form leaves open what was opened inside it.
        (f"<form>{BODY}</form><a href=1>x</a></div><a href=2>x</a>", ["1"]),
        # In a drawing, a title has elements; in HTML it is text only.
        (f"{BODY}<svg><title><a href=1>x</a></title><path/></svg></div><a href=2>x</a>", ["1"]),
        (f"{BODY}<svg><g><p><a href=1>x</a></div><a href=2>x</a>", ["1"]),
        (f"{BODY}<title><a href=1>x</a></title><a href=2>x</a>", ["2"]),
        (f"{BODY}<a href=1>x</a><plaintext><a href=2>x</a></plaintext><a href=3>x</a>", ["1"]),
        ("", []),
    ],
)
def test_lenient_parser_follows_open_elements(html, hrefs):
    assert lenient_hrefs(html) == hrefs


@pytest.mark.parametrize(
    ("html", "links", "text"),
    [
        (f"out{BODY}a<b>b</b>&amp;c<!-- no --><script>no</script>d</div>out", [], ["a", "b", "&c", "d"]),
        (f"{BODY}<a href=1>one <i>two</i></a> <a>none</a></div>", [("1", ["one ", "two"])], ["one ", "two", " ", "none"]),
        # Text goes to the part of a broken-up link that it stands in.
        (f"{BODY}<a href=1>x<div>y<p>z</a>w", [("1", ["x"]), ("1", ["y"]), ("1", ["z"])], ["x", "y", "z", "w"]),
        (f"{BODY}<p><a href=1>x</p>y</a>z", [("1", ["x"]), ("1", ["y"])], ["x", "y", "z"]),
        (f"{BODY}{BODY}<textarea>&lt;<b></textarea><xmp>&lt;</xmp><style>no</style>", [], ["<<b>", "&lt;"]),
        (f"<a href=1>out{BODY}in</a></div>", [("1", ["in"])], ["in"]),
        (f"{BODY}end <a href=1>cut</a", [("1", ["cut"])], ["end ", "cut"]),
    ],
)
def test_pages_give_links_with_their_text(html, links, text):
    page = read_page(html)
    assert [(link.href, link.text) for link in page.links] == links
    assert page.text == text


def test_strict_parser_never_loads_external_entities():
    # Made up for the test: a page pointing at a local file as an external entity.
    html = (
        '<?xml version="1.0"?><!DOCTYPE html [<!ENTITY x SYSTEM "file:///etc/passwd">]>'
        '<html><div id="bodyContent"><a href="./A.html">&x;</a></div></html>'
    )
    assert strict_hrefs(html) in (None, ["./A.html"])
    assert strict_hrefs('<html><div id="bodyContent"><a href="./A.html">a &amp; b</a></div></html>') == ["./A.html"]
    assert strict_hrefs("<html><div id='bodyContent'><br></div></html>") is None


def test_extractors_skip_rejected_rows(spark):
    records = named_records(_lines(spark))
    lenient = {r.line_no: r.hrefs for r in extract_links(records).collect()}
    strict = {r.line_no: (r.hrefs, r.error) for r in extract_links_strict(records).collect()}
    assert lenient[7] is None and lenient[8] is None
    assert strict[2] == (None, "malformed_xml")
    assert lenient[0] == ["../b/B.html", "./B.html", "./C.html", "./A.html"]


def test_record_links_keep_raw(spark):
    df = spark.createDataFrame(
        [("P", ["./100%.html", "./Q.html", "./P.html", "./Q.html"], None)],
        "node_id string, hrefs array<string>, error string",
    )
    row = record_links(df, on_error="keep_raw").first()
    assert row.links == ["100%", "Q"] and row.error is None
    row = record_links(df, on_error="reject_page").first()
    assert row.error == "bad_escape"


def test_workers_hold_few_parsed_pages():
    """Made-up pages with many links: a batch's parsed form is never in memory as a whole."""
    page = '<div id="bodyContent">' + "".join(f'<a href="./Page_{i}.html">x</a>' for i in range(200)) + "</div>"
    pages = pa.array([page, None] * 1000)
    run = lenient_hrefs_udf().func
    tracemalloc.start()
    found = run(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2000 and found.null_count == 1000 and len(found[1998]) == 200
    assert peak < 4e6
