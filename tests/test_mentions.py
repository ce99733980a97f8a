"""Names of pages in other pages' text, against one regular expression of all names."""

import collections
import os

import regex

from linkrank.functions.html import read_page
from linkrank.functions.text import spaced
from linkrank.plans import articles, dump

BODY = '<div id="bodyContent">'
# A small dump made up for the test.
DUMP = [
    f"New_York:{BODY}York and New  York<b>New</b> York, York_City; Yorkshire, (York)</div>",
    f"York:{BODY}New York City, New\nYork, new york. C++ C+ C. C++x</div>",
    f'York:{BODY}New York City <a href="./C.html">see</a> C</div>',
    f'York:{BODY}New York City <a href="./C.html">see</a> C</div>',
    f"New York:{BODY}nothing</div>",
    f"York City:{BODY}</div>",
    f"C++:{BODY}York&amp;York C++</div>",
    f"C:{BODY}+ ... É Yorḱ York</div>",
    f"+:{BODY}York City York</div>",
    f"Bad:{BODY}York<a href='./%.html'>bad</a></div>",
    "York~X:York",
]


def by_expression(spark, tables):
    """All mentions, found with one expression that tries longer names first."""
    lines = spark.read.parquet(f"{tables}/dump_lines.parquet")
    parsed = dump.parse_records(lines).where("error IS NULL").select("dump_file", "line_no", "node_id", "links")
    pages, links, called = {}, collections.defaultdict(set), collections.defaultdict(set)
    for r in parsed.join(lines, ["dump_file", "line_no"]).collect():
        pages[r.value] = r.node_id
        links[r.node_id] |= set(r.links)
        if regex.search(r"[\p{L}\p{M}\p{N}]", r.node_id):
            called[spaced(r.node_id).strip(" ")].add(r.node_id)
    names = "|".join(map(regex.escape, sorted(called, key=len, reverse=True)))
    any_name = regex.compile(rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{names})(?![\p{{L}}\p{{M}}\p{{N}}])")
    counts = collections.Counter()
    for line, page in pages.items():
        for stretch in read_page(line.split(":", 1)[1]).text:
            for m in any_name.finditer(spaced(stretch)):
                counts.update((page, name) for name in called[m.group()] if name != page and name not in links[page])
    return dict(counts)


def found(spark, tables):
    rows = articles.unlinked_mentions(spark, tables).collect()
    counts = {(r.node_id, r.mentioned): r.n_mentions for r in rows}
    assert len(counts) == len(rows)
    return counts


def test_a_small_dump(spark, scratch):
    rows = [("d", i, v) for i, v in enumerate(DUMP)]
    spark.createDataFrame(rows, "dump_file string, line_no long, value string").write.parquet(f"{scratch}/dump_lines.parquet")
    counts = found(spark, scratch)
    assert counts == by_expression(spark, scratch)
    assert {k: n for k, n in counts.items() if k[0] == "New_York"} == {
        ("New_York", "New York"): 1, ("New_York", "York"): 3, ("New_York", "York City"): 1
    }
    assert {k[1] for k in counts if k[0] == "York"} == {"New York", "New_York", "C++"}


def test_the_dump_with_any_filter(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    counts = found(spark, tables)
    assert counts and counts == by_expression(spark, tables)
    full = articles.missing_links(spark.read.parquet(f"{tables}/dump_lines.parquet"), filter_bits=64)
    assert {(r.node_id, r.mentioned): r.n_mentions for r in full.collect()} == counts


def test_an_empty_dump(spark, scratch):
    spark.createDataFrame([], "dump_file string, line_no long, value string").write.parquet(f"{scratch}/dump_lines.parquet")
    assert found(spark, scratch) == {}
