"""Href decoding and target resolution, one row per href form."""

import pytest

from linkrank.functions.links import header_target, link_target, url_decode, url_decode_keep_raw

# href -> expected target (None: not an article link or not decodable)
CASES = [
    ("../../a/b/Beta.html", "Beta"),
    ("./Beta.html", "Beta"),
    (".x/Beta.html", "Beta"),
    ("../~u/Beta.html", "Beta"),
    ("Beta.html", None),
    ("/a/Beta.html", None),
    ("http://x.org/Beta.html", None),
    ("../a/Beta.html#s", None),
    ("../a/Beta.html?x=1", None),
    ("../a/Beta.HTML", None),
    ("../a/Talk~Beta.html", None),
    ("../a/Talk%7EBeta.html", None),
    ("../a/Km%C2%B2.html", "Km²"),
    ("../a/C%2B%2B.html", "C++"),
    ("../a/AC%2FDC.html", "DC"),
    ("./a/.html", "a/"),
    ("../a/C++.html", "C  "),
    ("../a/100%.html", None),
    ("../a/%FF.html", "�"),
    ("../a/Beta.html%0A", "Beta"),
]


def test_targets(spark):
    df = spark.createDataFrame(CASES, "href string, expected string")
    got = df.select("href", "expected", link_target(url_decode("href")).alias("target")).collect()
    for row in got:
        assert row.target == row.expected, row.href


@pytest.mark.parametrize(
    "href,decoded",
    [
        ("a+b", "a b"),
        ("%41%42", "AB"),
        ("%e2%82%ac", "€"),
        ("100%", None),
        ("%G1", None),
        ("%+1", None),
        ("%2", None),
        ("café%20x", "café x"),
        ("%C2", "�"),
    ],
)
def test_decode(spark, href, decoded):
    row = spark.createDataFrame([(href,)], "h string").select(
        url_decode("h").alias("d"), url_decode_keep_raw("h").alias("k")
    ).first()
    assert row.d == decoded
    assert row.k == (href if decoded is None else decoded)


@pytest.mark.parametrize(
    "decoded,target",
    [
        ("./Main_Portal_5e0b.html", "Main_Portal_5e0b"),
        ("http://mirror.wiki.test/", None),
        ("./Special~Random.html", "Special~Random"),
        ("../x/Page.html#top", "Page"),
        ("Page?x=1", "Page"),
        ("../x/.html", None),
    ],
)
def test_header_target(spark, decoded, target):
    row = spark.createDataFrame([(decoded,)], "d string").select(header_target("d").alias("t")).first()
    assert row.t == target
