"""Related pages and repairs of links to missing pages, against brute force."""

import collections
import os
import random
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F
from linkrank.session import kept_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def related_by_hand(graph, k=10):
    into = collections.defaultdict(set)
    for u, links in graph.items():
        for v in links:
            into[v].add(u)
    found = set()
    for a in into:
        near = {b for u in into[a] for b in graph[u]} - {a}
        scored = [(len(into[a] & into[b]) / len(into[a] | into[b]), len(into[a] & into[b]), b.encode(), b) for b in near]
        found |= {(a, b, s, n, i + 1) for i, (s, n, _, b) in enumerate(sorted(scored, reverse=True)[:k])}
    return found


def test_kept_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    before = {str(f) for f in disk.getAllFiles().mkString("\n").split("\n")}
    kept = kept_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    left = {f for f in disk.getAllFiles().mkString("\n").split("\n")} - before
    assert kept.count() == 7
    assert not [f for f in left if "shuffle_" in f]


def edited(rng, name, n):
    for _ in range(n):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é", "𝄞"]) + name[at + rng.randrange(2) :]
    return name
