"""Stream tables that change: small batches write little, and reruns go on where they stopped."""

import datetime
import os

from linkrank.streaming import updates
from linkrank.streaming.sources import table_stream

SCHEMA = "update_id long, page string, action string, html string, edited_at timestamp, received_at timestamp"


def event(i, page, action, minute, html=None):
    at = datetime.datetime(2026, 3, 1, 10, minute)
    return i, page, action, html, at, at


def written(folder):
    """The folders of a table's epochs, in order."""
    return sorted(name for name in os.listdir(folder) if name.startswith("epoch="))


def test_a_small_batch_writes_only_its_own_pages(spark, scratch):
    pages = [event(i, f"p{i}", "edit", 5, f"v1 of {i}") for i in range(200)]
    spark.createDataFrame(pages, SCHEMA).coalesce(1).write.parquet(f"{scratch}/page_updates.parquet")

    def run():
        stream = table_stream(spark, scratch, "page_updates")
        return {r.page: (r.action, r.html) for r in updates.upsert_page_state(spark, stream, f"{scratch}/pages", f"{scratch}/checkpoint").collect()}

    assert run() == {f"p{i}": ("edit", f"v1 of {i}") for i in range(200)}
    # An older edit, a delete, an older edit of the deleted page, and a repeated event.
    more = [event(300, "p1", "edit", 4, "old"), event(301, "p2", "delete", 9), event(302, "p2", "edit", 8, "late"), pages[3], event(303, "new", "edit", 9, "new")]
    spark.createDataFrame(more, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/page_updates.parquet")
    state = run()
    assert state["p1"] == ("edit", "v1 of 1") and state["p2"] == ("delete", None) and state["new"] == ("edit", "new") and len(state) == 201
    epochs = written(f"{scratch}/pages")
    assert [spark.read.parquet(f"{scratch}/pages/{e}").count() for e in epochs] == [200, 4]
    assert run() == state and written(f"{scratch}/pages") == epochs


def test_newest_rows_of_an_aggregation(spark, scratch):
    def run(rows):
        spark.createDataFrame(rows, "k string, n long").coalesce(1).write.mode("append").parquet(f"{scratch}/numbers.parquet")
        total = table_stream(spark, scratch, "numbers").groupBy("k").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
        return {tuple(r) for r in updates.keep_newest(spark, total, ["k"], "k STRING, n BIGINT", f"{scratch}/sums", f"{scratch}/checkpoint").collect()}

    assert run([("a", 1), ("b", 5), ("a", 2)]) == {("a", 3), ("b", 5)}
    assert run([("a", 10), ("c", 1)]) == {("a", 13), ("b", 5), ("c", 1)}

