"""Tables written one epoch at a time, for exactly-once ``foreachBatch`` sinks.

A table is a folder of epoch folders ``epoch=NNNNNNNNNNNN-<attempt>``. An epoch
counts once Spark's committer has written its ``_SUCCESS`` marker, so a write
cut short by a failure is ignored, and a replayed epoch that is already
committed is skipped: the sink is idempotent, which together with the stream's
checkpoint gives exactly-once output. Every attempt writes a fresh folder, so
nothing is overwritten or deleted.

The table is the union of all committed epochs. Rows that change are written
again with the epoch as their ``version``, and :func:`newest_versions` gives the
current ones, so a batch writes what it changes and never the rest of the table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_EPOCH_DIR = re.compile(r"^epoch=(\d+)-[0-9a-f]+$")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (HDFS, S3, local, ...)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p.suffix("/_SUCCESS"))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class EpochTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def committed_epochs(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in sorted(list_dirs(self.spark, self.path)):
            m = _EPOCH_DIR.match(name)
            full = f"{self.path}/{name}"
            if m and is_committed(self.spark, full):
                found.setdefault(int(m.group(1)), full)
        return found

    def write(self, df: DataFrame, epoch: int) -> bool:
        """Write ``df`` as ``epoch`` unless that epoch is already committed; True if written."""
        if epoch in self.committed_epochs():
            return False
        df.write.parquet(f"{self.path}/epoch={epoch:012d}-{uuid.uuid4().hex[:12]}")
        return True

    def read(self) -> DataFrame:
        epochs = self.committed_epochs()
        if not epochs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[epochs[e] for e in sorted(epochs)])


def newest_versions(rows: DataFrame, *keys: str, version: str = "version") -> DataFrame:
    """The row with the greatest ``version`` for each key, without that column.

    Tasks reduce their own rows first, so a key with very many versions is not gathered.
    """
    others = [c for c in rows.columns if c not in (*keys, version)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("newest"))
    return newest.select(*keys, *(f"newest.{c}" for c in others))
