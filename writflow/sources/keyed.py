"""A stored table that keeps the newest row of each key.

Rows lie in buckets by a hash of their key. A merge first compares keys and ages
alone, then writes anew only the buckets in which some row is new or newer. It puts
them in a folder of its own and finally saves a list that says which folder holds
each bucket's rows now. Readers follow the last complete list, so they never see half
a merge, and a merge that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.session import files_matching, new_scratch_dir, remove_scratch_dir


class KeyedTable:
    """`key` names the key column and `age` the columns that tell which of two rows is newer.

    A merge rewrites whole buckets, so large tables need many `buckets`, of a few
    gigabytes each at most. The number must stay that of the first merge. Rows
    that are needed together can share a bucket by `bucket_by`, a column that
    follows from the key; by default it is the key.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, age: list[str], buckets: int = 256, bucket_by: str | None = None) -> None:
        self.spark, self.path, self.key, self.age, self.buckets = spark, path.rstrip("/"), key, age, buckets
        self.bucket_by = bucket_by or key

    def _bucket(self):
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int").alias("bucket")

    def _lists(self) -> list[int]:
        """Numbers of the complete lists, in order."""
        return sorted(int(f.split("/")[-2].removeprefix("list-")) for f in files_matching(self.spark, f"{self.path}/list-*/_SUCCESS"))

    def _folders(self) -> dict[int, str]:
        """The folder that holds each bucket now."""
        lists = self._lists()
        return dict(self.spark.read.parquet(f"{self.path}/list-{lists[-1]}").collect()) if lists else {}

    def read(self, buckets: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None when there are none."""
        folders = {b: f for b, f in self._folders().items() if buckets is None or b in buckets}
        if not folders:
            return None
        paths = [f"{self.path}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
        return self.spark.read.parquet(*paths)

    def read_for(self, rows: DataFrame) -> DataFrame | None:
        """The rows of all buckets that can hold a key of `rows`."""
        return self.read({r.bucket for r in rows.select(self._bucket()).distinct().collect()})

    def merge(self, rows: DataFrame) -> int:
        """Take up every row that is newer than the stored one of its key; return how many buckets were rewritten.

        Keys must not be null. Rows may be merged in any order and any number of
        times: the table ends up the same. Of rows equally old, one is kept.
        """
        # The rows are computed once; afterwards only the columns needed are read.
        staging = new_scratch_dir(self.spark, "merge")
        rows.write.parquet(f"{staging}/rows")
        try:
            return self._merge(self.spark.read.parquet(f"{staging}/rows").withColumn("_age", F.struct(*self.age)))
        finally:
            remove_scratch_dir(self.spark, staging)

    def _merge(self, rows: DataFrame) -> int:
        newest = rows.groupBy(*{self.key, self.bucket_by}).agg(F.max("_age").alias("_age")).checkpoint()
        old = self.read_for(newest)
        if old is not None:
            before = old.select(self.key, F.struct(*self.age).alias("_before"))
            newest = newest.join(before, self.key, "left").where("_before IS NULL OR _age > _before").drop("_before").checkpoint()
        touched = {r.bucket for r in newest.select(self._bucket()).distinct().collect()}
        if not touched:
            return 0
        merged = rows.join(newest.select(self.key, "_age"), [self.key, "_age"]).drop("_age").dropDuplicates([self.key])
        old = self.read(touched)
        if old is not None:
            merged = old.join(newest.select(self.key), self.key, "left_anti").unionByName(merged)
        folder = f"merge-{uuid.uuid4().hex[:12]}"
        # Adaptive execution splits large buckets over several tasks.
        merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        folders = self._folders() | dict.fromkeys(touched, folder)
        number = max(self._lists(), default=0) + 1
        self.spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{self.path}/list-{number}")
        return len(touched)
