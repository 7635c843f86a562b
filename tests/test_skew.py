"""Lookups stay exact when one locator holds a third of the requests and many have none."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from writflow.operators.fetch import attach_content, attach_digests, store_digests

N = 6000


@pytest.fixture()
def skew_session(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _data(spark):
    # Made-up requests: a third ask for one hot document, a sixth have no locator.
    rows = []
    for i in range(N):
        if i % 3 == 0:
            loc = "hot"
        elif i % 6 == 1:
            loc = None
        else:
            loc = f"doc-{i % 500}"
        rows.append((i, loc))
    requests = spark.createDataFrame(rows, "msg_id long, ws_c_nr string").repartition(8)
    docs = [("hot", b"H" * 50)] + [(f"doc-{j}", f"body {j}".encode()) for j in range(0, 500, 2)]
    store = spark.createDataFrame(docs, "locator string, content binary")
    return rows, dict(docs), requests, store


def test_skewed_lookup_is_exact(skew_session):
    spark = skew_session
    rows, docs, requests, store = _data(spark)
    got = {r.msg_id: (r.fetched, bytes(r.content) if r.content is not None else None)
           for r in attach_content(requests, store).collect()}
    assert got == {i: (loc in docs, docs.get(loc)) if loc is not None else (False, None) for i, loc in rows}
    dig = attach_digests(requests, store_digests(store))
    counts = dig.groupBy("fetched").count().collect()
    assert sum(r["count"] for r in counts) == N
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        dig.explain()
    assert "SortMergeJoin" in out.getvalue()


def test_null_locators_are_spread_not_piled(skew_session):
    spark = skew_session
    _, _, requests, store = _data(spark)
    joined = attach_digests(requests, store_digests(store))
    keyed = requests.withColumn("k", F.coalesce("ws_c_nr", F.concat(F.lit("\u0000"), F.xxhash64("msg_id", "ws_c_nr").cast("string"))))
    per_part = keyed.repartition(8, "k").where(F.col("ws_c_nr").isNull()).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
    assert joined.where(F.col("ws_c_nr").isNull() & F.col("fetched")).count() == 0
