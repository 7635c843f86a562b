"""The stored table of published documents: the newest envelope of each wins, however the envelopes arrive."""

from pyspark.sql import functions as F

from tests import brute
from writflow.plans import envelopes
from writflow.sources.keyed import KeyedTable

COLUMNS = ["ws_c_nr", "fbId", "host", "database", "schema", "t_c_baah", "t_n_jbfy", "t_c_jbfymc", "ws_n_lb", "t_d_sarq", "t_c_stm", "ws_c_mc",
           "published_ts", "size", "md5"]


def newest_documents(spark, tables):
    """Per locator the newest usable envelope, and the ids of all usable ones."""
    found, usable = {}, set()
    for r in spark.read.parquet(f"{tables}/published_envelopes.parquet").collect():
        members = dict(brute.object_pairs(r.value, lenient=False) or [])
        (kind, text), (bean, pairs) = (members.get(name, ("none", None)) for name in ("base64File", "wsBean"))
        content = brute.strict_b64decode(text) if kind == "str" else None
        fields = brute.fields_from_pairs(pairs) if bean == "obj" else None
        if content is None or fields is None or fields["ws_c_nr"] is None:
            continue
        usable.add(r.msg_id)
        row = (r.arrival_ts, r.msg_id, tuple(fields[c] for c in COLUMNS[:12]) + (r.arrival_ts, len(content), brute.md5(content)))
        found[fields["ws_c_nr"]] = max(found.get(fields["ws_c_nr"], row), row)
    return {row[2] for row in found.values()}, usable


def test_documents_hold_their_newest_envelope(spark, odd, tmp_path):
    want, usable = newest_documents(spark, odd)
    quarantine = str(tmp_path / "quarantine")
    got = envelopes.upsert_published_documents(spark, odd, quarantine_dir=quarantine, buckets=4)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)

    published = spark.read.parquet(f"{odd}/published_envelopes.parquet")
    kept = spark.read.parquet(quarantine).select(*published.columns)
    refused = published.where(~F.col("msg_id").isin(list(usable)))
    assert kept.count() == refused.count() and kept.exceptAll(refused).isEmpty()

    # In two batches, and one of them twice.
    table = KeyedTable(spark, str(tmp_path / "table"), "ws_c_nr", ["published_ts", "msg_id"], buckets=4)
    part = F.col("msg_id") % 2 == 0
    for batch in (part, ~part, part):
        changed = envelopes.merge_published_documents(table, published.where(batch), quarantine)
    assert changed == 0
    rows = table.read().select(*COLUMNS[:13], F.octet_length("content"), F.md5("content")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "key", ["time"], buckets=16)
    assert table.read() is None
    assert table.merge(spark.createDataFrame([(f"k{i}", 1, "old") for i in range(100)], "key string, time int, value string")) == 16
    before = set(table.read().inputFiles())
    assert table.merge(spark.createDataFrame([("k1", 2, "new"), ("k1", 0, "older"), ("k2", 0, "older")], "key string, time int, value string")) == 1
    assert len(before - set(table.read().inputFiles())) >= 1 and len(before & set(table.read().inputFiles())) >= 15
    rows = {r.key: r.value for r in table.read().collect()}
    assert len(rows) == table.read().count() == 100 and {k for k, v in rows.items() if v == "new"} == {"k1"}
    assert table.merge(spark.createDataFrame([], "key string, time int, value string")) == 0
