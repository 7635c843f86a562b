"""Inputs that once lost or altered documents. All requests and envelopes here are made up."""

import base64
import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from writflow.operators.archive import list_files, with_archive_paths
from writflow.operators.archive import write_files as write_rows
from writflow.operators.envelope import decode_envelopes
from writflow.plans import ingest
from writflow.plans.archive import undated
from writflow.plans.envelopes import archive_envelope_rows
from writflow.schema import REQUEST_FIELDS


def request(**fields):
    return {"fbId": "1", "host": "h", "database": "d", "schema": "s", "t_c_stm": "e", "t_c_baah": "c", "ws_c_nr": "a"} | fields


def test_documents_above_fifteen_megabytes_decode(spark):
    content = base64.b64encode(b"x" * 18_000_000).decode()
    df = spark.createDataFrame([(json.dumps({"base64File": content, "wsBean": request()}),)], "value string")
    assert [tuple(r) for r in decode_envelopes(df).select("ok", F.length("content")).collect()] == [(True, 18_000_000)]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_one_or_several_files(spark, sf001, tmp_path, files):
    rows = spark.read.parquet(os.path.join(sf001, "request_messages.parquet")).limit(50)
    target = tmp_path / "request_messages.parquet"
    if files == 1:
        rows.toPandas().to_parquet(target, coerce_timestamps="us")
    else:
        rows.repartition(files).write.parquet(str(target))
    got = ingest.read_requests(spark, str(tmp_path))
    assert sorted(r.msg_id for r in got.collect()) == sorted(r.msg_id for r in rows.collect())


def test_colliding_locators_keep_the_stored_document(spark, tmp_path):
    messages = [(i, json.dumps(request(ws_c_nr=locator))) for i, locator in enumerate(["a/b", "a#b"])]
    spark.createDataFrame(messages, "msg_id long, value string").write.parquet(str(tmp_path / "request_messages.parquet"))
    spark.createDataFrame([("a#b", b"kept")], "locator string, content binary").write.parquet(str(tmp_path / "document_store.parquet"))
    assert [r["size"] for r in ingest.write_files(spark, str(tmp_path), root=str(tmp_path / "out")).collect()] == [4]


def test_empty_host_and_nul_character(spark, tmp_path):
    fields = [request(host=""), request(t_c_baah="a\0b")]
    schema = ", ".join(f"{n} string" for n in REQUEST_FIELDS)
    df = spark.createDataFrame([tuple(f.get(n) for n in REQUEST_FIELDS) for f in fields], schema)
    rows = with_archive_paths(df, F.to_date(F.lit("2026-03-01"))).withColumn("content", F.lit(b"x"))
    assert [r.path_problem for r in rows.collect()] == [None, "the path holds a NUL character"]
    done = write_rows(rows, str(tmp_path / "root")).collect()
    assert [r.written for r in done] == [True, False]
    assert list_files(spark, str(tmp_path / "root")).count() == 1


def test_the_newest_envelope_of_a_path_is_written(spark, tmp_path):
    rows = [(i, i, json.dumps({"base64File": base64.b64encode(text).decode(), "wsBean": request()}))
            for i, text in enumerate([b"old", b"newest", b"older"])]
    df = spark.createDataFrame([(i, {0: 1, 1: 3, 2: 2}[o], v) for i, o, v in rows], "msg_id long, at long, value string").coalesce(1)
    report = archive_envelope_rows(df, str(tmp_path), F.to_date(F.lit("2026-03-01")), newest_by=["at"]).collect()
    assert {r.status for r in report} == {"written"}
    [(folder, _, [name])] = [x for x in os.walk(tmp_path) if x[2]]
    assert open(os.path.join(folder, name), "rb").read() == b"newest"


def test_the_date_directory_is_found_behind_a_slash_in_the_host(spark):
    df = spark.createDataFrame([("a/b/d/s/2026-03-01/n",), ("h/d/s/2026-03-01/n",)], "p string")
    assert [r[0] for r in df.select(undated(F.col("p"))).collect()] == ["a/b/d/s/n", "h/d/s/n"]


def test_documents_whose_locators_give_one_file_name(spark, tmp_path):
    requests = [(i, 0, i, dt.datetime(2026, 3, 1), json.dumps(request(ws_c_nr=name))) for i, name in enumerate(["a/b", "a#b", "c/d", "c#d", "e", "e"])]
    spark.createDataFrame(requests, "msg_id long, msg_partition int, msg_offset long, arrival_ts timestamp_ntz, value string").write.parquet(
        str(tmp_path / "request_messages.parquet"))
    stored = [("a/b", b"slash"), ("a#b", b"hash"), ("c/d", None), ("c#d", b"only"), ("e", b"")]
    spark.createDataFrame(stored, "locator string, content binary").write.parquet(str(tmp_path / "document_store.parquet"))
    files = ingest.write_files(spark, str(tmp_path), root=str(tmp_path / "archive")).collect()
    assert {r.rel_path.split("&")[-1]: r.md5 for r in files} == {
        name: hashlib.md5(content).hexdigest() for name, content in [("a#b", b"slash"), ("c#d", b"only"), ("e", b"")]}
