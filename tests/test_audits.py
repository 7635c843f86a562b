"""Checks on the running ingestion, compared with SQL, with brute force, and on small cases that name every status."""

import collections
import datetime as dt
import hashlib
import json

import duckdb
import pytest

from tests import brute
from writflow.plans import audits

DAY = dt.datetime(2026, 3, 2)
WRITES = "write_id long, locator string, written_ts timestamp_ntz, size long, sha256 string"


def sha(data):
    return hashlib.sha256(data).hexdigest()


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(audits.audit_store, audits.STORE_AUDIT_SQL), (audits.store_growth, audits.STORE_GROWTH_SQL)])
def test_store_log_jobs_equal_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("document_store", "store_writes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    want = collections.Counter(con.execute(sql).fetchall())
    assert collections.Counter(map(tuple, job(spark, tables).collect())) == want


def test_every_status_of_a_stored_document(spark, tmp_path):
    stored = [("intact", b"a"), ("empty", b""), ("older", b"a"), ("nulled", None), ("blind", b"a"), ("unlogged", b"a"), ("Intact", b"b")]
    save(spark, tmp_path, "document_store", stored, "locator string, content binary")
    hour = dt.timedelta(hours=1)
    save(spark, tmp_path, "store_writes", [
        (1, "intact", DAY, 1, sha(b"b")), (2, "intact", DAY + hour, 1, sha(b"a")), (3, "empty", DAY, 0, sha(b"")),
        (5, "older", DAY, 1, sha(b"b")), (4, "older", DAY, 1, sha(b"a")), (6, "nulled", DAY, 1, sha(b"a")),
        (7, "blind", DAY, 1, sha(b"a")), (8, "blind", DAY + hour, None, None), (9, "gone", DAY, 1, sha(b"a"))], WRITES)
    assert dict(audits.audit_store(spark, str(tmp_path)).collect()) == {
        "intact": "intact", "empty": "intact", "older": "altered", "nulled": "lost", "blind": "unverifiable", "unlogged": "unlogged",
        "Intact": "unlogged", "gone": "lost"}


def test_a_change_undone_within_the_day_is_none(spark, tmp_path):
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    save(spark, tmp_path, "store_writes", [
        (1, "a", DAY, 5, "x"), (2, "a", DAY + day, 6, "y"), (3, "a", DAY + day + hour, 5, "x"), (4, "a", DAY + 2 * day, 6, "y"),
        (5, "b", DAY + day, None, None), (6, "b", DAY + 2 * day, 7, None)], WRITES)
    assert sorted(map(tuple, audits.store_growth(spark, str(tmp_path)).collect())) == [
        (DAY.date(), 1, 0, 5), ((DAY + day).date(), 1, 0, 0), ((DAY + 2 * day).date(), 0, 2, 13)]


def test_publish_latency(spark, odd):
    requests, published = {}, {}
    for r in spark.read.parquet(f"{odd}/request_messages.parquet").collect():
        fields = brute.parse_request(r.value)
        if fields is not None:
            requests[r.msg_id] = (fields["t_n_jbfy"], r.arrival_ts)
    for r in spark.read.parquet(f"{odd}/publications.parquet").where("request_msg_id IS NOT NULL").collect():
        published[r.request_msg_id] = min(r.published_ts, published.get(r.request_msg_id, r.published_ts))
    groups = collections.defaultdict(list)
    for msg_id, (court, arrival) in requests.items():
        wait = published.get(msg_id)
        groups[court, arrival.date()].append(None if wait is None else (wait - arrival).total_seconds())
    got = {(r.t_n_jbfy, r.day): tuple(r)[2:] for r in audits.publish_latency(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, waits in groups.items():
        known = [w for w in waits if w is not None]
        want = (len(waits), len(waits) - len(known), *((sum(known) / len(known), max(known)) if known else (None, None)))
        assert got[key] == pytest.approx(want), key


def test_latency_of_replays_repeated_and_early_publications(spark, tmp_path):
    value, second = json.dumps({"t_n_jbfy": "c"}), dt.timedelta(seconds=1)
    messages = [(1, 0, 0, DAY, value), (1, 0, 9, DAY, value), (2, 0, 1, DAY, value), (3, 0, 2, DAY, value), (4, 0, 3, DAY, "no request")]
    save(spark, tmp_path, "request_messages", messages, "msg_id long, msg_partition int, msg_offset long, arrival_ts timestamp_ntz, value string")
    save(spark, tmp_path, "publications", [(1, 1, DAY + 9 * second), (2, 1, DAY + 4 * second), (3, 2, DAY - 1.5 * second), (4, None, DAY), (5, 77, DAY)],
         "msg_id long, request_msg_id long, published_ts timestamp_ntz")
    assert [tuple(r) for r in audits.publish_latency(spark, str(tmp_path)).collect()] == [("c", DAY.date(), 3, 1, 1.25, 4.0)]


def test_every_status_of_a_trial_run(spark, tmp_path):
    store = {"doc": b"text", "none": None, "empty": b""}
    save(spark, tmp_path, "document_store", list(store.items()), "locator string, content binary")
    fields = dict.fromkeys(brute.FIELDS)

    def own(content, locator, **more):
        return brute.envelope(content, fields | {"ws_c_nr": locator} | more)

    cases = {
        "same": [own(b"text", "doc"), own(b"", "empty"), own(b"text", "doc", host="h/é\"")],
        "format": [own(b"text", "doc").replace(":", ": ", 1), own(b"text", "doc").replace("==", ""), own(b"text", "doc").replace("}}", ',"extra":1}}')],
        "content": [own(b"other", "doc"), '{"wsBean":{"ws_c_nr":"doc"}}', '{"base64File":"!","wsBean":{"ws_c_nr":"doc"}}'],
        "not_fetched": [own(b"text", "Doc"), own(b"text", "none"), own(b"text", None), '{"wsBean":{}}'],
        "unreadable": [None, "", own(b"text", "doc")[:-1], own(b"text", "doc") + "x", '{"base64File":"dGV4dA=="}', '{"wsBean":"{}"}', "{'wsBean':{}}"],
    }
    rows = [(i, status, value) for i, (status, value) in enumerate((s, v) for s, values in cases.items() for v in values)]
    envelopes = [(i, 0, i, DAY, value) for i, _, value in rows]
    save(spark, tmp_path, "published_envelopes", envelopes, "msg_id long, msg_partition int, msg_offset long, arrival_ts timestamp_ntz, value string")
    assert dict(audits.shadow_run_diff(spark, str(tmp_path)).collect()) == {i: status for i, status, _ in rows}
