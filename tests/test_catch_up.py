"""Requests that still need an answer, against brute force; afterwards none are left."""

import collections
import hashlib

from tests import brute
from writflow.operators.archive import list_files
from writflow.plans import catch_up


def due(spark, tables):
    store = {r.locator: bytes(r.content) for r in spark.read.parquet(f"{tables}/document_store.parquet").where("content IS NOT NULL").collect()}
    answers, writes = {}, collections.defaultdict(list)
    for r in spark.read.parquet(f"{tables}/publications.parquet").where("request_msg_id IS NOT NULL").collect():
        answers[r.request_msg_id] = max(r.published_ts, answers.get(r.request_msg_id, r.published_ts))
    for r in spark.read.parquet(f"{tables}/store_writes.parquet").collect():
        writes[r.locator].append((r.written_ts, r.write_id, r.sha256))
    for r in spark.read.parquet(f"{tables}/request_messages.parquet").dropDuplicates(["msg_id"]).collect():
        fields = brute.parse_request(r.value)
        if fields is None or fields["ws_c_nr"] not in store:
            continue
        log, answered = sorted(writes[fields["ws_c_nr"]], key=lambda w: w[:2]), answers.get(r.msg_id)
        value = brute.envelope(store[fields["ws_c_nr"]], fields)
        if answered is None:
            yield r.msg_id, "missing", value
        elif log and log[-1][0] > answered:
            then = [w[2] for w in log if w[0] <= answered]
            if not then or then[-1] is None or then[-1] != log[-1][2]:
                yield r.msg_id, "corrected", value


def test_due_requests_are_published_once(spark, odd, tmp_path):
    want = {(i, cause, hashlib.md5(value.encode()).hexdigest()) for i, cause, value in due(spark, odd)}
    assert {cause for _, cause, _ in want} == {"missing", "corrected"}
    root, log = str(tmp_path / "archive"), str(tmp_path / "log")
    rows = catch_up.catch_up_output(spark, odd, root=root, run_date="2026-04-01", log_dir=log).collect()
    assert {(r.msg_id, r.cause, hashlib.md5(r.value.encode()).hexdigest()) for r in rows} == want and len(rows) == len(want)
    assert list_files(spark, root).count() > 0

    tables = tmp_path / "tables"
    for name in ("request_messages", "document_store", "store_writes"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    old = spark.read.parquet(f"{odd}/publications.parquet")
    old.unionByName(spark.read.parquet(log)).write.parquet(f"{tables}/publications.parquet")
    assert catch_up.due_requests(spark, str(tables)).count() == 0
