"""The ingestion's batch function on small rows built here, with a service client."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from writflow.operators.archive import list_files
from writflow.streaming.ingest import IngestBatch, IngestDestinations, read_outputs

# Requests and documents made up for the test, with one of each failure kind.
MESSAGES = [
    (1, '{"fbId":"1","host":"h","database":"d","schema":"s","ws_c_nr":"a/1.txt"}'),
    (2, '{"fbId":"2","host":"h","database":"d","schema":"s","ws_c_nr":"missing"}'),
    (3, "not json"),
    (4, None),
    (5, '{"fbId":"5","host":"../..","database":"d","schema":"s","ws_c_nr":"a/1.txt"}'),
    (6, '{"fbId":"6","host":"h","database":"d","schema":"s"}'),
    (7, '{"fbId":"1","host":"h","database":"d","schema":"s","ws_c_nr":"a/1.txt"}'),
    (8, '{"fbId":"8","host":"h","database":"d","schema":"s","ws_c_nr":"empty"}'),
]
DOCS = {"a/1.txt": b"hello", "empty": b""}


class Client:
    def __init__(self, docs):
        self.docs = docs

    def fetch(self, locator, timeout):
        return self.docs.get(locator)


class Factory:
    def __call__(self):
        return Client(DOCS)


class FailOnce:
    def __init__(self):
        self.failed = False

    def __call__(self, output, batch_id):
        if output == "fetch_errors" and not self.failed:
            self.failed = True
            raise RuntimeError("destination unavailable")


def _expected():
    out = collections.Counter()
    for _, value in MESSAGES:
        f = brute.parse_request(value)
        if f is None:
            out[("parse_errors", value)] += 1
            continue
        content = DOCS.get(f["ws_c_nr"]) if f["ws_c_nr"] is not None else None
        if content is None:
            out[("fetch_errors", brute.request_json(f))] += 1
            continue
        env = brute.envelope(content, f)
        out[("output", env)] += 1
        if not brute.path_ok(brute.archive_dir(f, "2026-04-01") + brute.archive_name(f)):
            out[("write_errors", env)] += 1
    return out


def test_batch_routes_every_row_and_replays_cleanly(spark, tmp_path):
    batch = spark.createDataFrame(MESSAGES, "msg_id long, value string")
    dests = IngestDestinations.under(str(tmp_path / "topics"))
    root = str(tmp_path / "archive")
    listener = FailOnce()
    process = IngestBatch(root, dests, client_factory=Factory(), run_date="2026-04-01", listener=listener)
    with pytest.raises(RuntimeError):
        process(batch, 0)
    process(batch, 0)
    got = collections.Counter((r.destination, r.value) for r in read_outputs(spark, dests).collect())
    assert got == _expected()
    files = {r.rel_path: (r.size, r.md5) for r in list_files(spark, root).collect()}
    assert files == {
        "h/d/s/2026-04-01/1&s&null&null&a#1.txt": (5, brute.md5(b"hello")),
        "h/d/s/2026-04-01/8&s&null&null&empty": (0, brute.md5(b"")),
    }
    # The `../..` host would climb from <tmp>/archive to the parent of <tmp>.
    assert not os.path.exists(os.path.join(os.path.dirname(str(tmp_path)), "d"))


def test_batch_with_a_table_store_gives_the_same_rows(spark, tmp_path):
    batch = spark.createDataFrame(MESSAGES, "msg_id long, value string")
    store = spark.createDataFrame(list(DOCS.items()), "locator string, content binary")
    dests = IngestDestinations.under(str(tmp_path / "topics"))
    IngestBatch(str(tmp_path / "archive"), dests, store=store, run_date="2026-04-01")(batch, 0)
    got = collections.Counter((r.destination, r.value) for r in read_outputs(spark, dests).collect())
    assert got == _expected()
    stages = {r.stage for r in dests.parse_errors.read(spark).where(F.col("output") == "write_errors").collect()}
    assert stages == {"write"}


def test_a_replayed_batch_does_not_write_its_files_again(spark, tmp_path):
    batch = spark.createDataFrame(MESSAGES, "msg_id long, value string")
    root = tmp_path / "archive"
    dests = IngestDestinations.under(str(tmp_path / "topics"))
    process = IngestBatch(str(root), dests, client_factory=Factory(), run_date="2026-04-01", listener=FailOnce())
    with pytest.raises(RuntimeError):
        process(batch, 0)
    files = {p: p.stat().st_ino for p in root.rglob("*") if p.is_file()}
    damaged = next(p for p in files if p.name.endswith("a#1.txt"))
    damaged.write_bytes(b"hell?")
    process(batch, 0)
    assert {p for p in root.rglob("*") if p.is_file()} == set(files) and len(files) == 2
    assert [p for p in files if p.stat().st_ino != files[p]] == [damaged]
    assert damaged.read_bytes() == b"hello"


class CountingFactory:
    """Counts service calls in a Spark accumulator."""

    def __init__(self, calls):
        self.calls = calls

    def __call__(self):
        calls = self.calls

        class Counting(Client):
            def fetch(self, locator, timeout):
                calls.add(1)
                return super().fetch(locator, timeout)

        return Counting(DOCS)


def test_one_service_call_per_request_feeds_every_output(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    batch = spark.createDataFrame(MESSAGES, "msg_id long, value string")
    dests = IngestDestinations.under(str(tmp_path / "topics"))
    IngestBatch(str(tmp_path / "archive"), dests, client_factory=CountingFactory(calls), run_date="2026-04-01")(batch, 0)
    with_locator = sum(1 for _, v in MESSAGES if (brute.parse_request(v) or {}).get("ws_c_nr") is not None)
    assert calls.value == with_locator


def test_bucketed_store_opens_only_files_that_can_hold_the_requests(spark, tmp_path):
    from writflow.sources.tables import BucketedStore

    docs = spark.createDataFrame(list(DOCS.items()) + [(f"other-{i}", b"x") for i in range(200)], "locator string, content binary")
    BucketedStore.write(docs, str(tmp_path / "store"), buckets=16)
    bucketed = BucketedStore.open(str(tmp_path / "store"))
    batch = spark.createDataFrame(MESSAGES, "msg_id long, value string")
    dests = IngestDestinations.under(str(tmp_path / "topics"))
    IngestBatch(str(tmp_path / "archive"), dests, store=bucketed, run_date="2026-04-01")(batch, 0)
    got = collections.Counter((r.destination, r.value) for r in read_outputs(spark, dests).collect())
    assert got == _expected()

    wanted = spark.createDataFrame([("a/1.txt",), ("empty",), (None,)], "ws_c_nr string")
    part = bucketed.for_locators(wanted, "ws_c_nr")
    assert {r.locator for r in part.collect()} == {"a/1.txt", "empty"}
    assert 1 <= len(part.inputFiles()) <= 2
    assert len(bucketed.read(spark).inputFiles()) > 10
    assert sorted(r.locator for r in bucketed.read(spark).collect()) == sorted(r.locator for r in docs.collect())
    assert bucketed.for_locators(wanted.where("ws_c_nr IS NULL"), "ws_c_nr").count() == 0
