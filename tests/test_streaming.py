import collections
import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests import brute
from writflow.operators.archive import list_files
from writflow.operators.fetch import fetch_from_service
from writflow.plans import envelopes, flow, ingest, requests
from writflow.sources.topics import Destination, kafka_producer_options, kafka_record_id, read_requests, write_requests
from writflow.streaming import queries as streams
from writflow.streaming.ingest import IngestBatch, IngestDestinations, read_outputs


def _multiset(rows):
    return collections.Counter(rows)


def test_ingest_batch_routes_like_the_batch_jobs_and_resumes(spark, odd, tmp_path):
    folder = str(tmp_path / "ingest")
    os.makedirs(folder)
    day = dt.date.today().isoformat()
    _, dests = ingest.run_ingest(spark, odd, folder=folder)
    out = read_outputs(spark, dests).collect()
    by_dest = collections.defaultdict(list)
    for r in out:
        by_dest[r.destination].append(r.value)
    assert _multiset(by_dest["output"]) == _multiset(r.value for r in flow.publish_fetchable_requests(spark, odd).collect())
    assert _multiset(by_dest["parse_errors"]) == _multiset(r.value for r in flow.parse_errors(spark, odd).collect())
    assert _multiset(by_dest["fetch_errors"]) == _multiset(r.value for r in flow.fetch_errors(spark, odd).collect())
    assert _multiset(by_dest["write_errors"]) == _multiset(r.value for r in flow.write_errors(spark, odd, run_date=day).collect())
    records = spark.read.parquet(f"{odd}/request_messages.parquet").count()
    assert records == len(by_dest["output"]) + len(by_dest["parse_errors"]) + len(by_dest["fetch_errors"])

    files = {r.rel_path: (r.size, r.md5) for r in list_files(spark, os.path.join(folder, "archive")).collect()}
    expected = {r.rel_path: (r.size, r.md5) for r in ingest.write_files(spark, odd, root=str(tmp_path / "w"), run_date=day).collect()}
    assert files == expected

    before = sorted(os.listdir(os.path.join(folder, "topics", "output")))
    ingest.run_ingest(spark, odd, folder=folder)
    assert read_outputs(spark, dests).count() == len(out)
    assert sorted(os.listdir(os.path.join(folder, "topics", "output"))) == before


def test_stream_dedupe_keeps_each_id_once(spark, odd):
    got = streams.stream_dedupe_requests(spark, odd).collect()
    raw = spark.read.parquet(f"{odd}/request_messages.parquet").select("msg_id", "arrival_ts", "value").distinct().collect()
    assert sorted(tuple(r) for r in got) == sorted((tuple(r) for r in raw), key=lambda t: t[0]) or \
        _multiset(tuple(r) for r in got) == _multiset(tuple(r) for r in raw)
    assert len({r.msg_id for r in got}) == len(got)


def test_stream_gate_release_delivers_every_row_after_release(spark, odd, tmp_path):
    folder = str(tmp_path / "gate")
    os.makedirs(folder)
    got = streams.stream_gate_release(spark, odd, folder=folder)
    want = requests.gate_by_hour(spark, odd)
    assert _multiset(tuple(r) for r in got.collect()) == _multiset(tuple(r) for r in want.collect())
    delivered = Destination(os.path.join(folder, "released")).read(spark, "released")
    assert delivered.where(F.col("delivered_at") < F.col("release_ts")).count() == 0


def test_stream_counts_match_routing(spark, odd):
    day = dt.date.today().isoformat()
    got = {r.destination: r.records for r in streams.stream_dead_letter_counts(spark, odd).collect()}
    totals = flow.routing_balance(spark, odd, run_date=day).agg(
        F.sum("parse_errors"), F.sum("fetch_errors"), F.sum("output"), F.sum("write_errors")
    ).first()
    assert got == {"parse_errors": totals[0], "fetch_errors": totals[1], "output": totals[2], "write_errors": totals[3]}


def test_stream_hourly_published(spark, odd):
    rows = flow.fetched_digests(spark, odd, "arrival_ts").where(F.col("fetched"))
    want = rows.groupBy(F.date_trunc("HOUR", "arrival_ts").cast("timestamp_ntz").alias("h")).agg(
        F.count("*"), F.sum("size")
    )
    got = streams.stream_hourly_published(spark, odd)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_stream_archive_envelopes_equals_batch(spark, odd, tmp_path):
    day = "2026-04-01"
    got = streams.stream_archive_envelopes(spark, odd, root=str(tmp_path / "a"), run_date=day)
    want = envelopes.archive_envelopes(spark, odd, root=str(tmp_path / "b"), run_date=day)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted((tuple(r) for r in want.collect()), key=repr)
    files_a = {r.rel_path: r.md5 for r in list_files(spark, str(tmp_path / "a")).collect()}
    files_b = {r.rel_path: r.md5 for r in list_files(spark, str(tmp_path / "b")).collect()}
    assert files_a == files_b


def test_an_older_envelope_that_arrives_later_replaces_nothing(spark, tmp_path):
    bean = {"fbId": "1", "host": "h", "database": "d", "schema": "s", "ws_c_nr": "a/b"}
    table, folder = str(tmp_path / "published_envelopes.parquet"), str(tmp_path / "archiver")

    def publish(*envelopes):
        rows = [(i, 0, i, dt.datetime(2026, 3, day), brute.envelope(text, dict.fromkeys(brute.FIELDS) | bean)) for i, day, text in envelopes]
        spark.createDataFrame(rows, "msg_id long, msg_partition int, msg_offset long, arrival_ts timestamp_ntz, value string").write.mode("append").parquet(table)
        report = streams.stream_archive_envelopes(spark, str(tmp_path), run_date="2026-04-01", folder=folder).collect()
        [file] = list_files(spark, os.path.join(folder, "archive")).collect()
        return len(report), {r.status for r in report}, file.md5

    assert publish((1, 2, b"first"), (2, 4, b"second"), (3, 3, b"between")) == (3, {"written"}, brute.md5(b"second"))
    assert publish((4, 1, b"oldest")) == (4, {"written"}, brute.md5(b"second"))
    assert publish((5, 5, b"newest")) == (5, {"written"}, brute.md5(b"newest"))


def test_request_files_are_full_however_the_messages_are_partitioned(spark, tmp_path):
    write_requests(spark.range(0, 400, 1, 40), str(tmp_path / "topic"), 100)
    counts = spark.read.parquet(str(tmp_path / "topic")).groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in counts] == [100] * 4


def test_documents_are_fetched_once_even_if_cached_rows_are_lost(spark, tmp_path):
    calls = str(tmp_path / "calls")

    class Client:
        def fetch(self, locator, timeout):
            with open(calls, "a") as fh:
                fh.write(f"{locator}\n")
            return b"text"

    rows = [(i, f'{{"fbId":"{i}","ws_c_nr":"a/{i}"}}', dt.datetime(2026, 3, 1)) for i in range(5)]
    batch = spark.createDataFrame(rows, "msg_id long, value string, _stamp timestamp_ntz")
    destinations = IngestDestinations.under(str(tmp_path / "topics"))
    IngestBatch(str(tmp_path / "archive"), destinations, client_factory=Client, listener=lambda *_: spark.catalog.clearCache())(batch, 0)
    assert read_outputs(spark, destinations).count() == 5
    with open(calls) as fh:
        assert sorted(fh.read().split()) == [f"a/{i}" for i in range(5)]


def test_read_requests_parquet_and_json_folders_agree(spark, odd, tmp_path):
    msgs = spark.read.parquet(f"{odd}/request_messages.parquet").drop("msg_key")
    msgs.write.parquet(str(tmp_path / "pq"))
    msgs.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(str(tmp_path / "js"))
    a = read_requests(spark, str(tmp_path / "pq"), "parquet", stream=False).collect()
    b = read_requests(spark, str(tmp_path / "js"), "json", stream=False).collect()
    assert _multiset(tuple(r) for r in a) == _multiset(tuple(r) for r in b) == _multiset(tuple(r) for r in msgs.collect())
    texts = tmp_path / "txt"
    texts.mkdir()
    sample = [r.value for r in msgs.where("value is not null").limit(5).collect()]
    for i, v in enumerate(sample):
        (texts / f"m{i}.json").write_text(v, encoding="utf-8")
    c = read_requests(spark, str(texts), "text", stream=False).collect()
    assert sorted(r.value for r in c) == sorted(sample)
    streamed = ingest.read_requests(spark, odd)
    assert _multiset(tuple(r) for r in streamed.collect()) == _multiset(
        tuple(r) for r in msgs.select("msg_id", "arrival_ts", "value").collect()
    )


def test_publish_documents_round_trip(spark, odd):
    got = ingest.publish_documents(spark, odd).collect()
    want = flow.publish_fetchable_requests(spark, odd).collect()
    assert _multiset(r.value for r in got) == _multiset(r.value for r in want)


def test_gated_ingest_dates_files_by_release(spark, odd, recs_store):
    recs, store = recs_store
    want = {}
    for ts, f in recs:
        if f is None or f["ws_c_nr"] is None or store.get(f["ws_c_nr"]) is None:
            continue
        _, release = brute.gate(ts)
        rel = brute.archive_dir(f, release.date().isoformat()) + brute.archive_name(f)
        if brute.path_ok(rel):
            want[rel] = brute.md5(store[f["ws_c_nr"]])
    got = {r.rel_path: r.md5 for r in ingest.gated_ingest(spark, odd).collect()}
    assert got == want


@pytest.fixture(scope="module")
def recs_store(spark, odd):
    recs = [(r.arrival_ts, brute.parse_request(r.value)) for r in spark.read.parquet(f"{odd}/request_messages.parquet").collect()]
    store = {r.locator: (bytes(r.content) if r.content is not None else None)
             for r in spark.read.parquet(f"{odd}/document_store.parquet").collect()}
    return recs, store


class DictClient:
    """A service client made up for the test: known locators answer, `boom` raises, `slow` hangs."""

    def __init__(self, data):
        self.data = data

    def fetch(self, locator, timeout):
        if locator == "boom":
            raise ConnectionError("service down")
        if locator == "slow":
            time.sleep(5)
        return self.data.get(locator)


class DictFactory:
    def __init__(self, data):
        self.data = data

    def __call__(self):
        return DictClient(self.data)


class BrokenFactory:
    def __call__(self):
        raise RuntimeError("cannot create client")


def test_service_fetch_marks_failures_per_row(spark):
    reqs = spark.createDataFrame(
        [(1, "a"), (2, "boom"), (3, None), (4, "missing"), (5, "slow"), (6, "e")], "msg_id long, ws_c_nr string"
    )
    got = fetch_from_service(reqs, DictFactory({"a": b"x", "e": b""}), timeout_s=1.0, partitions=2).collect()
    res = {r.msg_id: (r.fetched, bytes(r.content) if r.content is not None else None) for r in got}
    assert res == {1: (True, b"x"), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None), 6: (True, b"")}
    assert all(r.fetch_error for r in got if not r.fetched)


def test_service_client_that_cannot_be_created_fails_the_job(spark):
    reqs = spark.createDataFrame([(1, "a")], "msg_id long, ws_c_nr string")
    with pytest.raises(Exception):
        fetch_from_service(reqs, BrokenFactory()).collect()


def test_kafka_options_are_keyless_gzip_with_large_messages():
    opts = kafka_producer_options("broker:9092", "out")
    assert opts["topic"] == "out" and opts["kafka.compression.type"] == "gzip"
    assert opts["kafka.max.request.size"] == "214748364"


def test_kafka_record_ids_follow_the_position(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (11, 5), (11, 5)], "p int, o long")
    ids = [r[0] for r in df.select(kafka_record_id(F.col("p"), F.col("o"))).collect()]
    assert ids == [0, 1, 11 * 2**40 + 5, 11 * 2**40 + 5]


def test_stream_state_survives_a_restart(spark, odd, tmp_path):
    msgs = spark.read.parquet(f"{odd}/request_messages.parquet").drop("msg_key")
    cut = msgs.agg(F.percentile_approx("msg_id", 0.5)).first()[0]
    inbox = tmp_path / "inbox"
    msgs.where(F.col("msg_id") <= cut).coalesce(1).write.parquet(str(inbox / "part1"))
    # The second part repeats every copy of some first-part records, as a replaying topic would.
    replays = msgs.where(F.col("msg_id") <= cut).limit(25)
    staged = tmp_path / "staging" / "part2"
    msgs.where(F.col("msg_id") > cut).unionByName(replays).coalesce(1).write.parquet(str(staged))

    def stream():
        return read_requests(spark, str(inbox / "part*" / "*.parquet"))

    counts_dir, dedupe_dir = str(tmp_path / "counts"), str(tmp_path / "dedupe")
    os.makedirs(counts_dir)
    os.makedirs(dedupe_dir)
    streams.stream_dead_letter_counts(spark, odd, folder=counts_dir, messages=stream()).collect()
    streams.stream_dedupe_requests(spark, odd, folder=dedupe_dir, messages=stream()).collect()
    os.rename(staged, inbox / "part2")
    day = dt.date.today().isoformat()
    counts = {r.destination: r.records
              for r in streams.stream_dead_letter_counts(spark, odd, folder=counts_dir, messages=stream()).collect()}
    everything = msgs.unionByName(replays)
    outcome = {r.msg_id: (r.outcome, r.archived) for r in flow.message_outcomes(spark, odd, run_date=day).collect()}
    want = {"parse_errors": 0, "fetch_errors": 0, "output": 0, "write_errors": 0}
    for r in everything.select("msg_id").collect():
        kind, archived = outcome[r.msg_id]
        want[{"parse_error": "parse_errors", "fetch_error": "fetch_errors", "output": "output"}[kind]] += 1
        if kind == "output" and not archived:
            want["write_errors"] += 1
    assert counts == want
    unique = streams.stream_dedupe_requests(spark, odd, folder=dedupe_dir, messages=stream()).collect()
    assert len(unique) == len({r.msg_id for r in unique}) == msgs.select("msg_id").distinct().count()


def test_envelope_archiver_resumes_without_repeating(spark, odd, tmp_path):
    folder = str(tmp_path / "archiver")
    os.makedirs(folder)
    first = streams.stream_archive_envelopes(spark, odd, run_date="2026-04-01", folder=folder).count()
    files = sorted(r.rel_path for r in list_files(spark, os.path.join(folder, "archive")).collect())
    batches = sorted(os.listdir(os.path.join(folder, "reports", "output=report")))
    again = streams.stream_archive_envelopes(spark, odd, run_date="2026-04-01", folder=folder).count()
    assert again == first
    assert sorted(os.listdir(os.path.join(folder, "reports", "output=report"))) == batches
    assert sorted(r.rel_path for r in list_files(spark, os.path.join(folder, "archive")).collect()) == files


def test_service_fetch_flushes_by_bytes(spark):
    data = {f"k{i}": bytes([65 + i % 26]) * (i + 1) for i in range(40)}
    reqs = spark.createDataFrame([(i, f"k{i}" if i % 7 else None) for i in range(40)], "msg_id long, ws_c_nr string")
    small = fetch_from_service(reqs, DictFactory(data), max_batch_bytes=3).collect()
    large = fetch_from_service(reqs, DictFactory(data)).collect()

    def key(r):
        return (r.msg_id, r.fetched, bytes(r.content) if r.content is not None else None)

    assert sorted(map(key, small)) == sorted(map(key, large))
    assert sum(1 for r in small if r.fetched) == sum(1 for i in range(40) if i % 7)
