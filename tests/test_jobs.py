"""Analytic jobs compared with brute-force computations over the odd tables."""

import collections
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from writflow.plans import archive, dead_letters, envelopes, flow, requests, store

DAY = "2026-04-01"


@pytest.fixture(scope="module")
def recs(spark, odd):
    """(msg_id, arrival_ts, value, fields or None) per record."""
    raw = spark.read.parquet(f"{odd}/request_messages.parquet").collect()
    return [(r.msg_id, r.arrival_ts, r.value, brute.parse_request(r.value)) for r in raw]


@pytest.fixture(scope="module")
def store_rows(spark, odd):
    return {r.locator: (bytes(r.content) if r.content is not None else None)
            for r in spark.read.parquet(f"{odd}/document_store.parquet").collect()}


def _fetched(f, store_rows):
    return f["ws_c_nr"] is not None and store_rows.get(f["ws_c_nr"]) is not None


def test_court_daily_volume(spark, odd, recs):
    msgs, docs = collections.Counter(), collections.defaultdict(set)
    for _, ts, _, f in recs:
        if f is None:
            continue
        key = (f["t_n_jbfy"], ts.date())
        msgs[key] += 1
        if f["fbId"] is not None:
            docs[key].add(f["fbId"])
    want = collections.Counter((k[0], k[1], n, len(docs[k])) for k, n in msgs.items())
    got = collections.Counter(tuple(r) for r in requests.court_daily_volume(spark, odd).collect())
    assert got == want


def test_top_courts(spark, odd, recs):
    counts = collections.Counter(f["t_n_jbfy"] for _, _, _, f in recs if f and f["t_n_jbfy"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    want = [(i + 1, c, n) for i, (c, n) in enumerate(ranked)]
    got = [tuple(r) for r in requests.top_courts(spark, odd).orderBy("rank").collect()]
    assert got == want


def test_dedupe_requests(spark, odd, recs):
    groups = {}
    for _, ts, _, f in recs:
        if f is None:
            continue
        key = tuple(f[k] for k in brute.FIELDS)
        n, first = groups.get(key, (0, ts))
        groups[key] = (n + 1, min(first, ts))
    got = {tuple(r[k] for k in brute.FIELDS): (r.messages, r.first_arrival) for r in requests.dedupe_requests(spark, odd).collect()}
    assert got == groups


def test_request_field_profile(spark, odd, recs):
    valid = [f for _, _, _, f in recs if f]
    got = {r.field: (r.nulls, r.empties, r.distinct_values, r.max_bytes) for r in requests.request_field_profile(spark, odd).collect()}
    for k in brute.FIELDS:
        vals = [f[k] for f in valid]
        present = [v for v in vals if v is not None]
        want = (vals.count(None), present.count(""), len(set(present)), max((len(v.encode()) for v in present), default=None))
        assert got[k] == want, k


def test_schema_mix_and_host_error_rates(spark, odd, recs, store_rows):
    mix = collections.defaultdict(lambda: [0, 0, 0])
    hosts = collections.defaultdict(lambda: [0, 0])
    for _, _, _, f in recs:
        if f is None:
            continue
        ok = _fetched(f, store_rows)
        m = mix[(f["database"], f["schema"])]
        m[0] += 1
        m[1] += ok
        m[2] += len(store_rows[f["ws_c_nr"]]) if ok else 0
        h = hosts[f["host"]]
        h[0] += 1
        h[1] += not ok
    got = {(r.database, r.schema): [r.requests, r.published, r.bytes] for r in flow.schema_mix(spark, odd).collect()}
    assert got == dict(mix)
    got_h = {r.host: (r.requests, r.fetch_errors, r.error_rate) for r in flow.fetch_error_rate_by_host(spark, odd).collect()}
    assert got_h == {h: (n, e, e / n) for h, (n, e) in hosts.items()}


def test_unrequested_and_near_misses(spark, odd, recs, store_rows):
    wanted = {f["ws_c_nr"] for _, _, _, f in recs if f and f["ws_c_nr"] is not None}
    want = {(loc, len(c) if c is not None else None) for loc, c in store_rows.items() if loc not in wanted}
    assert {tuple(r) for r in flow.unrequested_documents(spark, odd).collect()} == want

    loose = collections.defaultdict(list)
    for loc in store_rows:
        loose[loc.strip().lower()].append(loc)
    near = []
    for msg_id, _, _, f in recs:
        if f and f["ws_c_nr"] is not None and f["ws_c_nr"] not in store_rows:
            hits = loose.get(f["ws_c_nr"].strip().lower())
            if hits:
                near.append((msg_id, f["ws_c_nr"], min(hits, key=lambda s: s.encode())))
    assert collections.Counter(tuple(r) for r in flow.locator_near_misses(spark, odd).collect()) == collections.Counter(near)


def test_routing_laws(spark, odd):
    for r in flow.routing_balance(spark, odd, run_date=DAY).collect():
        assert r.records == r.parse_errors + r.fetch_errors + r.output
        assert r.output == r.archived + r.write_errors
    total = flow.message_outcomes(spark, odd, run_date=DAY).count()
    assert total == spark.read.parquet(f"{odd}/request_messages.parquet").count()


def test_message_outcomes_are_equal_for_equal_ids(spark, odd):
    rows = flow.message_outcomes(spark, odd, run_date=DAY).distinct().groupBy("msg_id").count()
    assert rows.where(F.col("count") > 1).count() == 0


def test_archive_collisions(spark, odd, recs, store_rows):
    groups = collections.defaultdict(list)
    for _, _, _, f in recs:
        if f is None or not _fetched(f, store_rows):
            continue
        rel = brute.archive_dir(f, DAY) + brute.archive_name(f)
        if brute.path_ok(rel):
            groups[rel].append((store_rows[f["ws_c_nr"]], tuple(f[k] for k in brute.FIELDS)))
    want = {rel: (len(v), len({c for c, _ in v}), len({q for _, q in v})) for rel, v in groups.items() if len(v) >= 2}
    got = {r.rel_path: (r.records, r.contents, r.requests) for r in flow.archive_collisions(spark, odd, run_date=DAY).collect()}
    assert got == want


def test_store_quality_jobs(spark, odd, store_rows):
    q = {r.locator: (r.valid_utf8, r.replacements, r.chars) for r in store.text_decode_quality(spark, odd).collect()}
    kinds = collections.defaultdict(lambda: [0, 0])
    for loc, c in store_rows.items():
        if c is None:
            assert q[loc] == (None, None, None)
            kind = "missing"
        else:
            text = c.decode("utf-8", "replace")
            try:
                c.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            assert q[loc] == (valid, text.count("�") - c.count("�".encode()), len(text)), loc
            kind = ("empty" if not c else "pdf" if c.startswith(b"%PDF-") else "zip" if c.startswith(b"PK\x03\x04")
                    else "utf8" if valid else "other")
        kinds[kind][0] += 1
        kinds[kind][1] += len(c) if c else 0
    got = {r.kind: [r.entries, r.bytes] for r in store.content_type_mix(spark, odd).collect()}
    assert got == dict(kinds)


def test_size_quantiles_within_rank_bound(spark, sf001):
    sizes = sorted(len(r.content) for r in spark.read.parquet(f"{sf001}/document_store.parquet").collect() if r.content is not None)
    n = len(sizes)
    row = store.content_size_quantiles(spark, sf001).collect()[0]
    assert row.entries == n and row.max_size == sizes[-1]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(1 for s in sizes if s < v)
        hi = sum(1 for s in sizes if s <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approximate_jobs_within_bounds(spark, sf001, request):
    recs_ = [(r.arrival_ts, brute.parse_request(r.value)) for r in spark.read.parquet(f"{sf001}/request_messages.parquet").collect()]
    valid = [(ts, f) for ts, f in recs_ if f]
    per_day = collections.defaultdict(set)
    for ts, f in valid:
        if f["ws_c_nr"] is not None:
            per_day[ts.date()].add(f["ws_c_nr"])
    got = {r.day: r.locators for r in requests.approx_distinct_locators_daily(spark, sf001).collect()}
    for day, locs in per_day.items():
        exact = len(locs)
        assert got[day] == exact if exact < 100 else abs(got[day] - exact) <= 0.05 * exact
    n = len(valid)
    counts = collections.Counter(f["ws_c_nr"] for _, f in valid if f["ws_c_nr"] is not None)
    top = {r.locator: r.requests for r in requests.approx_top_locators(spark, sf001).collect()}
    for loc, c in counts.items():
        if c >= 0.005 * n:
            assert loc in top
        if c < 0.0025 * n:
            assert loc not in top
    for loc, c in top.items():
        assert abs(c - counts[loc]) <= 0.0005 * n


def test_dead_letter_routing(spark, odd):
    want = {}
    for r in spark.read.parquet(f"{odd}/dead_letters.parquet").collect():
        if r.topic == "doc-fetch-failed":
            want[r.msg_id] = "fetch"
        else:
            pairs = brute.object_pairs(r.value, lenient=False)
            bean = dict(pairs).get("wsBean") if pairs else None
            want[r.msg_id] = "write" if bean is not None and bean[0] == "obj" else "parse"
    got = {r.msg_id: r.stage for r in dead_letters.route_dead_letters(spark, odd).collect()}
    assert got == want
    counts = dead_letters.dead_letter_counts(spark, odd).agg(F.sum("letters")).first()[0]
    assert counts == len(want)


def test_replay_fetch_errors(spark, odd, store_rows):
    want = {}
    for r in spark.read.parquet(f"{odd}/dead_letters.parquet").where("topic = 'doc-fetch-failed'").collect():
        f = brute.parse_request(r.value)
        if f is None:
            want[r.msg_id] = ("parse_error", r.value)
        elif _fetched(f, store_rows):
            want[r.msg_id] = ("output", brute.envelope(store_rows[f["ws_c_nr"]], f))
        else:
            want[r.msg_id] = ("fetch_error", brute.request_json(f))
    got = {r.msg_id: (r.outcome, r.value) for r in dead_letters.replay_fetch_errors(spark, odd).collect()}
    assert got == want


def test_archive_envelopes_agrees_with_validation(spark, odd, tmp_path):
    root = str(tmp_path / "archive")
    report = {r.msg_id: r for r in envelopes.archive_envelopes(spark, odd, root=root, run_date=DAY).collect()}
    valid = {r.msg_id: r.valid for r in envelopes.validate_envelopes(spark, odd, run_date=DAY).collect()}
    assert set(report) == set(valid)
    for msg_id, r in report.items():
        assert (r.status == "written") == valid[msg_id]
        if r.status == "written":
            data = open(f"{root}/{r.rel_path}", "rb").read()
            assert (len(data), hashlib.md5(data).hexdigest()) == (r.size, r.md5) or r.rel_path in {
                x.rel_path for x in report.values() if x.msg_id != msg_id and x.status == "written"}


def test_archive_reconcile(spark, odd):
    files = collections.defaultdict(set)
    for r in spark.read.parquet(f"{odd}/archive_files.parquet").collect():
        parts = r.path[len("/srv/wsarchive/"):].split("/")
        files["/".join(parts[:3] + parts[4:])].add(bytes(r.content))
    docs = collections.defaultdict(set)
    for r in spark.read.parquet(f"{odd}/published_envelopes.parquet").collect():
        pairs = brute.object_pairs(r.value, lenient=False)
        if pairs is None:
            continue
        obj = dict(pairs)
        b64 = obj.get("base64File")
        data = brute.strict_b64decode(b64[1]) if b64 and b64[0] == "str" else None
        bean = obj.get("wsBean")
        if data is None or bean is None or bean[0] != "obj":
            continue
        f = brute.fields_from_pairs(bean[1])
        if f["ws_c_nr"] is None:
            continue
        name = brute.archive_name(f)
        docs[brute.archive_dir(f, "x")[:-2] + name].add(data)
    want = {d: ("archived" if contents & files.get(d, set()) else "differs" if d in files else "missing") for d, contents in docs.items()}
    got = {r.doc_path: r.status for r in envelopes.archive_reconcile(spark, odd).collect()}
    assert got == want


def test_catalog_merge_is_idempotent_and_order_free(spark, odd, tmp_path):
    listing = spark.read.parquet(f"{odd}/archive_files.parquet")
    cut = listing.agg(F.percentile_approx("modificationTime", 0.5)).first()[0]
    whole = archive.catalog_from_index(archive.file_index(listing, "/srv/wsarchive/"))
    want = sorted((tuple(r) for r in whole.collect()), key=repr)
    cat = str(tmp_path / "catalog")
    import os

    os.makedirs(cat)
    archive.upsert_catalog(spark, cat, listing.where(F.col("modificationTime") <= cut), "/srv/wsarchive/")
    archive.upsert_catalog(spark, cat, listing.where(F.col("modificationTime") > cut), "/srv/wsarchive/")
    merged = archive.upsert_catalog(spark, cat, listing, "/srv/wsarchive/")
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == want


def test_locator_conflicts(spark, odd, recs):
    groups = collections.defaultdict(list)
    for _, _, _, f in recs:
        if f is None or f["ws_c_nr"] is None:
            continue
        undated = brute.archive_dir(f, "x")[:-2] + brute.archive_name(f)
        groups[f["ws_c_nr"]].append((tuple(f[k] for k in brute.FIELDS), undated))
    want = {loc: (len(v), len({q for q, _ in v}), len({p for _, p in v})) for loc, v in groups.items()
            if len({p for _, p in v}) >= 2}
    got = {r.locator: (r.records, r.requests, r.paths) for r in flow.locator_conflicts(spark, odd).collect()}
    assert got == want


def test_fetch_retry_backlog(spark, odd, store_rows):
    letters = spark.read.parquet(f"{odd}/dead_letters.parquet").collect()
    as_of = max(r.arrival_ts for r in letters)
    groups = collections.defaultdict(list)
    for r in letters:
        if r.topic != "doc-fetch-failed":
            continue
        f = brute.parse_request(r.value)
        court = f["t_n_jbfy"] if f else None
        ok = bool(f) and _fetched(f, store_rows)
        groups[court].append((ok, (as_of - r.arrival_ts).total_seconds() / 86400.0))
    got = {r.t_n_jbfy: (r.letters, r.replayable, round(r.oldest_days, 6), round(r.mean_days, 6))
           for r in dead_letters.fetch_retry_backlog(spark, odd).collect()}
    want = {c: (len(v), sum(ok for ok, _ in v), round(max(a for _, a in v), 6), round(sum(a for _, a in v) / len(v), 6))
            for c, v in groups.items()}
    assert got == want


def test_saved_digests_give_the_same_results(spark, odd, tmp_path):
    import shutil

    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("request_messages", "document_store", "archive_files", "dead_letters"):
        shutil.copy(f"{odd}/{name}.parquet", tables / f"{name}.parquet")
    store.content_digests(spark, str(tables)).write.parquet(str(tables / "document_digests.parquet"))
    for job in (flow.fetch_documents, flow.schema_mix, flow.unrequested_documents, archive.stale_archive_files,
                dead_letters.fetch_retry_backlog):
        with_saved = collections.Counter(tuple(r) for r in job(spark, str(tables)).collect())
        hashed = collections.Counter(tuple(r) for r in job(spark, odd).collect())
        assert with_saved == hashed, job.__name__


def test_archive_orphans(spark, odd, recs):
    named = set()
    for _, _, _, f in recs:
        if f and f["ws_c_nr"] is not None:
            named.add(brute.archive_dir(f, "x")[:-2] + brute.archive_name(f))
    for r in spark.read.parquet(f"{odd}/published_envelopes.parquet").collect():
        pairs = brute.object_pairs(r.value, lenient=False)
        bean = dict(pairs).get("wsBean") if pairs else None
        if bean is None or bean[0] != "obj":
            continue
        f = brute.fields_from_pairs(bean[1])
        if f["ws_c_nr"] is not None:
            named.add(brute.archive_dir(f, "x")[:-2] + brute.archive_name(f))
    want = set()
    for r in spark.read.parquet(f"{odd}/archive_files.parquet").collect():
        rel = r.path[len("/srv/wsarchive/"):]
        parts = rel.split("/")
        doc = "/".join(parts[:3] + parts[4:])
        if doc not in named:
            want.add((rel, doc, r.length))
    got = {tuple(r) for r in envelopes.archive_orphans(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 3, 16])
def test_late_arrivals_do_not_depend_on_the_block_size(spark, odd, block):
    whole = collections.Counter(tuple(r) for r in requests.late_arrivals(spark, odd).collect())
    blocked = collections.Counter(tuple(r) for r in requests.late_arrivals(spark, odd, block=block).collect())
    assert blocked == whole


@pytest.mark.parametrize("block", [2, 5])
def test_late_arrivals_blocked_match_brute_force(spark, odd, block):
    rows = spark.read.parquet(f"{odd}/request_messages.parquet").select("msg_id", "msg_partition", "msg_offset", "arrival_ts").collect()
    by_part = collections.defaultdict(list)
    for r in rows:
        by_part[r.msg_partition].append(r)
    want = collections.Counter()
    for part, rs in by_part.items():
        for r in rs:
            earlier = [x.arrival_ts for x in rs if x.msg_offset < r.msg_offset]
            if earlier and max(earlier) > r.arrival_ts:
                want[(r.msg_id, part, r.msg_offset, round((max(earlier) - r.arrival_ts).total_seconds(), 6))] += 1
    got = collections.Counter((r.msg_id, r.msg_partition, r.msg_offset, round(r.lateness_s, 6))
                              for r in requests.late_arrivals(spark, odd, block=block).collect())
    assert got == want


def test_quarantine_and_write_error_outputs_keep_envelopes_unchanged(spark, odd, tmp_path):
    raw = {r.msg_id: r.value for r in spark.read.parquet(f"{odd}/published_envelopes.parquet").collect()}
    checks = {r.msg_id: r.valid for r in envelopes.validate_envelopes(
        spark, odd, run_date=DAY, quarantine_dir=str(tmp_path / "quarantine")).collect()}
    quarantined = {r.msg_id: r.value for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert quarantined == {m: raw[m] for m, ok in checks.items() if not ok}

    report = envelopes.archive_envelopes(spark, odd, root=str(tmp_path / "archive"), run_date=DAY,
                                         write_errors_dir=str(tmp_path / "write-errors"))
    failed = {r.msg_id for r in report.collect() if r.status == "write_error"}
    letters = spark.read.parquet(str(tmp_path / "write-errors")).collect()
    assert {r.msg_id: r.value for r in letters} == {m: raw[m] for m in failed}
    assert {r.stage for r in letters} <= {"write"}


def test_replay_publishes_archives_and_sends_failures_back(spark, odd, tmp_path):
    from writflow.streaming.ingest import IngestDestinations, read_outputs

    dests = IngestDestinations.under(str(tmp_path / "topics"))
    rows = dead_letters.replay_fetch_errors(spark, odd, root=str(tmp_path / "archive"), run_date=DAY, destinations=dests)
    by_outcome = collections.defaultdict(collections.Counter)
    for r in rows.collect():
        by_outcome[r.outcome][r.value] += 1
    written = collections.defaultdict(collections.Counter)
    for r in read_outputs(spark, dests).collect():
        written[r.destination][r.value] += 1
    assert written["output"] == by_outcome["output"]
    assert written["fetch_errors"] == by_outcome["fetch_error"]
    assert written["parse_errors"] == by_outcome["parse_error"]
    assert not written["write_errors"] - by_outcome["output"]
    files = sum(len(fs) for _, _, fs in os.walk(tmp_path / "archive"))
    assert 0 < files <= sum(by_outcome["output"].values())
