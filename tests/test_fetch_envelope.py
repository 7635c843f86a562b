import base64

import pytest
from pyspark.sql import functions as F

from tests import brute
from writflow.functions.binary import base64_single_line, replacement_count, strict_base64_decode, utf8_text
from writflow.operators.envelope import decode_envelopes
from writflow.operators.fetch import attach_content, attach_digests, store_digests
from writflow.plans import flow


def _store(spark, tables):
    return {r.locator: r.content for r in spark.read.parquet(f"{tables}/document_store.parquet").collect()}


def _valid_requests(spark, tables):
    out = []
    for r in spark.read.parquet(f"{tables}/request_messages.parquet").select("msg_id", "value").collect():
        fields = brute.parse_request(r.value)
        if fields is not None:
            out.append((r.msg_id, fields))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fetch_documents_matches_lookup(spark, folder, request):
    tables = request.getfixturevalue(folder)
    store = _store(spark, tables)
    want = []
    for msg_id, f in _valid_requests(spark, tables):
        content = store.get(f["ws_c_nr"]) if f["ws_c_nr"] is not None else None
        ok = content is not None
        want.append((msg_id, f["ws_c_nr"], ok, len(content) if ok else None, brute.md5(bytes(content)) if ok else None))
    got = [tuple(r) for r in flow.fetch_documents(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_publish_and_fetch_errors_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    store = _store(spark, tables)
    published, failed = [], []
    for msg_id, f in _valid_requests(spark, tables):
        content = store.get(f["ws_c_nr"]) if f["ws_c_nr"] is not None else None
        if content is None:
            failed.append((msg_id, brute.request_json(f)))
        else:
            published.append((msg_id, brute.envelope(bytes(content), f)))
    got = [tuple(r) for r in flow.publish_fetchable_requests(spark, tables).collect()]
    assert sorted(got) == sorted(published)
    errs = flow.fetch_errors(spark, tables).collect()
    assert sorted((r.msg_id, r.value) for r in errs) == sorted(failed)
    assert {r.stage for r in errs} <= {"fetch"}


def test_fetch_error_json_parses_back_to_the_same_request(spark, odd):
    for r in flow.fetch_errors(spark, odd).collect():
        fields = brute.parse_request(r.value)
        assert fields is not None and brute.request_json(fields) == r.value


def test_parse_errors_keep_raw_value(spark, odd):
    raw = spark.read.parquet(f"{odd}/request_messages.parquet").collect()
    want = sorted(((r.msg_id, r.value) for r in raw if brute.parse_request(r.value) is None), key=repr)
    got = sorted(((r.msg_id, r.value) for r in flow.parse_errors(spark, odd).collect()), key=repr)
    assert got == want
    valid = flow.message_outcomes(spark, odd).where(F.col("outcome") != "parse_error").count()
    assert len(got) + valid == len(raw)


def test_base64_is_single_line_and_padded(spark):
    rows = [(bytes(range(58)),), (b"",), (bytes(1000),), (b"a",)]
    df = spark.createDataFrame(rows, "c binary").select(base64_single_line(F.col("c")).alias("b"))
    got = [r.b for r in df.collect()]
    assert got == [base64.b64encode(r[0]).decode() for r in rows]
    assert len(got[0]) == 80 and got[1] == ""


def test_base64_is_single_line_when_the_session_breaks_lines(spark):
    spark.conf.set("spark.sql.legacy.chunkBase64String.enabled", "true")
    try:
        df = spark.createDataFrame([(bytes(1000),)], "c binary")
        assert "\r\n" in df.select(F.base64("c")).first()[0]
        assert df.select(base64_single_line(F.col("c"))).first()[0] == base64.b64encode(bytes(1000)).decode()
    finally:
        spark.conf.unset("spark.sql.legacy.chunkBase64String.enabled")


def test_strict_base64_decoding(spark):
    cases = ["YQ==", "YQ", "", "YQ=", "Y", "Y!Q=", "-_-_", "YQ==YQ==", "YQ\r\n", "YQ ==", None, "aGVsbG8=", "aGVsbG8"]
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", strict_base64_decode(F.col("t")).alias("b"))
    got = {r.t: r.b for r in df.collect()}
    for c in cases:
        want = brute.strict_b64decode(c)
        assert (bytes(got[c]) if got[c] is not None else None) == want, c
    assert bytes(got["YQ"]) == b"a" and bytes(got[""]) == b""


def test_utf8_decoding_replaces_each_maximal_invalid_subpart(spark):
    # Byte strings made up for the test, including invalid UTF-8.
    samples = [b"a\xffb", b"", "北京".encode(), b"\xe2\xef\xbf\xbd", b"\xf0\x9f\x98", b"\xc3", "ok�".encode(), b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(s,) for s in samples], "c binary")
    got = df.select(utf8_text(F.col("c")).alias("t"), replacement_count(F.col("c")).alias("n")).collect()
    for s, r in zip(samples, got):
        text = s.decode("utf-8", "replace")
        assert r.t == text, s
        assert r.n == text.count("�") - s.count("�".encode()), s


def test_decode_documents_matches_brute_force(spark, odd):
    import json

    want = {}
    for r in spark.read.parquet(f"{odd}/published_envelopes.parquet").collect():
        ok, data = False, None
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and brute.object_pairs(r.value, lenient=False) is not None:
            data = brute.strict_b64decode(obj.get("base64File"))
            ok = data is not None
        want[r.msg_id] = (ok, len(data) if ok else None, brute.md5(data) if ok else None)
    got = {r.msg_id: (r.ok, r.size, r.md5) for r in flow_decode(spark, odd)}
    assert got == want


def flow_decode(spark, tables):
    from writflow.plans.envelopes import decode_documents

    return decode_documents(spark, tables).collect()


def test_fetch_text_replaces_invalid_bytes(spark, odd):
    store = _store(spark, odd)
    got = {r.msg_id: r.text for r in flow.fetch_text(spark, odd).collect()}
    for msg_id, f in _valid_requests(spark, odd):
        content = store.get(f["ws_c_nr"]) if f["ws_c_nr"] is not None else None
        assert got[msg_id] == (None if content is None else bytes(content).decode("utf-8", "replace"))


def test_lookup_sets_null_locators_aside(spark):
    reqs = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "A")], "msg_id long, ws_c_nr string")
    store = spark.createDataFrame([("a", b"x"), ("b", None)], "locator string, content binary")
    got = {r.msg_id: (r.fetched, r.content) for r in attach_content(reqs, store).collect()}
    assert got == {1: (True, bytearray(b"x")), 2: (False, None), 3: (False, None), 4: (False, None)}
    dig = {r.msg_id: (r.fetched, r.size) for r in attach_digests(reqs, store_digests(store)).collect()}
    assert dig == {1: (True, 1), 2: (False, None), 3: (False, None), 4: (False, None)}


def test_envelope_example(spark):
    df = spark.createDataFrame(
        [(1, '{"base64File":"aGVsbG8=","wsBean":{"fbId":"15","ws_c_nr":"a/b.doc"}}')], "msg_id long, value string"
    )
    row = decode_envelopes(df).collect()[0]
    assert row.ok and bytes(row.content) == b"hello" and row.fbId == "15" and row.ws_c_nr == "a/b.doc"


def test_base64_file_must_be_a_json_string(spark):
    # Envelopes made up for the test.
    rows = [
        (1, '{"base64File":"YQ==","wsBean":{"ws_c_nr":"a"}}'),
        (2, '{"base64File":1234,"wsBean":{"ws_c_nr":"a"}}'),
        (3, '{"wsBean":{"ws_c_nr":"a","note":"\\"base64File\\":\\"YQ\\""},"base64File":12}'),
        (4, '{ "wsBean" : {"ws_c_nr":"a"} , "base64File" : "YWI=" }'),
        (5, '{"base64File":null,"wsBean":{}}'),
    ]
    got = {r.msg_id: (r.ok, bytes(r.content) if r.content is not None else None)
           for r in decode_envelopes(spark.createDataFrame(rows, "msg_id long, value string")).collect()}
    assert got == {1: (True, b"a"), 2: (False, None), 3: (False, None), 4: (True, b"ab"), 5: (False, None)}


def test_dead_letters_reach_their_destination(spark, odd, tmp_path):
    from writflow.sources.topics import Destination

    dest = Destination(str(tmp_path))
    jobs = {"parse_errors": flow.parse_errors, "fetch_errors": flow.fetch_errors, "write_errors": flow.write_errors}
    for output, job in jobs.items():
        letters = sorted(map(repr, job(spark, odd, destination=dest).collect()))
        sent = dest.read(spark, output).select("msg_id", "value", "stage", "reason")
        assert letters == sorted(map(repr, sent.collect()))
