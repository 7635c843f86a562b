import contextlib
import io

import pytest
from tests import brute
from writflow.operators.parse import parse_requests
from writflow.plans import requests as jobs
from writflow.schema import REQUEST_FIELDS

# Messages made up for the test: each pairs a raw text with the expected fbId,
# or with None when the text must be rejected.
CASES = [
    ("{}", None, True),
    ('{"fbId":7}', "7", True),
    ('{"fbId":{"k": 1}}', '{"k":1}', True),
    ('{"fbId":"x","other":1}', "x", True),
    ("{'fbId':'x'}", "x", True),
    ('{fbId:"x"}', "x", True),
    ('{"FB_ID":"x"}', "x", True),
    ('{"fb-id":"x"}', "x", True),
    ('{"fbId":"x","fbId":"y"}', "y", True),
    ('{"fbId":"x","FBID":null}', None, True),
    ('{"fbId":[1, 2]}', "[1,2]", True),
    ('{"fbId":true}', "true", True),
    ('{"fbId":"\\u5317 "}', "北 ", True),
    ('  {"fbId":"x"}\n', "x", True),
    ("", None, False),
    ("   ", None, False),
    ("null", None, False),
    (None, None, False),
    ("42", None, False),
    ('"just a string"', None, False),
    ("[]", None, False),
    ('[{"fbId":"x"}]', None, False),
    ('{"fbId":"x"', None, False),
    ('{"fbId":"x"} junk', None, False),
    ('{"fbId":"x"}] junk', None, False),
    ('{"fbId":"x"}{"fbId":"y"}', None, False),
    ('{"fbId":"x"},{"fbId":"y"}', None, False),
    ('{"fbId":"x"},{}] junk', None, False),
    ('{"fbId":"x",}', None, False),
    ('{"fbId":}', None, False),
    ("NaN", None, False),
    ("﻿", None, False),
    ("}{", None, False),
    ('{"fbId":"a\tb"}', None, False),
]


def test_parse_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "msg_id long, value string")
    got = {r.msg_id: r for r in parse_requests(df).collect()}
    for i, (text, fb, valid) in enumerate(CASES):
        assert got[i].valid is valid, text
        assert got[i].fbId == fb, text
        if not valid:
            assert all(got[i][f] is None for f in REQUEST_FIELDS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_matches_brute_force_on_whole_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = {r.msg_id: r.asDict() for r in jobs.parse_requests(spark, tables).collect()}
    raw = spark.read.parquet(f"{tables}/request_messages.parquet").select("msg_id", "value").collect()
    assert len(got) == len({r.msg_id for r in raw})
    for r in raw:
        want = brute.parse_request(r.value)
        row = got[r.msg_id]
        assert row["valid"] is (want is not None), r.value
        if want is not None:
            assert {f: row[f] for f in REQUEST_FIELDS} == want, r.value


def test_parse_keeps_one_row_per_record(spark, odd):
    n = spark.read.parquet(f"{odd}/request_messages.parquet").count()
    assert jobs.parse_requests(spark, odd).count() == n


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PURE_JOBS = ["parse_requests", "gate_by_hour", "encode_documents", "serialize_documents", "decode_documents",
             "archive_dirs", "archive_names", "fetch_documents", "write_errors"]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_expression_jobs_run_without_python(spark, sf001, name):
    from writflow.plans import envelopes, flow

    job = getattr(jobs, name, None) or getattr(flow, name, None) or getattr(envelopes, name)
    plan = plan_text(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
