"""JSON values keep their text and their types."""

import json

import pytest

from writflow.functions.json import with_envelope_parts, with_request_fields
from writflow.operators.fetch import asked_documents, attach_content


@pytest.mark.parametrize("number", ["1.50", "1e3", "-0", "12345678901234567890.123456789", "7"])
def test_numbers_keep_their_text(spark, number):
    text = '{"fbId": %s, host: \'a: 1.50, "b"\', "database":{"x":[%s ,"2.50"]}, "t1.50":3 , "schema":"s\\\\"}' % (number, number)
    row = with_request_fields(spark.createDataFrame([(text,)], "value string"), "value", []).first()
    assert row.valid
    assert row.fbId == number
    assert row.host == 'a: 1.50, "b"'
    assert row.database == '{"x":[%s,"2.50"]}' % number
    assert row.schema == "s\\"


@pytest.mark.parametrize("text", ['{"fbId": 01}', '{"fbId": 1.}', '{"fbId": 1.5 2.5}', '1.5', '{"fbId": "a}'])
def test_malformed_numbers_and_texts_stay_invalid(spark, text):
    assert not with_request_fields(spark.createDataFrame([(text,)], "value string"), "value", []).first().valid


def test_very_long_strings_with_escapes_parse(spark):
    text = json.dumps({"fbId": '"\\' * 500_000, "host": 2})
    row = with_request_fields(spark.createDataFrame([(text,)], "value string"), "value", []).first()
    assert row.valid and row.host == "2" and len(row.fbId) == 1_000_000


def test_envelope_members_have_their_json_types(spark):
    bean = {"ws_c_nr": "a"}
    cases = {
        "object": (json.dumps({"base64File": "QUJD", "wsBean": bean}), "QUJD", True),
        "escaped key": ('{"base64\\u0046ile":"QUJD","wsBean":{}}', "QUJD", True),
        "string that looks like an object": (json.dumps({"base64File": "QUJD", "wsBean": json.dumps(bean)}), "QUJD", False),
        "number": ('{"base64File":1234,"wsBean":{"base64File":"QUJD"}}', None, True),
        "digits": ('{"base64File":"1234","wsBean":{}}', "1234", True),
        "boolean": ('{"base64File":true,"wsBean":{}}', None, True),
        "word": ('{"base64File":"true","wsBean":{}}', "true", True),
        "missing": ('{"other":1}', None, False),
    }
    rows = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "name string, value string")
    got = {r.name: (r.base64File_text, r.bean_keys is not None) for r in with_envelope_parts(rows, "value").collect()}
    assert got == {k: v[1:] for k, v in cases.items()}


def test_only_asked_documents_are_looked_up(spark):
    store = spark.createDataFrame([("a", b"1"), ("b", b"2"), ("c", None)], "locator string, content binary")
    requests = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "x"), (5, "c")], "id int, ws_c_nr string")
    asked = asked_documents(requests, store)
    assert sorted(r.locator for r in asked.collect()) == ["a", "c"]
    assert "BroadcastHashJoin" in asked._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r.fetched for r in attach_content(requests, asked).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_text_folders_give_ids_and_arrival_times(spark, tmp_path):
    from writflow.sources.topics import read_requests

    for name in ("a", "b"):
        (tmp_path / name).write_text('{"fbId":1}')
    rows = read_requests(spark, str(tmp_path), "text", stream=False).collect()
    assert len({r.msg_id for r in rows}) == 2
    assert all(r.arrival_ts is not None for r in rows)
