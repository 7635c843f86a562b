"""Plan checks for jobs that must not shuffle document bytes."""

import contextlib
import io
import re

import pytest

from writflow.plans import archive, dead_letters, flow, requests, store

DIGEST_ONLY = [
    flow.fetch_documents,
    flow.schema_mix,
    flow.message_outcomes,
    flow.routing_balance,
    flow.fetch_error_letters,
    flow.fetch_error_rate_by_host,
    flow.unrequested_documents,
    flow.archive_collisions,
    flow.oversize_envelopes,
    store.duplicate_content_groups,
    archive.stale_archive_files,
    dead_letters.fetch_retry_backlog,
    requests.court_daily_volume,
]


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def hash_exchange_inputs(plan: str) -> list[str]:
    """The input column lists of every hash-partitioned exchange in a formatted plan."""
    inputs = []
    for section in re.split(r"\n\(\d+\) ", plan):
        if section.startswith("Exchange") and "hashpartitioning" in section:
            m = re.search(r"Input \[\d+\]: \[(.*?)\]", section)
            if m:
                inputs.append(m.group(1))
    return inputs


@pytest.mark.parametrize("job", DIGEST_ONLY, ids=[j.__name__ for j in DIGEST_ONLY])
def test_no_document_bytes_are_shuffled(spark, sf001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = hash_exchange_inputs(plan)
    assert exchanges, "expected at least one shuffle"
    for columns in exchanges:
        assert not re.search(r"\bcontent#", columns), columns


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = _formatted(requests.court_daily_volume(spark, sf001))
    assert "partial_count" in plan


def test_the_check_sees_bytes_where_a_job_needs_them(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(flow.publish_fetchable_requests(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any(re.search(r"\bcontent#", cols) for cols in hash_exchange_inputs(plan))
