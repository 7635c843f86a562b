"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

import math

import duckdb
import pytest

from writflow.plans import archive, dead_letters, envelopes, requests, store

TABLES = ["request_messages", "document_store", "published_envelopes", "dead_letters", "archive_files"]

PAIRS = [
    (store.content_digests, store.STORE_DIGESTS_SQL),
    (store.duplicate_content_groups, store.SHARED_CONTENT_SQL),
    (store.content_type_mix, store.CONTENT_KINDS_SQL),
    (archive.read_archive, archive.ARCHIVED_FILES_SQL),
    (archive.archive_inventory, archive.ARCHIVE_INVENTORY_SQL),
    (archive.archive_catalog_upsert, archive.LATEST_ARCHIVED_VERSIONS_SQL),
    (archive.stale_archive_files, archive.STALE_FILES_SQL),
    (requests.duplicate_deliveries, requests.REDELIVERED_RECORDS_SQL),
    (requests.late_arrivals, requests.OUT_OF_ORDER_ARRIVALS_SQL),
    (requests.gate_by_hour, requests.NIGHTLY_GATE_SQL),
    (requests.gate_release_counts, requests.NIGHTLY_RELEASES_SQL),
    (requests.gate_wait_stats, requests.NIGHTLY_WAITS_SQL),
    (envelopes.duplicate_publications, envelopes.REPEATED_ENVELOPES_SQL),
    (dead_letters.route_dead_letters, dead_letters.DEAD_LETTER_STAGES_SQL),
    (dead_letters.dead_letter_counts, dead_letters.DEAD_LETTER_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def run_sql(tables: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_expected_sql(spark, folder, job, sql, request):
    tables = request.getfixturevalue(folder)
    cols, want = run_sql(tables, sql)
    df = job(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)
