"""Repairing the archive: outdated and damaged files are written anew, once."""

import datetime as dt
import os

from tests import brute
from writflow.operators.archive import list_files
from writflow.plans import archive

ROOT = "/srv/wsarchive/"


def expected(files, store, day):
    """Rows for documents whose newest file differs from the store."""
    newest = {}
    for path, time, content in files:
        parts = path.removeprefix(ROOT).split("/")
        doc = "/".join(parts[:3] + parts[4:])
        newest[doc] = max(newest.get(doc, (time, path, content)), (time, path, content))
    rows = set()
    for _, path, content in newest.values():
        rel = path.removeprefix(ROOT)
        stored = store.get(rel.split("/")[-1].split("&")[-1].replace("#", "/"))
        if stored is not None and stored != content:
            parts = rel.split("/")
            parts[3] = day
            rows.add(("/".join(parts), rel, len(stored), brute.md5(stored)))
    return rows


def test_outdated_files_are_archived_again_once(spark, odd, tmp_path):
    listing = spark.read.parquet(f"{odd}/archive_files.parquet")
    files = [(r.path, r.modificationTime, bytes(r.content)) for r in listing.collect()]
    store = {r.locator: None if r.content is None else bytes(r.content) for r in spark.read.parquet(f"{odd}/document_store.parquet").collect()}
    root = str(tmp_path / "archive")
    got = archive.refresh_archive(spark, odd, root=root, run_date="2026-04-01").collect()
    want = expected(files, store, "2026-04-01")
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
    assert {tuple(r) for r in list_files(spark, root).collect()} == {(r.rel_path, r.size, r.md5) for r in got}

    # With the new files in the archive there is nothing left to do.
    tables, new = str(tmp_path / "tables"), []
    for r in got:
        with open(os.path.join(root, r.rel_path), "rb") as fh:
            content = fh.read()
        new.append((ROOT + r.rel_path, dt.datetime(2026, 4, 1, 3), len(content), content))
    listing.unionByName(spark.createDataFrame(new, listing.schema)).write.parquet(f"{tables}/archive_files.parquet")
    spark.read.parquet(f"{odd}/document_store.parquet").write.parquet(f"{tables}/document_store.parquet")
    again = str(tmp_path / "again")
    assert archive.refresh_archive(spark, tables, root=again, run_date="2026-04-02").count() == 0
    assert not os.path.exists(again)
