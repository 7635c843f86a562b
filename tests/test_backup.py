"""Backups of the archive: one copy of each content, and every day can be restored."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from writflow.plans import backup


def test_backup_and_restore(spark, odd, tmp_path):
    listing = spark.read.parquet(f"{odd}/archive_files.parquet")
    days, seen = collections.defaultdict(lambda: [0, 0, 0, 0]), set()
    rows = sorted((r.modificationTime, r.path, bytes(r.content)) for r in listing.collect())
    for time, _, content in rows:
        new = content not in seen
        seen.add(content)
        for i, n in enumerate([1, len(content), new, len(content) * new]):
            days[time.date()][i] += n
    want = {(day, *counts) for day, counts in days.items()}
    once = str(tmp_path / "once")
    assert {tuple(r) for r in backup.backup_archive(spark, odd, once).collect()} == want

    # In two runs, then again: the same rows, and nothing stored twice.
    parts, middle = str(tmp_path / "parts"), sorted(days)[len(days) // 2]
    backup.back_up(listing.where(F.to_date("modificationTime") <= F.lit(middle)), parts)
    assert {tuple(r) for r in backup.backup_archive(spark, odd, parts).collect()} == want
    assert {tuple(r) for r in backup.backup_archive(spark, odd, parts).collect()} == want
    assert spark.read.parquet(f"{parts}/contents").count() == len(seen)

    restored = {(r.modificationTime, r.path, bytes(r.content)) for r in backup.restore(spark, parts, str(middle)).collect()}
    assert restored == {r for r in rows if r[0].date() <= middle}
    assert backup.damaged_files(listing, parts, str(middle)).count() == 0
    changed = listing.withColumn("content", F.concat("content", F.lit(b"x"))).limit(3)
    assert backup.damaged_files(changed, parts, str(max(days) + dt.timedelta(days=1))).count() == 3
