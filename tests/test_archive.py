import hashlib
import os

from pyspark.sql import functions as F

from tests import brute
from writflow.operators.archive import archive_dir, archive_name, list_files, path_problem, write_files
from writflow.plans import flow, ingest
from writflow.schema import REQUEST_FIELDS


def _fields_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in REQUEST_FIELDS) for r in rows], ", ".join(f"{f} string" for f in REQUEST_FIELDS))


def test_dir_and_name_example(spark):
    row = {"fbId": "15", "host": "h1", "database": "north", "schema": "civil", "t_c_baah": "(2021)民初1号", "ws_c_nr": "a/b.doc"}
    df = _fields_df(spark, [row, {**row, "ws_c_nr": None, "host": None}])
    got = df.select(archive_dir(F.to_date(F.lit("2024-01-15"))).alias("d"), archive_name().alias("n")).collect()
    assert got[0].d == "h1/north/civil/2024-01-15/"
    assert got[0].n == "15&civil&null&(2021)民初1号&a#b.doc"
    assert got[1].d == "null/north/civil/2024-01-15/" and got[1].n is None


def test_path_rules(spark):
    cases = ["a/b/c/2024-01-01/x", "../../b/c/d/x", "a/../../x", "a/./b/../x", "x" * 255, "x" * 256, "北" * 85, "北" * 86,
             "a//b/x", None, "h/../db/s/d/f"]
    df = spark.createDataFrame([(c,) for c in cases], "p string").select("p", path_problem(F.col("p")).alias("problem"))
    for r in df.collect():
        assert (r.problem is None) == brute.path_ok(r.p), r.p


def test_write_and_list_round_trip(spark, tmp_path):
    root = str(tmp_path / "root")
    # Names made up for the test, including characters file listings often mishandle.
    rows = [
        ("h/db/s/2024-01-01/a&b&null&c&d#e.txt", b"hello"),
        ("h/db/s/2024-01-01/empty", b""),
        ("h/db/s/2024-01-01/_under:colon", b"\x00\xff"),
        ("h/db/s/2024-01-01/a&b&null&c&d#e.txt", b"hello"),
        ("h/db/t/2024-01-02/dup", b"second"),
    ]
    df = spark.createDataFrame(rows, "rel_path string, content binary").repartition(3)
    report = write_files(df, root).collect()
    assert all(r.written for r in report)
    files = {r.rel_path: (r.size, r.md5) for r in list_files(spark, root).collect()}
    want = {rel: (len(c), hashlib.md5(c).hexdigest()) for rel, c in rows}
    assert files == want


def test_existing_file_is_replaced_and_blocked_directory_fails(spark, tmp_path):
    root = tmp_path / "root"
    (root / "h").mkdir(parents=True)
    (root / "h" / "old").write_bytes(b"old bytes")
    (root / "blocked").write_bytes(b"a file where a directory is needed")
    df = spark.createDataFrame([("h/old", b"new"), ("blocked/x/y", b"z")], "rel_path string, content binary")
    got = {r.rel_path: r for r in write_files(df, str(root)).collect()}
    assert got["h/old"].written and (root / "h" / "old").read_bytes() == b"new"
    assert not got["blocked/x/y"].written and got["blocked/x/y"].write_error
    assert not any(n.startswith(".writflow-") for n in os.listdir(root / "h"))


def test_only_files_with_other_bytes_are_replaced(spark, tmp_path):
    # Files made up for the test; the link points at a file with the right bytes.
    (tmp_path / "same").write_bytes(b"a" * 3_000_000)
    (tmp_path / "other").write_bytes(b"a" * 2_999_999 + b"b")
    (tmp_path / "link").symlink_to(tmp_path / "same")
    before = {name: os.lstat(tmp_path / name).st_ino for name in ("same", "other", "link")}
    df = spark.createDataFrame([(name, b"a" * 3_000_000) for name in before], "rel_path string, content binary")
    report = write_files(df, str(tmp_path), keep_content=True).collect()
    assert all(r.written and r.content == b"a" * 3_000_000 for r in report)
    assert {name for name in before if os.lstat(tmp_path / name).st_ino == before[name]} == {"same"}
    assert all((tmp_path / name).read_bytes() == b"a" * 3_000_000 for name in before) and not (tmp_path / "link").is_symlink()


def test_write_errors_are_the_paths_that_fail_the_rules(spark, odd):
    store = {r.locator: r.content for r in spark.read.parquet(f"{odd}/document_store.parquet").collect()}
    day = "2026-04-01"
    want = []
    for r in spark.read.parquet(f"{odd}/request_messages.parquet").collect():
        f = brute.parse_request(r.value)
        if f is None or f["ws_c_nr"] is None or store.get(f["ws_c_nr"]) is None:
            continue
        name = brute.archive_name(f)
        if not brute.path_ok(brute.archive_dir(f, day) + name):
            want.append((r.msg_id, brute.envelope(bytes(store[f["ws_c_nr"]]), f)))
    got = [(r.msg_id, r.value) for r in flow.write_errors(spark, odd, run_date=day).collect()]
    assert sorted(got) == sorted(want)


def test_write_files_job_writes_each_fetched_path_once(spark, odd, tmp_path):
    root = str(tmp_path / "archive")
    day = "2026-04-01"
    store = {r.locator: r.content for r in spark.read.parquet(f"{odd}/document_store.parquet").collect()}
    want = {}
    for r in spark.read.parquet(f"{odd}/request_messages.parquet").collect():
        f = brute.parse_request(r.value)
        if f is None or f["ws_c_nr"] is None or store.get(f["ws_c_nr"]) is None:
            continue
        rel = brute.archive_dir(f, day) + brute.archive_name(f)
        if brute.path_ok(rel):
            data = bytes(store[f["ws_c_nr"]])
            want[rel] = (len(data), hashlib.md5(data).hexdigest())
    got = {r.rel_path: (r.size, r.md5) for r in ingest.write_files(spark, odd, root=root, run_date=day).collect()}
    assert got == want
    again = {r.rel_path: (r.size, r.md5) for r in ingest.write_files(spark, odd, root=root, run_date=day).collect()}
    assert again == want


def test_uri_roots_go_through_arrow_file_systems(spark, tmp_path):
    root_dir = tmp_path / "root"
    root = "file://" + str(root_dir)
    rows = [
        ("h/db/s/2024-01-01/a&b&null&c&d#e.txt", b"hello"),
        ("h/db/s/2024-01-01/empty", b""),
        ("h/db/s/2024-01-01/_under:colon", b"\x00\xff"),
        ("../escape", b"no"),
    ]
    df = spark.createDataFrame(rows, "rel_path string, content binary").repartition(2)
    report = {r.rel_path: r for r in write_files(df, root).collect()}
    assert not report["../escape"].written and not (tmp_path / "escape").exists()
    assert all(report[rel].written for rel, _ in rows[:3])
    listed = {r.rel_path: (r.size, r.md5) for r in list_files(spark, root).collect()}
    assert listed == {rel: (len(c), hashlib.md5(c).hexdigest()) for rel, c in rows[:3]}
    again = spark.createDataFrame([("h/db/s/2024-01-01/empty", b"now full")], "rel_path string, content binary")
    assert write_files(again, root).collect()[0].written
    assert (root_dir / "h/db/s/2024-01-01/empty").read_bytes() == b"now full"
    assert list_files(spark, "file://" + str(tmp_path / "missing")).count() == 0
