"""The hour gate on a live stream: batches wait for the opening and are never dropped."""

import datetime as dt
import os

from pyspark.sql import functions as F

from writflow.schema import MESSAGE_TYPE
from writflow.sources.topics import read_requests
from writflow.streaming.clock import ArrivalClock, is_open
from writflow.streaming.ingest import IngestDestinations, read_outputs, start_ingest

D = dt.datetime


def _request(i: int) -> str:
    # A request made up for the test.
    return '{"fbId":"%d","host":"h","database":"d","schema":"s","ws_c_nr":"doc-%d"}' % (i, i % 2)


def test_each_batch_waits_for_the_opening(spark, tmp_path):
    inbox = tmp_path / "inbox"
    arrivals = [
        [D(2026, 3, 1, 9, 0), D(2026, 3, 1, 10, 30)],  # closed: released at 22:00 the same day
        [D(2026, 3, 1, 23, 15)],                        # open
        [D(2026, 3, 2, 4, 59, 59), D(2026, 3, 2, 5, 0)],  # the second one waits until 22:00
    ]
    i = 0
    for n, batch in enumerate(arrivals):
        rows = []
        for ts in batch:
            rows.append((i, 0, i, None, ts, _request(i)))
            i += 1
        spark.createDataFrame(rows, MESSAGE_TYPE).coalesce(1).write.parquet(str(inbox / f"part{n}"))
    store = spark.createDataFrame([("doc-0", b"zero"), ("doc-1", b"one")], "locator string, content binary")
    clock = ArrivalClock()
    seen = []

    def record(output: str, batch_id: int) -> None:
        if output == "output":
            seen.append((batch_id, clock.now()))

    dests = IngestDestinations.under(str(tmp_path / "topics"))
    query = start_ingest(
        read_requests(spark, str(inbox / "*" / "*.parquet"), options={"maxFilesPerTrigger": "1"}),
        root=str(tmp_path / "archive"),
        destinations=dests,
        checkpoint=str(tmp_path / "checkpoint"),
        store=store,
        gate=(22, 5),
        clock=clock,
        listener=record,
    )
    query.awaitTermination()
    assert query.exception() is None

    assert len(seen) == 3
    assert all(is_open(moment, (22, 5)) for _, moment in seen)
    assert [m for _, m in seen] == [D(2026, 3, 1, 22), D(2026, 3, 1, 23, 15), D(2026, 3, 2, 22)]
    assert read_outputs(spark, dests).where(F.col("destination") == "output").count() == i
    dated = sorted(os.listdir(tmp_path / "archive" / "h" / "d" / "s"))
    assert dated == ["2026-03-01", "2026-03-02"]
