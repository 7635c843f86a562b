"""The nightly hour gate: hold messages until the working hours open.

The gate never drops a row. It gives each row `admitted` (the arrival hour is
inside the open hours) and `release_ts`, the arrival time when admitted and
otherwise the next opening. Streams use the same columns to decide when a
micro-batch may run (see `writflow.streaming.gate`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.schema import DEFAULT_GATE_HOURS


def is_open_hour(hour: Column, hours: tuple[int, int]) -> Column:
    """True when `hour` lies in [start, stop); the range may cross midnight."""
    start, stop = hours
    if start == stop:
        return F.lit(True)
    if start > stop:
        return (hour >= start) | (hour < stop)
    return (hour >= start) & (hour < stop)


def next_opening(ts: Column, hours: tuple[int, int]) -> Column:
    """The first opening at or after a closed-hours timestamp."""
    start, stop = hours
    day = F.date_trunc("DAY", ts)
    same_day = day + F.make_dt_interval(hours=F.lit(start))
    if start > stop:
        return same_day
    return F.when(F.hour(ts) < start, same_day).otherwise(same_day + F.expr("INTERVAL 1 DAY"))


def gate_by_hour(
    df: DataFrame,
    ts_col: str = "arrival_ts",
    hours: tuple[int, int] = DEFAULT_GATE_HOURS,
    enabled: bool = True,
) -> DataFrame:
    """Add `admitted` and `release_ts` to every row; with the gate off all rows pass at once."""
    ts = F.col(ts_col)
    if not enabled:
        return df.withColumns({"admitted": F.lit(True), "release_ts": ts})
    admitted = is_open_hour(F.hour(ts), hours)
    return df.withColumns(
        {"admitted": admitted, "release_ts": F.when(admitted, ts).otherwise(next_opening(ts, hours))}
    )
