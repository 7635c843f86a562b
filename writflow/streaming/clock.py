"""Clocks for the hour gate on live streams.

The gate asks the clock what time it is and, while closed, sleeps until the
next opening. `WallClock` uses local wall-clock time; `ArrivalClock` follows
the arrival times of the records themselves, which makes a replay of a
recorded topic behave as it did live and lets tests run without waiting.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import SparkSession


class WallClock:
    """Wall-clock time; sleeping really waits.

    With a session, the time is that of its time zone, in which records are
    dated too; without one, it is the machine's local time.
    """

    def __init__(self, spark: SparkSession | None = None) -> None:
        self.spark = spark

    def now(self) -> dt.datetime:
        if self.spark is None:
            return dt.datetime.now()
        return self.spark.sql("SELECT localtimestamp()").first()[0]

    def observe(self, latest_arrival: dt.datetime | None) -> None:
        """Wall-clock time does not depend on the records."""

    def sleep_until(self, moment: dt.datetime) -> None:
        while True:
            left = (moment - self.now()).total_seconds()
            if left <= 0:
                return
            time.sleep(min(left, 60.0))


class ArrivalClock:
    """Time is the latest arrival seen so far; sleeping moves it forward."""

    def __init__(self, start: dt.datetime | None = None) -> None:
        self._now = start or dt.datetime.min

    def now(self) -> dt.datetime:
        return self._now

    def observe(self, latest_arrival: dt.datetime | None) -> None:
        if latest_arrival is not None and latest_arrival > self._now:
            self._now = latest_arrival

    def sleep_until(self, moment: dt.datetime) -> None:
        if moment > self._now:
            self._now = moment


def is_open(moment: dt.datetime, hours: tuple[int, int]) -> bool:
    """Whether the hour of `moment` lies in [start, stop), which may cross midnight."""
    start, stop = hours
    h = moment.hour
    if start == stop:
        return True
    if start > stop:
        return h >= start or h < stop
    return start <= h < stop


def next_opening(moment: dt.datetime, hours: tuple[int, int]) -> dt.datetime:
    """The first time at or after `moment` when the gate is open."""
    if is_open(moment, hours):
        return moment
    start, stop = hours
    day = moment.replace(hour=0, minute=0, second=0, microsecond=0)
    opening = day + dt.timedelta(hours=start)
    if start < stop and moment.hour >= stop:
        opening += dt.timedelta(days=1)
    return opening
