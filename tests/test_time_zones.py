"""Windows start at midnight UTC wherever the calling machine is."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from ledgerflow.functions.calendar import midnight


def test_midnight_does_not_follow_the_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        seconds = spark.range(1).select(F.unix_timestamp(midnight(dt.date(2025, 2, 1)))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert seconds == 1738368000
