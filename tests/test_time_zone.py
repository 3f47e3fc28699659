"""Time literals mean UTC whatever the zone of the machine that starts the job."""

import time

from pyspark.sql import functions as F

from cohortlens import config as cfg


def test_cutoffs_are_utc_in_another_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        row = spark.range(1).select(F.lit(cfg.DEFAULT_CUTOFF).cast("string"), F.lit(cfg.DEFAULT_AS_OF_TS).cast("string")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(row) == ("2026-01-28 00:00:00", "2026-05-13 12:00:00")
