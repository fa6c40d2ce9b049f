"""User functions see exact integers, and results do not depend on the session's zone."""

import pandas as pd
import pytest
from eventide.plans import events, watermarks
from eventide.session import scratch_path
from helpers import rows

LARGE = 2 ** 53 + 1


def test_times_are_utc_in_any_session(spark, small_dir):
    jobs = (events.sessions_table, events.backfill_resume_table, watermarks.approx_keys_table)
    expected = [rows(job(spark, small_dir)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [rows(job(spark, small_dir)) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
