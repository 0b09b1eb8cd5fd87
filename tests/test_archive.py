"""The event archive against reference SQL and its definition."""

import datetime as dt

from logsift.operators.archive import event_archive
from logsift.plans import jobs
from logsift.plans import reference_sql as sql
from logsift.schemas import LANDING_SCHEMA
from tests.compare import assert_same, spark_rows
from tests.rows import SSH, WHEN, log_df


def test_every_event_is_archived_once(spark, sf001):
    archived = jobs.event_archive(spark, sf001)
    assert_same(archived.select("event_id", "origin", "headers", "body"), sf001, sql.EVENT_ARCHIVE_SQL)
    assert spark_rows(jobs.event_archive(spark, sf001)) == spark_rows(archived)  # running it again changes nothing


def test_order_of_origins_and_days(spark):
    # Events made up for the test.
    def line(event_id, body, stamp="yesterday"):
        return f'{{"event_id": {event_id}, "headers": {{"timestamp": "{stamp}"}}, "body": "{body}"}}'

    log = log_df(spark, [(1, SSH, "live"), (1, SSH, "live"), (2, None, "no headers")])
    later = dt.datetime(2026, 11, 5, 23, 0)
    landing = [("b", 1, line(3, "b1"), later), ("a", 10, line(3, "a10"), later), ("a", 9, line(3, "a9"), later),
               ("a", 1, line(1, "landed"), later), ("a", 2, line(4, "x", "2026-11-01T00:30:00+01:00"), later), ("a", 3, "broken", later)]
    found = event_archive(log, spark.createDataFrame(landing, LANDING_SCHEMA)).collect()
    assert sorted((r.event_id, r.origin, r.body, str(r.day)) for r in found) == [
        (1, "live", "live", "2026-11-02"), (2, "live", "no headers", str(WHEN.date())),
        (3, "landed", "a9", "2026-11-05"), (4, "landed", "x", "2026-10-31"),
    ]
