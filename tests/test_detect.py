"""Burst detection on rows written by hand."""

from logsift.operators.detect import failed_login_bursts

SCHEMA = "event_id long, message_type string, host string, send_timestamp timestamp, remote_ip string, local_user string"


def _bursts(spark, ids):
    """Failed logins made up for the test, one a second."""
    rows = spark.createDataFrame([(i, "failed login", "h", None, "192.0.2.1", "u") for i in ids], SCHEMA)
    rows = rows.selectExpr("* except (send_timestamp)", "timestamp_seconds(1793610000 + event_id) send_timestamp")
    return [r.attempts for r in failed_login_bursts(rows).collect()]


def test_copies_of_an_event_are_one_attempt(spark):
    assert _bursts(spark, [*range(9), 8]) == []
    assert _bursts(spark, range(10)) == [10]
