"""Every job against its reference SQL, on the test tables and the odd tables."""

import pytest

from logsift.plans import jobs
from logsift.plans import reference_sql as sql
from tests.compare import assert_same

CASES = {
    "decode_body": sql.DECODE_BODY_SQL,
    "project_envelope": sql.PROJECT_ENVELOPE_SQL,
    "require_metadata": sql.REQUIRE_METADATA_SQL,
    "infer_program": sql.INFER_PROGRAM_SQL,
    "route_events": sql.ROUTE_EVENTS_SQL,
    "keyword_filter": sql.KEYWORD_FILTER_SQL,
    "windows_noise_filter": sql.WINDOWS_NOISE_FILTER_SQL,
    "auth_events": sql.AUTH_EVENTS_SQL,
    "auth_events_inferred": sql.AUTH_EVENTS_INFERRED_SQL,
    "ssh_accept": sql.SSH_ACCEPT_SQL,
    "ssh_logout": sql.SSH_LOGOUT_SQL,
    "ssh_failure": sql.SSH_FAILURE_SQL,
    "ssh_invalid_user": sql.SSH_INVALID_USER_SQL,
    "ssh_command": sql.SSH_COMMAND_SQL,
    "ssh_login_events": sql.SSH_LOGIN_EVENTS_SQL,
    "win_dc_login": sql.WIN_DC_LOGIN_SQL,
    "win_dc_login_ws": sql.WIN_DC_LOGIN_WS_SQL,
    "win_dc_failure": sql.WIN_DC_FAILURE_SQL,
    "win_dc_failure_ws": sql.WIN_DC_FAILURE_WS_SQL,
    "win_ts_login": sql.WIN_TS_LOGIN_SQL,
    "win_ts_logoff": sql.WIN_TS_LOGOFF_SQL,
    "win_ts_failure": sql.WIN_TS_FAILURE_SQL,
    "win_logon_id": sql.WIN_LOGON_ID_SQL,
    "win_dc_logoff": sql.WIN_DC_LOGOFF_SQL,
    "windows_login_events": sql.WINDOWS_LOGIN_EVENTS_SQL,
    "parse_send_timestamp": sql.PARSE_SEND_TIMESTAMP_SQL,
    "unix_session_start": sql.UNIX_SESSION_START_SQL,
    "unix_session_end": sql.UNIX_SESSION_END_SQL,
    "unix_failed_login": sql.UNIX_FAILED_LOGIN_SQL,
    "win_session_start": sql.WIN_SESSION_START_SQL,
    "win_session_end": sql.WIN_SESSION_END_SQL,
    "win_failed_login": sql.WIN_FAILED_LOGIN_SQL,
    "login_data": sql.LOGIN_DATA_SQL,
    "run_commands": sql.RUN_COMMANDS_SQL,
    "failed_login_bursts": sql.FAILED_LOGIN_BURSTS_SQL,
    "failures_before_login": sql.FAILURES_BEFORE_LOGIN_SQL,
    "new_login_sources": sql.NEW_LOGIN_SOURCES_SQL,
    "host_silences": sql.HOST_SILENCES_SQL,
    "timestamp_rejects": sql.TIMESTAMP_REJECTS_SQL,
    "rule_table": sql.RULE_TABLE_SQL,
    "rules_for_sensor": sql.RULES_FOR_SENSOR_SQL,
    "rule_values": sql.RULE_VALUES_SQL,
    "rule_match_exact": sql.RULE_MATCH_EXACT_SQL,
    "rule_match_contains": sql.RULE_MATCH_CONTAINS_SQL,
    "tag_first_rule": sql.TAG_FIRST_RULE_SQL,
    "monitoring_probe": sql.MONITORING_PROBE_SQL,
    "process_events": sql.PROCESS_EVENTS_SQL,
    "process_events_as_written": sql.PROCESS_EVENTS_AS_WRITTEN_SQL,
    "enrich_headers": sql.ENRICH_HEADERS_SQL,
    "filter_header_value": sql.FILTER_HEADER_VALUE_SQL,
    "format_events": sql.FORMAT_EVENTS_SQL,
    "alerts_by_rule": sql.ALERTS_BY_RULE_SQL,
    "rebalance_events": sql.REBALANCE_EVENTS_SQL,
    "ingest_json_logs": sql.INGEST_JSON_LOGS_SQL,
    "landing_rejects": sql.LANDING_REJECTS_SQL,
    "audit_summary": sql.AUDIT_SUMMARY_SQL,
    "rule_shadowing": sql.RULE_SHADOWING_SQL,
}

# Jobs that write and read back, or run as streams: slower, checked once.
WRITING = {
    "login_table_sink": sql.LOGIN_TABLE_SQL,
    "command_table_sink": sql.COMMAND_TABLE_SQL,
    "processed_backfill": sql.PROCESSED_BACKFILL_SQL,
    "log_stream_source": sql.LOG_STREAM_SOURCE_SQL,
    "monitoring_stream": sql.MONITORING_STREAM_SQL,
    "audit_stream_load": sql.LOGIN_TABLE_SQL,
    "probe_stream": sql.PROBE_STREAM_SQL,
    "console_sink": sql.CONSOLE_SINK_SQL,
    "ingest_json_logs_stream": sql.INGEST_JSON_LOGS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, WRITING[name])
