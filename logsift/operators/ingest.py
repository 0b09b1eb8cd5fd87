"""Landed JSON log lines to log rows, with a quarantine for invalid lines.

A line is valid when, after one leading U+FEFF and surrounding white space
(carriage returns included) are removed, it is exactly one JSON object whose
``event_id`` is a JSON integer within bigint range, whose ``headers`` (if
present and not null) is an object of string or null values, and whose
``body`` (if present) is a string or null.  Other members are ignored.

The three members are parsed as Spark's VARIANT type, which keeps the JSON type of
every value, so a quoted number, a float id, a list of header pairs or a numeric body
are told apart from the valid forms without any Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.rows import keep_where
from logsift.operators.audit import audit_split
from logsift.operators.envelope import envelope_columns, infer_program
from logsift.operators.extract import AUTH_EVENT_COLUMNS, auth_columns

LOG_ROW_COLUMNS = ("file_name", "line_no", "event_id", "headers", "body")
REJECT_COLUMNS = ("file_name", "line_no", "line")

def _clean(line: Column) -> Column:
    """Drop one leading byte-order mark and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"^\s+|\s+$", "")


_MEMBERS = "event_id variant, headers variant, body variant, broken string"
_STRICT = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _members(text: Column) -> Column:
    """The members of the first JSON value in ``text``; ``broken`` is NULL if it is well formed."""
    return F.from_json(text, _MEMBERS, _STRICT)


def landing_parse(landing: DataFrame) -> DataFrame:
    """Every landing row with ``valid`` and the parsed log columns.

    Adds event_id, headers (map, JSON nulls kept as NULL values) and body
    (text as decoded from JSON); these are NULL on invalid rows.
    """
    rows = landing.withColumn("_t", _clean(F.col("line"))).withColumn("_v", _members(F.col("_t")))
    # The parser stops after the first value.  A lone object ends in its own closing
    # brace, so without its last character it must be broken.
    shorter = _members(F.expr("substring(_t, 1, length(_t) - 1)"))
    alone = F.col("_t").startswith("{") & F.col("_t").endswith("}") & F.col("_v.broken").isNull() & shorter["broken"].isNotNull()
    event_id, headers, body = (F.col(f"_v.{name}") for name in ("event_id", "headers", "body"))
    values = F.map_values(F.try_variant_get(headers, "$", "map<string,variant>"))
    no_headers = headers.isNull() | F.is_variant_null(headers)
    headers_ok = no_headers | F.forall(values, lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))
    body_ok = body.isNull() | F.schema_of_variant(body).isin("STRING", "VOID")
    valid = F.coalesce(alone & (F.schema_of_variant(event_id) == "BIGINT") & headers_ok & body_ok, F.lit(False))
    return rows.withColumn("valid", valid).select(
        *landing.columns,
        "valid",
        F.when(F.col("valid"), F.try_variant_get(event_id, "$", "bigint")).alias("event_id"),
        F.when(F.col("valid"), F.try_variant_get(headers, "$", "map<string,string>")).alias("headers"),
        F.when(F.col("valid"), F.try_variant_get(body, "$", "string")).alias("body"),
    )


def ingest_json_logs(landing: DataFrame) -> DataFrame:
    """Valid lines as log rows: file_name, line_no, event_id, headers, body."""
    return keep_where(landing_parse(landing), F.col("valid"), LOG_ROW_COLUMNS)


def landing_rejects(landing: DataFrame) -> DataFrame:
    """Invalid lines, unchanged: file_name, line_no, line."""
    return keep_where(landing_parse(landing), ~F.col("valid"), REJECT_COLUMNS)


def landing_audit(landing: DataFrame) -> DataFrame:
    """Landed lines that belong in an audit table, the rejects or the quarantine.

    ``target`` says which: ``login``, ``command``, ``reject`` (a login or command
    whose timestamp can't be parsed) or ``quarantine`` (no valid log record).  Missing
    program headers are first taken from the body.  Each line gives one row at most,
    in one pass.
    """
    rows = auth_columns(infer_program(landing_parse(landing)).drop("inferred"))
    fields = AUTH_EVENT_COLUMNS[5:]
    rows = keep_where(rows, ~F.col("valid") | F.col("kind").isNotNull(), [*REJECT_COLUMNS, "event_id", "headers", "valid", *fields])
    rows = audit_split(rows.select("*", *envelope_columns()), extra=(*REJECT_COLUMNS, "valid"))
    return rows.withColumn("target", F.when(F.col("valid"), F.col("target")).otherwise("quarantine")).drop("valid")
