"""Per-event envelope steps: decoding, header projection, admission, routing.

All are narrow (row-local) column expressions: no shuffle, and they run the
same on a batch or a streaming DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import patterns as P
from logsift.functions.headers import has_keys, has_value, header
from logsift.functions.text import decode_utf8


def decode_body(log: DataFrame) -> DataFrame:
    """Replace the byte ``body`` with its UTF-8 text (bad bytes as U+FFFD)."""
    return log.withColumn("body", decode_utf8(F.col("body")))


def envelope_columns(headers: Column | None = None) -> list[Column]:
    """``host``, ``timestamp`` and ``syslogtag`` header values, unparsed."""
    headers = F.col("headers") if headers is None else headers
    return [header(headers, key).alias(key) for key in P.ENVELOPE_KEYS]


def project_envelope(log: DataFrame) -> DataFrame:
    """event_id plus the three envelope values (NULL when a key is absent)."""
    return log.select("event_id", *envelope_columns())


def admitted(headers: Column | None = None) -> Column:
    """True when the headers hold the keys host, timestamp and syslogtag."""
    headers = F.col("headers") if headers is None else headers
    return has_keys(headers, P.ENVELOPE_KEYS)


def require_metadata(log: DataFrame) -> DataFrame:
    """event_id of every event admitted to the login path."""
    return log.where(admitted()).select("event_id")


def route(headers: Column | None = None, body: Column | None = None) -> Column:
    """Parser route of an admitted event: windows, command, ssh or NULL.

    Decided by whole header values, whatever key holds them; ``body`` is the
    decoded text.
    """
    headers = F.col("headers") if headers is None else headers
    body = F.col("body") if body is None else body
    sshd = has_value(headers, P.SSHD_VALUE)
    return (
        F.when(~admitted(headers), F.lit(None).cast("string"))
        .when(has_value(headers, P.WINDOWS_VALUE), F.lit("windows"))
        .when(sshd & F.coalesce(body.contains(P.SSH_COMMAND_PHRASE), F.lit(False)), F.lit("command"))
        .when(sshd, F.lit("ssh"))
    )


def route_events(log: DataFrame) -> DataFrame:
    """event_id and route of every admitted event that has a route."""
    return (
        decode_body(log)
        .select("event_id", route().alias("route"))
        .where(F.col("route").isNotNull())
    )


def infer_program(log: DataFrame) -> DataFrame:
    """Fill ``programname``/``syslogtag`` from the body when no program header.

    For an event whose headers lack ``programname`` and whose body contains a
    token ending in ``:``, both headers become that token (leftmost match,
    possibly empty) and ``inferred`` is true; other events keep their headers.
    Expects a decoded body.
    """
    h = F.col("headers")
    body = F.col("body")
    can = (
        h.isNotNull()
        & body.isNotNull()
        & ~F.map_contains_key(h, F.lit("programname"))
        & body.rlike(P.PROGRAM)
    )
    program = F.regexp_extract(body, P.PROGRAM, 1)
    return log.withColumn("inferred", F.coalesce(can, F.lit(False))).withColumn(
        "headers",
        F.when(
            F.col("inferred"),
            F.map_concat(
                F.map_filter(h, lambda k, v: ~k.isin("programname", "syslogtag")),
                F.create_map(F.lit("programname"), program, F.lit("syslogtag"), program),
            ),
        ).otherwise(h),
    )


def infer_program_view(log: DataFrame) -> DataFrame:
    """event_id, programname, syslogtag and inferred after ``infer_program``."""
    return infer_program(decode_body(log)).select(
        "event_id",
        header(F.col("headers"), "programname").alias("programname"),
        header(F.col("headers"), "syslogtag").alias("syslogtag"),
        "inferred",
    )


def windows_noise_filter(log: DataFrame, test_account: str = P.DEFAULT_TEST_ACCOUNT) -> DataFrame:
    """The two Windows guards for every event with a body.

    ``has_addr``: the body names a real source address; ``not_test``: it does
    not mention the test account.
    """
    body = F.col("body")
    return (
        decode_body(log)
        .where(body.isNotNull())
        .select(
            "event_id",
            (~(body.contains(P.WIN_NO_ADDRESS[0]) | body.contains(P.WIN_NO_ADDRESS[1]))).alias("has_addr"),
            (~body.contains(test_account)).alias("not_test"),
        )
    )


def keyword_filter(log: DataFrame, keyword: str = P.DEFAULT_KEYWORD) -> DataFrame:
    """event_id and decoded body of events whose body contains ``keyword``."""
    return decode_body(log).where(F.col("body").contains(keyword)).select("event_id", "body")
