"""Reports for the people who run the log pipeline: audit counts by day, and rules that other rules overshadow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.rows import keep_where
from logsift.operators.audit import audit_split
from logsift.operators.envelope import decode_body
from logsift.operators.extract import auth_columns
from logsift.operators.rules import RuleMatcher, rules_for_sensor


def audit_summary(auth: DataFrame) -> DataFrame:
    """Logins, failures and commands per day and host, with a row per day and one over everything.

    ``level`` tells which of the three a row is: "host", "day" or "all".  Copies of an
    event count once.  ``users`` counts distinct users that logged in, ``sources``
    distinct addresses of logins and failures.  Events are added up by user and
    address first, so that the subtotals read few rows even of a busy host.
    """
    rows = audit_split(auth).where("target <> 'reject'").dropDuplicates(["event_id"])
    kind = F.coalesce("message_type", F.lit("command"))
    rows = rows.groupBy(F.to_date("send_timestamp").alias("day"), "host", kind.alias("what"), "existing_user", "local_user", "remote_ip").count()
    rows = rows.withColumn("user", F.when(F.col("what") == "session start", F.col("local_user")))
    rows = rows.withColumn("source", F.when(F.col("what").isin("session start", "failed login"), F.col("remote_ip")))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    what = F.col("what")
    sums = rows.groupingSets([["day", "host"], ["day"], []], "day", "host").agg(
        F.element_at(F.array(*map(F.lit, ("host", "day", "", "all"))), F.grouping_id().cast("int") + 1).alias("level"),
        total(what == "session start").alias("logins"),
        total(what == "session end").alias("logouts"),
        total(what == "failed login").alias("failed_logins"),
        total((what == "failed login") & (F.col("existing_user") == "N")).alias("unknown_users"),
        total(what == "command").alias("commands"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("source").alias("sources"),
        F.count("*").alias("n"),
    )
    return sums.where("n > 0").select(
        "level", "day", "host", "logins", "logouts", "failed_logins", "unknown_users", "commands", "users", "sources"
    )


def rule_shadowing(log: DataFrame, rules: DataFrame) -> DataFrame:
    """How many events each active rule matches, and what becomes of them.

    Of the events a rule ``matched``, some are ``recognised`` as logins or commands and
    never tagged, some are ``tagged`` with the rule, and the others are ``taken`` by
    rules that come first, most of them by ``taken_by``.  A rule that is never tagged
    can be dropped or moved forward.  Copies of an event count once.
    """
    active = rules_for_sensor(rules).select("rule", "priority")
    auth = auth_columns(decode_body(log.select("event_id", "headers", "body")))
    events = keep_where(auth, F.lit(True), ["event_id", "kind", "body"])
    pairs = RuleMatcher.load(rules).explode_matches(events, ["event_id", "kind"]).distinct().join(active, "rule")
    first = pairs.groupBy("event_id").agg(F.min(F.struct("priority", "rule"))["rule"].alias("tag"))
    fates = pairs.join(first, "event_id").groupBy("rule", F.when(F.col("kind").isNull(), F.col("tag")).alias("tag")).count()
    taken = F.col("tag") != F.col("rule")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    found = active.join(fates, "rule", "left").groupBy("rule", "priority").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("matched"),
        total(F.col("tag").isNull()).alias("recognised"),
        total(~taken).alias("tagged"),
        total(taken).alias("taken"),
        F.min(F.when(taken, F.struct(-F.col("count"), "tag")))["tag"].alias("taken_by"),
    )
    return found
