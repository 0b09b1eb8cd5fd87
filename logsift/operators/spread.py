"""Follows an intruder from watched addresses over accounts to new addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.rules import rules_for_sensor
from logsift.session import run_folder


def intrusion_spread(logins: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per user whom an intruder may have reached, with the login that shows it.

    ``logins`` as from ``session_logins``.  Addresses that an active rule watches are
    suspect.  A user becomes suspect with the first login from an address that is
    suspect by then, and from then on makes every address suspect that they use for the
    first time.  ``from_user`` is who did so for the address of the login, and ``hops``
    how many users lie between it and a watched address; NULL and 0 if it is watched.

    Each round follows one more step from users to addresses and back, until nothing
    changes; there are about as many rounds as hops.  A round keeps one row per suspect
    address, stored in the shared folder, so a lost executor costs no earlier round.
    """
    spark = logins.sparkSession
    folder = run_folder(spark, "intrusion_spread")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    starts = logins.where("message_type = 'session start' and remote_ip is not null and local_user is not null")
    starts = stored(starts.select("local_user", "remote_ip", F.struct("send_timestamp", "event_id").alias("at")), "logins")
    first_uses = stored(starts.groupBy("local_user", "remote_ip").agg(F.min("at").alias("at")), "first_uses")
    watched = rules_for_sensor(rules).select(F.explode("ips").alias("remote_ip")).where("remote_ip is not null").distinct()
    # Since when an address is suspect; a watched one always is.
    watched = stored(
        watched.select(
            "remote_ip", F.lit(None).cast(starts.schema["at"].dataType).alias("since"),
            F.lit(None).cast("string").alias("from_user"), F.lit(0).cast("bigint").alias("hops"),
        ),
        "watched",
    )
    first_uses = first_uses.join(watched, "remote_ip", "left_anti")

    suspect, number = watched, 0
    while True:
        reached = starts.join(suspect, "remote_ip").where("since is null or at > since")
        users = reached.groupBy("local_user").agg(F.min(F.struct("at", "remote_ip", "from_user", "hops")).alias("login"))
        users = stored(users, f"users_{number}")
        spread = first_uses.join(users, "local_user").where(F.col("at") > F.col("login.at"))
        spread = spread.groupBy("remote_ip").agg(F.min(F.struct("at", "local_user", (F.col("login.hops") + 1).alias("hops"))).alias("by"))
        spread = spread.select("remote_ip", F.col("by.at").alias("since"), F.col("by.local_user").alias("from_user"), "by.hops")
        latest = stored(watched.union(spread), f"addresses_{number}")
        if latest.subtract(suspect).isEmpty():
            return users.select(
                "local_user", "login.at.event_id", "login.remote_ip", "login.at.send_timestamp", "login.from_user", "login.hops"
            )
        suspect, number = latest, number + 1
