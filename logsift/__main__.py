"""Command line: run a batch job or start a live stream.

    spark-submit -m logsift run login_data --data /warehouse/logs --out /warehouse/audit/login_data
    spark-submit -m logsift run tag_first_rule --data /warehouse/logs --show 20
    spark-submit -m logsift stream monitoring --data /warehouse/logs --out /shared/streams/monitoring

``--data`` is the folder holding the ``syslog_events``, ``watch_rules`` and
``log_landing`` tables.  Streams run until stopped and resume from the
checkpoint under ``--out``.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from logsift.functions.patterns import DEFAULT_SENSOR
from logsift.operators.rules import MATCH_MODES
from logsift.plans import jobs
from logsift.sources.tables import read_landing_files_stream, read_landing_stream, read_log_stream, read_rules
from logsift.streaming import jobs as streams
from logsift.streaming.runner import DEFAULT_INTERVAL

STREAMS = ("monitoring", "audit", "landing-audit", "probe", "ingest", "console", "counts")


def _job_names():
    return sorted(n for n, f in vars(jobs).items() if callable(f) and getattr(f, "__module__", "") == jobs.__name__
                  and not n.startswith("_"))


def main(argv=None):
    parser = argparse.ArgumentParser(prog="logsift")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--data", required=True)
    run.add_argument("--out", help="write the result here as Parquet (overwrite)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    live = sub.add_parser("stream", help="start a stream and keep it running")
    live.add_argument("name", choices=STREAMS)
    live.add_argument("--data", required=True)
    live.add_argument("--out", required=True, help="shared folder for outputs and the checkpoint")
    live.add_argument("--interval", default=DEFAULT_INTERVAL)
    live.add_argument("--files", help="for ingest and landing-audit: folder of landed JSON-lines files instead of the landing table")
    live.add_argument("--infer", action="store_true", help="for monitoring and audit: take missing program headers from the body")
    live.add_argument("--sensor", default=DEFAULT_SENSOR, help="for monitoring: use the rules for this sensor")
    live.add_argument("--match", choices=MATCH_MODES, default=MATCH_MODES[0], help="for monitoring: where a watched value must be in the body")
    live.add_argument("--jdbc-url", help="for audit: append to the tables login_data and run_commands of this database")
    live.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="connection property, such as user=loader")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logsift {args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
        return 0

    def log():
        return read_log_stream(spark, args.data)

    if args.name == "monitoring":
        query = streams.start_monitoring_stream(
            log(), read_rules(spark, args.data), args.out, args.interval, sensor=args.sensor, mode=args.match, infer=args.infer
        )
    elif args.name == "audit":
        jdbc = {"url": args.jdbc_url, **dict(x.split("=", 1) for x in args.jdbc_property)} if args.jdbc_url else None
        query = streams.start_audit_stream_load(log(), args.out, args.interval, jdbc=jdbc, infer=args.infer)
    elif args.name == "probe":
        query = streams.start_probe_stream(log(), read_rules(spark, args.data), args.out, args.interval)
    elif args.name in ("ingest", "landing-audit"):
        source = (read_landing_files_stream(spark, args.files) if args.files
                  else read_landing_stream(spark, args.data))
        start = streams.start_json_ingest if args.name == "ingest" else streams.start_landing_audit_load
        query = start(source, args.out, args.interval)
    elif args.name == "console":
        rows, step = streams.processed_stream(log(), read_rules(spark, args.data))
        query = streams.start_console_sink(rows, args.out, args.interval, step=step)
    else:
        query = streams.start_batch_event_count(log(), args.out, args.interval)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
