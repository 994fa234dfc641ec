"""Command line: run a batch or streaming job over log files.

Examples::

    python -m merchscope holding-cost --logs /data/logs --out /data/out --on-error quarantine
    python -m merchscope sliding --sales s.parquet --orders o.parquet --rates r.parquet --out /data/out
    python -m merchscope ingest --messages /data/topic_messages.parquet --out /data/decoded
    python -m merchscope nightly --logs /data/arrived-today --out /data/statements --as-of 2025-11-04T00:00Z
    python -m merchscope stream --logs /data/incoming --out /data/live --outputs holding_cost profit

``--logs`` names a folder with sale_log.parquet, restock_log.parquet and
rate_log.parquet; ``--sales/--orders/--rates`` give the files one by one.
"""

from __future__ import annotations

import argparse
import os
from datetime import datetime

from pyspark.sql import SparkSession

from merchscope.plans import jobs
from merchscope.plans.history import StatementHistory
from merchscope.session import prepare
from merchscope.sources.logs import RATE_LOG, RESTOCK_LOG, SALE_LOG
from merchscope.sources.text_lines import text_log_ingest_job


def _paths(spark: SparkSession, a) -> jobs.LogPaths:
    if a.messages:
        return jobs.logs_from_messages(spark, a.messages, os.path.join(a.out, "_decoded"), a.on_error)
    if a.logs:
        return jobs.LogPaths.in_dir(a.logs)
    return jobs.LogPaths(a.sales, a.orders, a.rates)


def _settings(a) -> jobs.Settings:
    return jobs.Settings(
        minute_window=(a.minute_size, a.minute_slide), hour_window=(a.hour_size, a.hour_slide),
        cumulative_every=a.every, order=a.order, slice_width=a.slice,
        **({"share_cadences": dict(tick.split("=", 1) for tick in a.share_ticks)} if a.share_ticks else {}))


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="merchscope", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=["holding-cost", "sliding", "cumulative", "market-share", "ingest", "backfill",
                                   "export", "margin", "message-metrics", "repair", "cost-audit", "text-ingest", "nightly", "stream"])
    p.add_argument("--logs", help="folder with the three log tables")
    p.add_argument("--sales")
    p.add_argument("--orders")
    p.add_argument("--rates")
    p.add_argument("--messages", help="raw message log (Parquet): for the ingest job, or for a batch job instead of --logs")
    p.add_argument("--text-logs", help="folder of text files with a message per line, for the text-ingest job")
    p.add_argument("--as-of", type=datetime.fromisoformat, help="when the rows of the nightly job were complete")
    p.add_argument("--holding-cost", help="written holding-cost table to reuse in the profit jobs")
    p.add_argument("--out", required=True)
    p.add_argument("--on-error", default="fail", choices=["fail", "quarantine", "ignore"])
    p.add_argument("--order", default="event", choices=["event", "arrival"])
    p.add_argument("--slice", default="10 seconds", help="time slice of the per-merchant timeline")
    p.add_argument("--minute-size", default="1 minute")
    p.add_argument("--minute-slide", default="10 seconds")
    p.add_argument("--hour-size", default="1 hour")
    p.add_argument("--hour-slide", default="1 minute")
    p.add_argument("--every", default="1 minute", help="tick of the cumulative outputs")
    p.add_argument("--share-ticks", nargs="*", metavar="SUFFIX=TICK",
                   help="name suffix and tick of each market-share output, such as Hourly='1 hour'")
    p.add_argument("--outputs", nargs="*", default=["holding_cost", "inventory_level"],
                   help="outputs of the stream job")
    p.add_argument("--delay", default="48 hours", help="watermark delay of the stream job")
    p.add_argument("--checkpoint", help="checkpoint folder of the stream job (default: <out>/_checkpoint)")
    p.add_argument("--every-seconds", type=int, default=0,
                   help="stream trigger interval; 0 processes what is available and stops")
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"merchscope-{a.job}").getOrCreate()
    s = _settings(a)
    if a.job == "holding-cost":
        jobs.holding_cost_job(spark, _paths(spark, a), a.out, a.on_error, s)
    elif a.job == "sliding":
        jobs.sliding_metrics_job(spark, _paths(spark, a), a.out, a.on_error, s, a.holding_cost)
    elif a.job == "cumulative":
        jobs.cumulative_metrics_job(spark, _paths(spark, a), a.out, a.on_error, s, a.holding_cost)
    elif a.job == "market-share":
        jobs.market_share_job(spark, _paths(spark, a), a.out, a.on_error, s)
    elif a.job == "ingest":
        jobs.log_ingest_job(spark, a.messages, a.out, a.on_error)
    elif a.job == "backfill":
        jobs.full_backfill_job(spark, _paths(spark, a), a.out, a.on_error, s)
    elif a.job == "export":
        jobs.metrics_export_job(spark, _paths(spark, a), a.out, a.on_error, s)
    elif a.job == "margin":
        jobs.realised_margin_job(spark, _paths(spark, a), a.out, a.on_error, s)
    elif a.job == "message-metrics":
        jobs.message_metrics_job(spark, a.messages, a.out, a.on_error, s)
    elif a.job == "repair":
        jobs.message_repair_job(spark, a.messages, a.out)
    elif a.job == "cost-audit":
        jobs.published_cost_audit_job(spark, a.messages, a.out, a.on_error, a.slice)
    elif a.job == "text-ingest":
        prepare(spark)
        text_log_ingest_job(spark, a.text_logs, a.out)
    elif a.job == "nightly":
        prepare(spark)
        StatementHistory(spark, a.out, a.slice).run(_paths(spark, a).read(spark), a.as_of)
    elif a.job == "stream":
        from merchscope.streaming.metrics import MetricsStream, arrivals, log_stream

        folder = a.logs
        streams = {n: log_stream(spark, os.path.join(folder, n), n, file_glob="*.parquet")
                   for n in (SALE_LOG, RESTOCK_LOG, RATE_LOG)}
        job = MetricsStream(tuple(a.outputs), a.out, os.path.join(a.out, "_state"), delay=a.delay,
                            slice_width=a.slice)
        trigger = {"processingTime": f"{a.every_seconds} seconds"} if a.every_seconds else None
        job.start(arrivals(streams), a.checkpoint or os.path.join(a.out, "_checkpoint"), trigger).awaitTermination()


if __name__ == "__main__":
    main()
