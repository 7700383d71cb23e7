"""Statistics of the scoring service's access log.

Lines written twice share a request_id and count once. Latency statistics
skip NaN latencies; percentiles are exact (value at position ceil(p x n)).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.functions.stats import exact_percentiles, non_nan
from clipframe.session import ensure_checkpoint_dir, ship_package


GROWTH = 1.01  # each latency bucket ends this much above the one before


def dedupe_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["request_id"])


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each request, saved, so that several aggregates share one pass over the log."""
    ensure_checkpoint_dir(log.sparkSession)
    return dedupe_log(log).select(*columns).checkpoint()


def load_test_report(log: DataFrame) -> DataFrame:
    """Per endpoint and overall (endpoint ``Aggregated``): counts, latency stats, size and rate."""
    rows = distinct_requests(log, "endpoint", "ts", "status", "latency_ms", "bytes")
    lat = non_nan("latency_ms")
    per = rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.sum(lat).alias("_lat_sum"),
        F.count(lat).alias("_lat_n"),
        F.min(lat).alias("min_ms"),
        F.max(lat).alias("max_ms"),
        F.sum("bytes").alias("_bytes_sum"),
        F.count("bytes").alias("_bytes_n"),
        F.min("ts").alias("_t0"),
        F.max("ts").alias("_t1"),
    )
    # The overall row re-aggregates the per-endpoint partials instead of rescanning the log.
    total = per.agg(
        F.lit("Aggregated").alias("endpoint"),
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures"),
        F.sum("_lat_sum").alias("_lat_sum"), F.sum("_lat_n").alias("_lat_n"),
        F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
        F.sum("_bytes_sum").alias("_bytes_sum"), F.sum("_bytes_n").alias("_bytes_n"),
        F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1"),
    )
    stats = per.unionByName(total)
    span = stats.where(F.col("endpoint") == "Aggregated").select(
        (F.unix_micros("_t1") - F.unix_micros("_t0")).cast("double") / F.lit(1e6)
    )
    # Every latency counts once under its endpoint and once under the overall row.
    lat_rows = rows.select("endpoint", "latency_ms").unionByName(
        rows.select(F.lit("Aggregated").alias("endpoint"), "latency_ms")
    )
    pct = exact_percentiles(lat_rows, ["endpoint"], "latency_ms", [50, 90, 95, 99])
    out = stats.join(pct, "endpoint", "left")
    return out.select(
        "endpoint", "requests", "failures",
        F.try_divide(F.col("_lat_sum"), F.col("_lat_n").cast("double")).alias("mean_ms"),
        "min_ms", "max_ms",
        F.col("p50").alias("p50_ms"), F.col("p90").alias("p90_ms"),
        F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"),
        F.try_divide(F.col("_bytes_sum").cast("double"), F.col("_bytes_n").cast("double")).alias("avg_bytes"),
        F.try_divide(F.col("requests").cast("double"), span.scalar()).alias("rps"),
    )


def latency_history(log: DataFrame) -> DataFrame:
    """Per UTC minute: requests, failures, running totals, latency mean and percentiles."""
    rows = distinct_requests(log, "ts", "status", "latency_ms").withColumn("bucket_start", F.date_trunc("minute", "ts"))
    per = rows.groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.avg(non_nan("latency_ms")).alias("mean_ms"),
    )
    pct = exact_percentiles(rows, ["bucket_start"], "latency_ms", [50, 95])
    # Running totals in two levels, so no window holds every minute: the totals
    # of all earlier days (one row per day), plus a running sum within the day.
    per = per.withColumn("_day", F.to_date("bucket_start"))
    days = per.groupBy("_day").agg(F.sum("requests").alias("_dr"), F.sum("failures").alias("_df"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "_day",
        F.coalesce(F.sum("_dr").over(before), F.lit(0)).alias("_r0"),
        F.coalesce(F.sum("_df").over(before), F.lit(0)).alias("_f0"),
    )
    run = Window.partitionBy("_day").orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    out = per.join(days, "_day").join(pct, "bucket_start", "left")
    return out.select(
        "bucket_start", "requests", "failures",
        (F.col("_r0") + F.sum("requests").over(run)).cast("long").alias("cumulative_requests"),
        (F.col("_f0") + F.sum("failures").over(run)).cast("long").alias("cumulative_failures"),
        "mean_ms", F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"),
        (F.col("requests") / F.lit(60.0)).alias("rate"),
    )


def latency_histograms(log: DataFrame) -> DataFrame:
    """``minute, bucket, n``: how many latencies of each UTC minute (in epoch seconds) fall into each bucket.

    Bucket k holds latencies up to ``GROWTH ** k`` ms and above the one before; 0 and less are in the lowest.
    Histograms of several minutes, or of several logs, add up."""
    measured = non_nan("latency_ms").isNotNull()
    bucket = F.when(measured, F.ceil(F.log(F.greatest("latency_ms", F.lit(0.001))) / math.log(GROWTH)).cast("int"))
    minute = F.unix_seconds(F.date_trunc("minute", "ts"))
    rows = dedupe_log(log).select(minute.alias("minute"), bucket.alias("bucket")).where("bucket is not null")
    return rows.groupBy("minute", "bucket").agg(F.count(F.lit(1)).alias("n"))


def running_latency(log: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per UTC minute: how many latencies were measured up to its end, and their percentiles in ms.

    A percentile is the value at position ceil(p x n), rounded up by at most 1 %. The log is read once: each
    minute's histogram is added to the sum of the earlier ones, first by whole days, then within a day."""
    ship_package(log.sparkSession)
    ensure_checkpoint_dir(log.sparkSession)
    histograms = latency_histograms(log).withColumn("day", F.floor(F.col("minute") / 86400)).checkpoint()
    daily = histograms.groupBy("day", "bucket").agg(F.sum("n").alias("n"))
    # Every bucket has a row on every day, so that sums go on where a day adds nothing. There are about 2,000 buckets.
    buckets = histograms.agg(F.collect_set("bucket")).scalar()
    grid = histograms.select("day").distinct().select("day", F.explode(buckets).alias("bucket")).join(daily, ["day", "bucket"], "left")
    earlier = F.sum("n").over(Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    base = grid.select(F.col("day").alias("of_day"), "bucket", F.coalesce(earlier, F.lit(0)).alias("n"))

    def add_up(minutes: pa.Table, before: pa.Table) -> pa.Table:
        names, start = before.column("bucket").to_numpy(), before.column("n").to_numpy()
        order = np.argsort(names)
        names, start = names[order], start[order]
        times, row = np.unique(minutes.column("minute").to_numpy(), return_inverse=True)
        counts = np.zeros((len(times), len(names)), np.int64)
        counts[row, np.searchsorted(names, minutes.column("bucket").to_numpy())] = minutes.column("n").to_numpy()
        ranks = np.cumsum(start + np.cumsum(counts, axis=0), axis=1)
        total = ranks[:, -1]
        columns = {"minute": pa.array(times), "measured": pa.array(total)}
        for p in percents:
            wanted = -(-p * total // 100)
            columns[f"p{p}_ms"] = pa.array(GROWTH ** names[(ranks >= wanted[:, None]).argmax(axis=1)].astype(np.float64))
        return pa.table(columns)

    schema = ", ".join(["minute long", "measured long", *(f"p{p}_ms double" for p in percents)])
    rows = histograms.select("day", "minute", "bucket", "n").groupBy("day").cogroup(base.groupBy("of_day")).applyInArrow(add_up, schema)
    return rows.select(F.timestamp_seconds("minute").alias("bucket_start"), "measured", *(f"p{p}_ms" for p in percents))


def endpoint_errors(log: DataFrame) -> DataFrame:
    """Requests per (endpoint, hour, status), with the share of the endpoint's hourly traffic."""
    rows = dedupe_log(log).withColumn("hour", F.date_trunc("hour", "ts"))
    out = rows.groupBy("endpoint", "hour", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(non_nan("latency_ms")).alias("mean_ms"),
        F.min_by("error", "request_id").alias("sample_error"),
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("endpoint", "hour"))
    return out.select("endpoint", "hour", "status", "requests", share.alias("share"), "mean_ms", "sample_error")


def client_usage(log: DataFrame) -> DataFrame:
    """Per client: requests, failures, share, bytes, latency percentiles, first and last request."""
    rows = distinct_requests(log, "client", "ts", "status", "bytes", "latency_ms")
    per = rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    pct = exact_percentiles(rows, ["client"], "latency_ms", [50, 95])
    share = F.col("requests") / per.agg(F.sum("requests")).scalar()
    out = per.join(pct, "client", "left")
    return out.select(
        "client", "requests", "failures", share.alias("share"), "bytes",
        F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), "first_ts", "last_ts",
    )


def slowest_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest requests per endpoint (latency desc, request_id asc).

    ``row_number() <= k`` lets Spark put a per-partition group limit before the
    shuffle, so only k rows per endpoint and map task move, even for a hot endpoint.
    """
    rows = dedupe_log(log).where(~F.isnan("latency_ms"))
    rank = F.row_number().over(Window.partitionBy("endpoint").orderBy(F.desc("latency_ms"), "request_id"))
    top = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(
        "endpoint", F.col("rank").cast("int").alias("rank"), "request_id", "ts", "client", "file_name",
        "status", "latency_ms", "error",
    )


# Reference SQL (DuckDB, tables registered as views under their names).
LOG_CTE = """l AS (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id),
lat AS (SELECT *, CASE WHEN lower(latency_ms::VARCHAR) NOT IN ('nan', '-nan') THEN latency_ms END AS lat FROM l)"""


def _pct(p: int, n: str = "count(lat)") -> str:
    return f"list_sort(list(lat) FILTER (WHERE lat IS NOT NULL))[({n} * {p} + 99) // 100]"


LOAD_TEST_REPORT_SQL = f"""
WITH {LOG_CTE},
span AS (SELECT (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS s FROM l),
g AS (SELECT endpoint, * EXCLUDE (endpoint) FROM lat UNION ALL SELECT 'Aggregated', * EXCLUDE (endpoint) FROM lat)
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failures,
       avg(lat) AS mean_ms, min(lat) AS min_ms, max(lat) AS max_ms,
       {_pct(50)} AS p50_ms, {_pct(90)} AS p90_ms, {_pct(95)} AS p95_ms, {_pct(99)} AS p99_ms,
       avg(bytes) AS avg_bytes, count(*) / (SELECT s FROM span) AS rps
FROM g GROUP BY endpoint
"""

LATENCY_HISTORY_SQL = f"""
WITH {LOG_CTE},
m AS (SELECT date_trunc('minute', ts) AS bucket_start, count(*) AS requests,
        count(*) FILTER (WHERE status <> 200) AS failures, avg(lat) AS mean_ms,
        {_pct(50)} AS p50_ms, {_pct(95)} AS p95_ms FROM lat GROUP BY 1)
SELECT bucket_start, requests, failures,
       sum(requests) OVER (ORDER BY bucket_start) AS cumulative_requests,
       sum(failures) OVER (ORDER BY bucket_start) AS cumulative_failures,
       mean_ms, p50_ms, p95_ms, requests / 60.0 AS rate FROM m
"""

ENDPOINT_ERRORS_SQL = f"""
WITH {LOG_CTE}
SELECT endpoint, date_trunc('hour', ts) AS hour, status, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY endpoint, date_trunc('hour', ts)) AS share,
       avg(lat) AS mean_ms, arg_min(error, request_id) AS sample_error
FROM lat GROUP BY endpoint, date_trunc('hour', ts), status
"""

CLIENT_USAGE_SQL = f"""
WITH {LOG_CTE}
SELECT client, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failures,
       count(*) / sum(count(*)) OVER () AS share, coalesce(sum(bytes), 0)::BIGINT AS bytes,
       {_pct(50)} AS p50_ms, {_pct(95)} AS p95_ms, min(ts) AS first_ts, max(ts) AS last_ts
FROM lat GROUP BY client
"""

SLOWEST_REQUESTS_SQL = f"""
WITH {LOG_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms DESC, request_id) AS rank
      FROM lat WHERE lat IS NOT NULL)
SELECT endpoint, rank::INTEGER AS rank, request_id, ts, client, file_name, status, latency_ms, error
FROM r WHERE rank <= 10
"""

STREAM_REQUEST_STATS_SQL = f"""
WITH {LOG_CTE}
SELECT endpoint, date_trunc('minute', ts) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status <> 200) AS failures, avg(lat) AS mean_ms, max(lat) AS max_ms
FROM lat GROUP BY endpoint, date_trunc('minute', ts)
"""
