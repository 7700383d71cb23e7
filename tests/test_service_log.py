"""Running latency percentiles against sorted lists."""

import bisect
import math

from clipframe.plans import reports


def test_running_percentiles_equal_sorted_lists(spark, folder):
    log = {r.request_id: r for r in spark.read.parquet(f"{folder}/request_log.parquet").collect()}
    minutes = {}
    for r in log.values():
        if r.latency_ms is not None and not math.isnan(r.latency_ms):
            minutes.setdefault(r.ts.replace(second=0, microsecond=0), []).append(r.latency_ms)
    got = {r.bucket_start: r for r in reports.running_latency(spark, folder).collect()}
    assert got.keys() == minutes.keys()
    seen = []
    for minute in sorted(minutes):
        for latency in minutes[minute]:
            bisect.insort(seen, latency)
        assert got[minute].measured == len(seen)
        for p in (50, 95, 99):
            exact = seen[math.ceil(p * len(seen) / 100) - 1]
            assert exact * (1 - 1e-9) <= got[minute][f"p{p}_ms"] <= exact * 1.0100001


def test_log_reports_read_the_log_once(spark, folder):
    from clipframe.operators import service_log

    log = spark.read.parquet(f"{folder}/request_log.parquet")
    for report in (service_log.load_test_report, service_log.latency_history, service_log.client_usage):
        plan = report(log)._jdf.queryExecution().executedPlan().toString()
        assert "request_log.parquet" not in plan  # all branches start from the saved requests
