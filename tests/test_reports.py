import math

import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql, data_dir, duck, rows_of

from clipframe.operators import evaluation as ev
from clipframe.operators import history as hist
from clipframe.operators import registry as reg
from clipframe.operators import service_log as svc
from clipframe.plans import reports as job

CASES = [
    (job.best_epoch, hist.BEST_EPOCH_SQL),
    (job.generalization_gap, hist.GENERALIZATION_GAP_SQL),
    (job.early_stopping_trace, hist.EARLY_STOPPING_TRACE_SQL),
    (job.metric_table, hist.METRIC_TABLE_SQL),
    (job.recent_epochs, hist.RECENT_EPOCHS_SQL),
    (job.training_run_summary, hist.TRAINING_RUN_SUMMARY_SQL),
    (job.current_model, reg.CURRENT_MODEL_SQL),
    (job.label_map_check, reg.LABEL_MAP_CHECK_SQL),
    (job.model_leaderboard, reg.MODEL_LEADERBOARD_SQL),
    (job.needs_retraining, reg.NEEDS_RETRAINING_SQL),
    (job.evaluation_results, ev.EVALUATION_RESULTS_SQL),
    (job.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (job.class_confidence, ev.CLASS_CONFIDENCE_SQL),
    (job.format_prediction, ev.FORMAT_PREDICTION_SQL),
    (job.score_consistency, ev.SCORE_CONSISTENCY_SQL),
    (job.prediction_drift, ev.PREDICTION_DRIFT_SQL),
    (job.scoring_failures, ev.SCORING_FAILURES_SQL),
    (job.rescore_backlog, ev.RESCORE_BACKLOG_SQL),
    (job.load_test_report, svc.LOAD_TEST_REPORT_SQL),
    (job.latency_history, svc.LATENCY_HISTORY_SQL),
    (job.endpoint_errors, svc.ENDPOINT_ERRORS_SQL),
    (job.client_usage, svc.CLIENT_USAGE_SQL),
    (job.slowest_requests, svc.SLOWEST_REQUESTS_SQL),
    (job.top_confusion, ev.TOP_CONFUSION_SQL),
    (job.confidence_histogram, ev.CONFIDENCE_HISTOGRAM_SQL),
    (job.evaluate_model, ev.EVALUATE_MODEL_SQL),
    (job.top_k_labels, ev.TOP_K_LABELS_SQL),
    (job.version_agreement, ev.VERSION_AGREEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


def _plateau_by_hand(rows):
    """Serial replay of reduce-on-plateau, written as a plain loop."""
    out = []
    by_run = {}
    for r in rows:
        by_run.setdefault(r[0], []).append(r)
    for run, eps in by_run.items():
        eps.sort(key=lambda r: r[1])
        rate, best, bad = eps[0][3], float("-inf"), 0
        for _, epoch, f1, lr in eps:
            halved = False
            if f1 > best * (1 + 1e-4):
                best, bad = f1, 0
            else:
                bad += 1
                if bad > 5:
                    if rate - rate * 0.5 > 1e-8:
                        rate, halved = rate * 0.5, True
                    bad = 0
            out.append((run, epoch, rate, lr, halved, abs(rate - lr) <= 1e-12 * abs(lr)))
    return sorted(out)


def test_plateau_schedule_matches_serial_replay(spark, folder):
    _, rows = duck(folder, "SELECT DISTINCT run_id, epoch, val_f1, lr FROM epoch_history")
    got = sorted(rows_of(job.plateau_schedule(spark, folder)))
    exp = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in _plateau_by_hand(rows)]
    assert got == exp


def test_plateau_edge_cases(spark):
    # made-up history: 6 flat epochs halve at the sixth, a tiny gain under the threshold is not better
    rows = [(1, e, 0.5 if e == 1 else 0.50001, 0.001 if e < 7 else 0.0005) for e in range(1, 10)]
    df = spark.createDataFrame(
        [(r, e, f, lr) for r, e, f, lr in rows], "run_id long, epoch int, val_f1 double, lr double"
    )
    full = df
    for c in hist.HISTORY_COLUMNS:
        if c not in df.columns:
            full = full.withColumn(c, F.lit(None).cast("timestamp" if c == "logged_at" else "double"))
    got = {r[1]: (r[4], r[5]) for r in hist.plateau_schedule(full.select(*hist.HISTORY_COLUMNS)).collect()}
    assert got[7] == (True, True)
    assert all(not got[e][0] for e in range(1, 7))


def test_evaluate_model_known_answer(spark):
    # truth a a a b against predictions a a a a: accuracy 3/4, macro F1 3/7, weighted F1 9/14
    rows = [(1, f"p{i}", e, "electrical_fault", 0.9, False, e == "electrical_fault")
            for i, e in enumerate(["electrical_fault"] * 3 + ["fluid_leak"])]
    evaluated = spark.createDataFrame(
        rows, "model_version long, path string, expected string, predicted string, confidence double, "
              "failed boolean, correct boolean")
    rep = {r["label"]: r for r in ev.evaluate_model(evaluated).collect()}
    any_row = rep["electrical_fault"]
    assert any_row["accuracy"] == pytest.approx(0.75)
    assert any_row["macro_f1"] == pytest.approx(3 / 7)
    assert any_row["weighted_f1"] == pytest.approx(9 / 14)
    assert rep["mechanical_fault"]["f1"] == 0 and rep["mechanical_fault"]["support"] == 0
    assert len(rep) == 4


def test_perfect_matrix_has_no_top_confusion_cell(spark):
    rows = [(1, f"p{c}{i}", c, c, 1.0, False, True) for c in ["electrical_fault", "fluid_leak"] for i in range(5)]
    evaluated = spark.createDataFrame(
        rows, "model_version long, path string, expected string, predicted string, confidence double, "
              "failed boolean, correct boolean")
    top = ev.top_confusion(ev.confusion_matrix(evaluated)).collect()
    assert [(r.actual, r.predicted, r.n) for r in top] == [("electrical_fault", "electrical_fault", 0)]


def test_confidence_histogram_bins(spark, folder):
    h = job.confidence_histogram(spark, folder)
    per = {}
    for r in h.collect():
        per.setdefault(r.model_version, []).append(r)
    evaluated = job.evaluation_results(spark, folder).groupBy("model_version").count().collect()
    for r in evaluated:
        bins = per[r.model_version]
        assert len(bins) == 20 and sum(b["count"] for b in bins) == r["count"]


def test_top_k_labels_rank_and_failures(spark, folder):
    tk = job.top_k_labels(spark, folder)
    assert tk.where("rank > 3").count() == 0
    failed = tk.where("error IS NOT NULL")
    assert failed.where("rank <> 1 OR label <> 'unknown' OR probability <> 0").count() == 0
    scores = job.format_prediction(spark, folder).count()
    assert tk.select("score_id").distinct().count() == scores
    by_score = {}
    for r in tk.where("error IS NULL").collect():
        by_score.setdefault(r.score_id, []).append((r["rank"], r.probability))
    for ranks in by_score.values():
        probs = [p for _, p in sorted(ranks)]
        assert probs == sorted(probs, reverse=True)


def test_version_agreement_by_hand(spark, folder):
    va = {r.version: r for r in job.version_agreement(spark, folder).collect()}
    _, latest = duck(folder, """
        SELECT model_version, path, label FROM (SELECT *, row_number() OVER (PARTITION BY model_version, path
          ORDER BY scored_at DESC, score_id DESC) rn FROM clip_scores) WHERE rn = 1 AND error IS NULL""")
    _, order = duck(folder, "SELECT version FROM model_versions ORDER BY published_at, version")
    order = [o[0] for o in order]
    pred = {}
    for v, p, lab in latest:
        pred.setdefault(v, {})[p] = lab
    for prev, cur in zip(order, order[1:]):
        shared = set(pred.get(prev, {})) & set(pred.get(cur, {}))
        if not shared:
            assert cur not in va
            continue
        agree = sum(pred[prev][p] == pred[cur][p] for p in shared)
        assert va[cur].shared_clips == len(shared) and va[cur].agree == agree
        changed = {}
        for p in shared:
            if pred[prev][p] != pred[cur][p]:
                changed[pred[cur][p]] = changed.get(pred[cur][p], 0) + 1
        assert dict(va[cur].changed_to) == changed
        assert math.isclose(va[cur].agreement, agree / len(shared))


def test_record_epoch_history_is_idempotent(spark, tmp_path):
    folder = data_dir("odd")
    store = str(tmp_path / "hist")
    first = job.record_epoch_history(spark, folder, store).count()
    again = job.record_epoch_history(spark, folder, store).count()
    _, n = duck(folder, "SELECT count(*) FROM (SELECT DISTINCT run_id, epoch FROM epoch_history)")
    assert first == again == n[0][0]


def _report_by_hand(cells):
    labels = sorted({a for a, p, n in cells if n} | {p for a, p, n in cells if n})
    rows, total = {}, sum(n for _, _, n in cells)
    for c in labels:
        tp = sum(n for a, p, n in cells if a == c and p == c)
        sup = sum(n for a, p, n in cells if a == c)
        pred = sum(n for a, p, n in cells if p == c)
        pr = tp / pred if pred else 0.0
        rc = tp / sup if sup else 0.0
        f1 = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
        rows[c] = (pr, rc, f1, sup)
    acc = sum(n for a, p, n in cells if a == p) / total
    rows["accuracy"] = (None, None, acc, total)
    rows["macro avg"] = tuple(sum(v[i] for k, v in rows.items() if k in labels) / len(labels) for i in range(3)) + (total,)
    rows["weighted avg"] = tuple(sum(v[i] * v[3] for k, v in rows.items() if k in labels) / total for i in range(3)) + (total,)
    return rows


def test_classification_report_matches_hand_computation(spark):
    # Made-up confusion cells: "c" is only ever predicted, "d" appears only with zero counts.
    groups = {
        1: [("a", "a", 5), ("a", "b", 2), ("b", "b", 3), ("b", "c", 1), ("a", "d", 0), ("d", "d", 0)],
        2: [("a", "a", 4), ("b", "a", 4)],
    }
    data = [(v, a, p, n) for v, cells in groups.items() for a, p, n in cells]
    df = spark.createDataFrame(data, "model_version long, actual string, predicted string, n long")
    got = {(r["model_version"], r["row"]): (r["precision"], r["recall"], r["f1"], r["support"])
           for r in ev.classification_report(df).collect()}
    for v, cells in groups.items():
        exp = _report_by_hand(cells)
        assert {k for g, k in got if g == v} == set(exp)
        for k, e in exp.items():
            g = got[(v, k)]
            assert g[3] == e[3]
            for x, y in zip(g[:3], e[:3]):
                assert (x is None and y is None) or x == pytest.approx(y)


def test_report_from_stored_matrix_agrees_with_evaluation(spark, folder):
    from clipframe.plans import reports

    rep = {(r["model_version"], r["row"]): r for r in reports.report_from_matrix(spark, folder).collect()}
    for r in reports.evaluate_model(spark, folder).collect():
        key = (r["model_version"], r["label"])
        if key in rep:
            assert rep[key]["f1"] == pytest.approx(r["f1"])
            assert rep[key]["support"] == r["support"]
        macro = rep.get((r["model_version"], "macro avg"))
        if macro is not None:
            assert macro["f1"] == pytest.approx(r["macro_f1"])
            assert rep[(r["model_version"], "weighted avg")]["f1"] == pytest.approx(r["weighted_f1"])


def test_scores_are_not_shuffled_by_version(spark, folder):
    """A version may hold a third of all scores, so joins on the version alone broadcast the other side."""
    scores = spark.read.parquet(f"{folder}/clip_scores.parquet")
    versions = spark.read.parquet(f"{folder}/model_versions.parquet")
    evaluated = scores.select("model_version", "path", "confidence")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = [x._jdf.queryExecution().executedPlan().toString() for x in (ev.top_k_labels(scores, versions), ev.confidence_histogram(evaluated))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("BroadcastHashJoin [model_version" in plan for plan in plans)
    assert "SortMergeJoin" not in plans[0]
