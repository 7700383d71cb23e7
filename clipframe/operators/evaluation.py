"""Model evaluation over stored predictions.

The evaluation rows are each version's latest score of each clip, paired with
the clip's true class (from its upload folder or its catalog category). All
class metrics derive from a confusion table of at most K x K rows per
version, so the wide work is a single aggregate over the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.config import CLASSES
from clipframe.functions.ordering import global_row_number, running_total
from clipframe.functions.columns import is_wav, last_segment, normalise_category
from clipframe.functions.partitioning import small_side
from clipframe.operators.registry import current_version


def latest_scores(scores: DataFrame) -> DataFrame:
    """Label, confidence and error of each (model_version, path)'s latest score: latest scored_at, ties to the
    larger score_id."""
    latest = F.max_by(F.struct("label", "confidence", "error"), F.struct("scored_at", "score_id"))
    return scores.groupBy("model_version", "path").agg(latest.alias("s")).select("model_version", "path", "s.*")


def path_truth(paths: DataFrame, catalog: DataFrame, category_map: DataFrame) -> DataFrame:
    """The true class of each path: its upload label folder, else its catalog category's primary class."""
    upload_label = F.regexp_extract("path", r"/uploads/([^/]+)/[^/]+$", 1)
    p = paths.withColumn("_up", F.when(upload_label != "", upload_label)).withColumn("_name", last_segment("path"))
    primary = category_map.where(F.col("map_name") == "primary").select(F.col("category").alias("_c"), F.col("label").alias("_cat_label"))
    names = (
        catalog.select(F.col("filename").alias("_name"), normalise_category("category").alias("_c"))
        .distinct()
        .join(primary, "_c")
        .select("_name", "_cat_label")
    )
    p = p.join(names, "_name", "left")
    return p.withColumn("expected", F.coalesce("_up", "_cat_label")).drop("_up", "_name", "_cat_label")


def evaluation_results(scores: DataFrame, catalog: DataFrame, category_map: DataFrame) -> DataFrame:
    latest = latest_scores(scores)
    rows = path_truth(latest, catalog, category_map).where(F.col("expected").isNotNull())
    failed = F.col("error").isNotNull()
    return rows.select(
        "model_version", "path", "expected", F.col("label").alias("predicted"), "confidence",
        failed.alias("failed"), (~failed & (F.col("label") == F.col("expected"))).alias("correct"),
    )


def _with_all_pairs(versions: DataFrame) -> DataFrame:
    """Every (version, actual, predicted) pair of the four classes, by a generator (no join)."""
    pairs = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.lit(i).alias("actual_id"), F.lit(j).alias("predicted_id"))
        for i, a in enumerate(CLASSES) for j, p in enumerate(CLASSES)
    ])
    return versions.select("model_version", F.inline(pairs))


def evaluation_cells(evaluated: DataFrame) -> DataFrame:
    """(model_version, expected, predicted, n): evaluation rows counted per cell.

    ``predicted`` is null for failed rows. At most K x (K + 1) rows per version,
    so every report below is derived from this one aggregate over the scores.
    """
    predicted = F.when(~F.col("failed"), F.col("predicted")).alias("predicted")
    return evaluated.groupBy("model_version", "expected", predicted).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(evaluated: DataFrame) -> DataFrame:
    """Per version with non-failed rows, all 16 (actual, predicted) cells with their counts."""
    return confusion_from_cells(evaluation_cells(evaluated))


def confusion_from_cells(cells: DataFrame) -> DataFrame:
    ok = cells.where(F.col("predicted").isNotNull())
    counts = ok.select("model_version", F.col("expected").alias("actual"), "predicted", "n")
    grid = _with_all_pairs(ok.select("model_version").distinct())
    out = grid.join(counts, ["model_version", "actual", "predicted"], "left")
    return out.select(
        "model_version", "actual", "predicted", F.col("actual_id").cast("int"), F.col("predicted_id").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def top_confusion(matrix: DataFrame) -> DataFrame:
    """The largest off-diagonal cell per version (ties to smaller ids); the first label twice if none."""
    off = matrix.where(F.col("actual_id") != F.col("predicted_id"))
    best = off.groupBy("model_version").agg(
        F.max_by(F.struct("actual", "predicted", "n"), F.struct("n", -F.col("actual_id"), -F.col("predicted_id"))).alias("b")
    )
    zero = F.col("b.n") == 0
    return best.select(
        "model_version",
        F.when(zero, F.lit(CLASSES[0])).otherwise(F.col("b.actual")).alias("actual"),
        F.when(zero, F.lit(CLASSES[0])).otherwise(F.col("b.predicted")).alias("predicted"),
        F.col("b.n").alias("n"),
    )


def evaluate_model(evaluated: DataFrame) -> DataFrame:
    """Per version and class: precision, recall, F1, support; accuracy, macro and weighted F1 per version."""
    return evaluate_from_cells(evaluation_cells(evaluated))


def evaluate_from_cells(all_cells: DataFrame) -> DataFrame:
    cells = all_cells.where(F.col("predicted").isNotNull())
    as_true = cells.groupBy("model_version", F.col("expected").alias("label")).agg(
        F.sum(F.when(F.col("expected") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"),
    )
    as_pred = cells.groupBy("model_version", F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted_n"))
    seen = as_true.join(as_pred, ["model_version", "label"], "full")
    versions = all_cells.groupBy("model_version").agg(
        F.sum("n").alias("_all"), F.sum(F.when(F.col("expected") == F.col("predicted"), F.col("n")).otherwise(0)).alias("_correct")
    )
    classes = versions.select("model_version", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))
    per = classes.join(seen.withColumn("_seen", F.lit(True)), ["model_version", "label"], "full")
    tp = F.coalesce("tp", F.lit(0))
    support = F.coalesce("support", F.lit(0))
    pred_n = F.coalesce("predicted_n", F.lit(0))
    per = per.select(
        "model_version", "label", "_seen",
        F.coalesce(F.try_divide(tp.cast("double"), pred_n.cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), support.cast("double")), F.lit(0.0)).alias("recall"),
        support.cast("long").alias("support"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    per = per.withColumn("f1", f1)
    v = Window.partitionBy("model_version")
    macro = F.coalesce(F.avg(F.when(F.col("_seen"), F.col("f1"))).over(v), F.lit(0.0))
    weighted = F.coalesce(
        F.try_divide(F.sum(F.col("f1") * F.col("support")).over(v), F.sum("support").over(v).cast("double")), F.lit(0.0)
    )
    per = per.withColumn("macro_f1", macro).withColumn("weighted_f1", weighted)
    per = per.join(versions, "model_version").where(F.col("label").isin(*CLASSES))
    return per.select(
        "model_version", "label", "precision", "recall", "f1", "support",
        (F.col("_correct") / F.col("_all")).alias("accuracy"), "macro_f1", "weighted_f1",
    )


def class_confidence(evaluated: DataFrame) -> DataFrame:
    conf = F.when(F.col("failed"), F.lit(0.0)).otherwise(F.col("confidence"))
    out = evaluated.groupBy("model_version", "expected").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("correct").alias("correct"), F.avg(conf).alias("mean_confidence")
    )
    share = F.col("total") / F.sum("total").over(Window.partitionBy("model_version"))
    return out.select(
        "model_version", "expected", "total", "correct", (F.col("correct") / F.col("total")).alias("accuracy"),
        "mean_confidence", share.alias("share"),
    )


def confidence_histogram(evaluated: DataFrame, bins: int = 20) -> DataFrame:
    """Per version, ``bins`` equal bins of confidence (percent) from its minimum to its maximum."""
    rows = evaluated.select("model_version", (F.col("confidence") * 100).alias("pct"))
    stats = rows.groupBy("model_version").agg(F.min("pct").alias("_lo"), F.max("pct").alias("_hi"), F.avg("pct").alias("mean_pct"))
    same = F.col("_lo") == F.col("_hi")
    stats = stats.select(
        "model_version", "mean_pct",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    stats = small_side(stats)
    idx = F.least(F.floor((F.col("pct") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = rows.join(stats, "model_version").groupBy("model_version", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["model_version", "bin"], "left")
    return out.select(
        "model_version", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean_pct",
    )


def _entries_by_probability(label_ids: F.Column | None = None) -> F.Column:
    """Distribution entries sorted by probability desc, then label id (if given), then label."""
    if label_ids is None:
        key = lambda e: F.struct((-e["value"]).alias("k"), e["key"].alias("label"), e["value"].alias("p"))
    else:
        key = lambda e: F.struct(
            (-e["value"]).alias("k"),
            label_ids[e["key"]].isNull().alias("unmapped"),
            label_ids[e["key"]].alias("id"),
            e["key"].alias("label"),
            e["value"].alias("p"),
        )
    return F.array_sort(F.transform(F.map_entries("distribution"), key))


def score_consistency(scores: DataFrame) -> DataFrame:
    """Recheck each stored prediction against its own probability map."""
    s = scores.withColumn("_sorted", _entries_by_probability())
    failed = F.col("error").isNotNull()
    top = F.col("_sorted")[0]
    s = s.select(
        "score_id", "label", "confidence", "distribution", failed.alias("failed"),
        F.when(F.size("_sorted") > 0, top["label"]).alias("top_label"),
        F.when(F.size("_sorted") > 0, top["p"]).alias("top_p"),
        F.aggregate(F.map_values("distribution"), F.lit(0.0), lambda a, x: a + x).alias("prob_sum"),
    )
    label_ok = (
        F.col("failed") & (F.col("label") == "unknown") & (F.col("confidence") == 0) & (F.size("distribution") == 0)
    ) | (~F.col("failed") & (F.col("label") == F.col("top_label")) & (F.col("confidence") == F.col("top_p")))
    sum_ok = F.col("failed") | (F.abs(F.col("prob_sum") - 1.0) <= F.lit(1e-5))
    return s.select(
        "score_id", "failed", "top_label", "top_p", "prob_sum",
        F.coalesce(label_ok, F.lit(False)).alias("label_ok"), F.coalesce(sum_ok, F.lit(False)).alias("sum_ok"),
    )


def top_k_labels(scores: DataFrame, versions: DataFrame, k: int = 3) -> DataFrame:
    """The k likeliest labels per prediction; ties by the version's label ids; one row per failure."""
    maps = versions.select(F.col("version").alias("model_version"), F.col("label_map").alias("_ids"))
    s = scores.join(small_side(maps), "model_version", "left")
    ok = s.where(F.col("error").isNull()).withColumn("_top", F.slice(_entries_by_probability(F.col("_ids")), 1, k))
    ranked = ok.select("score_id", "path", F.posexplode("_top").alias("_pos", "_e")).select(
        "score_id", "path", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.label").alias("label"),
        F.col("_e.p").alias("probability"), F.lit(None).cast("string").alias("error"),
    )
    failed = s.where(F.col("error").isNotNull()).select(
        "score_id", "path", F.lit(1).alias("rank"), F.lit("unknown").alias("label"), F.lit(0.0).alias("probability"), "error"
    )
    return ranked.unionByName(failed)


def format_prediction(scores: DataFrame) -> DataFrame:
    """Display text: title-cased label and the confidence as a two-decimal percentage (half-even)."""
    pct = F.bround(F.col("confidence").cast("decimal(20,10)") * F.lit(100), 2).cast("decimal(22,2)")
    return scores.select(
        "score_id",
        F.initcap(F.regexp_replace("label", "_", " ")).alias("display_label"),
        F.concat(pct.cast("string"), F.lit("%")).alias("confidence_text"),
    )


def rescore_backlog(clip_files: DataFrame, scores: DataFrame, versions: DataFrame) -> DataFrame:
    """WAV clips the current model has not scored, with their latest score by any model."""
    current = current_version(versions).select("version").scalar()
    per_path = scores.groupBy("path").agg(
        F.max_by(F.struct("scored_at", "model_version"), F.struct("scored_at", "score_id")).alias("_l"),
        F.bool_or(F.col("model_version") == current).alias("_done"),
    )
    files = clip_files.select("path", "length").where(is_wav("path"))
    out = files.join(per_path, "path", "left").where(~F.coalesce("_done", F.lit(False)))
    return out.select(
        "path", "length", F.col("_l.scored_at").alias("last_scored_at"), F.col("_l.model_version").alias("last_version"),
        F.col("_l.scored_at").isNull().alias("never_scored"),
    )


def version_agreement(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Agreement of each version with the version published just before it, on shared clean clips."""
    # Each version's predecessor in publication order: positions from a distributed sort, then an
    # equi-join of position p with p - 1 (the registry grows with every published model).
    ranked = global_row_number(versions.select("version", "published_at"), ["published_at", "version"], "_pos")
    before = ranked.select(F.col("version").alias("previous_version"), (F.col("_pos") + 1).alias("_pos"))
    pairs = small_side(ranked.join(before, "_pos").select("version", "previous_version"))
    latest = latest_scores(scores).where(F.col("error").isNull()).select("model_version", "path", "label")
    new = latest.withColumnRenamed("model_version", "version").join(pairs, "version")
    old = latest.select(F.col("model_version").alias("previous_version"), "path", F.col("label").alias("_prev_label"))
    both = new.join(old, ["previous_version", "path"])
    per_label = both.groupBy("version", "previous_version", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == F.col("_prev_label")).alias("_agree")
    )
    changed = F.struct(F.col("label"), (F.col("_n") - F.col("_agree")).alias("n"))
    out = per_label.groupBy("version", "previous_version").agg(
        F.sum("_n").alias("shared_clips"),
        F.sum("_agree").alias("agree"),
        F.collect_list(F.when(F.col("_n") > F.col("_agree"), changed)).alias("_changed"),
    )
    return out.select(
        "version", "previous_version", "shared_clips", "agree",
        (F.col("agree") / F.col("shared_clips")).alias("agreement"),
        F.map_from_entries("_changed").alias("changed_to"),
    )


def retraining_effect(evaluated: DataFrame, versions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each version against the one published before it: uploads received in between, and clips mended or broken.

    ``evaluated`` has one row per version and path, ``uploads`` the accepted attempts' ``received_at``."""
    ranked = global_row_number(versions.select("version", "published_at"), ["published_at", "version"], "_pos")
    before = ranked.select(F.col("version").alias("previous_version"), F.col("published_at").alias("_since"), (F.col("_pos") + 1).alias("_pos"))
    pairs = ranked.join(before, "_pos").select("version", "previous_version", "_since", "published_at")
    # An upload counts for the first version published at or after it; sorting both in one line finds that version.
    events = versions.select(F.col("published_at").alias("at"), F.lit(0).alias("upload")).union(uploads.select(F.col("received_at").alias("at"), F.lit(1)))
    per_time = events.groupBy("at").agg(F.sum("upload").alias("n"), F.min("upload").alias("_upload"))
    counted = running_total(per_time, "at", "n").where("_upload = 0").select(F.col("at"), "total")
    pairs = pairs.join(counted.select(F.col("at").alias("published_at"), F.col("total").alias("_until")), "published_at")
    pairs = pairs.join(counted.select(F.col("at").alias("_since"), F.col("total").alias("_from")), "_since")
    new = evaluated.select(F.col("model_version").alias("version"), "path", "correct").join(small_side(pairs.select("version", "previous_version")), "version")
    old = evaluated.select(F.col("model_version").alias("previous_version"), "path", F.col("correct").alias("was"))
    effect = new.join(old, ["previous_version", "path"]).groupBy("version").agg(
        F.count(F.lit(1)).alias("shared_clips"), F.count_if("was").alias("previous_correct"), F.count_if("correct").alias("correct"),
        F.count_if(F.expr("correct and not was")).alias("mended"), F.count_if(F.expr("was and not correct")).alias("broken"),
    )
    counts = ["shared_clips", "previous_correct", "correct", "mended", "broken"]
    out = pairs.join(effect, "version", "left").fillna(0, counts)
    gain = F.try_divide((F.col("correct") - F.col("previous_correct")).cast("double"), F.col("shared_clips").cast("double"))
    return out.select("version", "previous_version", (F.col("_until") - F.col("_from")).alias("new_uploads"), *counts, gain.alias("gain"))


def prediction_drift(scores: DataFrame) -> DataFrame:
    ok = scores.where(F.col("error").isNull()).withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int")))
    out = ok.groupBy("model_version", "day", "label").agg(
        F.count(F.lit(1)).alias("scores"), F.avg("confidence").alias("mean_confidence")
    )
    share = F.col("scores") / F.sum("scores").over(Window.partitionBy("model_version", "day"))
    return out.select("model_version", "day", "label", "scores", share.alias("share"), "mean_confidence")


def scoring_failures(scores: DataFrame) -> DataFrame:
    bad = scores.where(F.col("error").isNotNull()).withColumn("error", F.regexp_replace("error", r"^\s+|\s+$", ""))
    return bad.groupBy("model_version", "error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("path").alias("clips"),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
        F.count_if(~is_wav("path")).alias("non_wav"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_CLASS_LIST = ", ".join(f"'{c}'" for c in CLASSES)

EVAL_CTE = """
ls AS (SELECT * FROM (SELECT *, error IS NOT NULL AS failed_latest, row_number() OVER (
         PARTITION BY model_version, path ORDER BY scored_at DESC, score_id DESC) AS rn FROM clip_scores) WHERE rn = 1),
names AS (SELECT DISTINCT s.filename AS name, m.label FROM sound_catalog s
          JOIN category_map m ON m.map_name = 'primary' AND m.category = replace(lower(trim(s.category)), ' ', '_')),
t AS (SELECT ls.*, coalesce(nullif(regexp_extract(path, '/uploads/([^/]+)/[^/]+$', 1), ''), names.label) AS expected
      FROM ls LEFT JOIN names ON names.name = regexp_extract(path, '([^/]*)$', 1)),
ev AS (SELECT model_version, path, expected, label AS predicted, confidence, failed_latest AS failed,
         NOT failed_latest AND label = expected AS correct FROM t WHERE expected IS NOT NULL)
"""

EVALUATION_RESULTS_SQL = f"WITH {EVAL_CTE} SELECT * FROM ev"

CONFUSION_MATRIX_SQL = f"""
WITH {EVAL_CTE},
lab AS (SELECT unnest([{_CLASS_LIST}]) AS label, unnest(range(0, {len(CLASSES)})) AS id),
v AS (SELECT DISTINCT model_version FROM ev WHERE NOT failed)
SELECT v.model_version, a.label AS actual, p.label AS predicted, a.id::INTEGER AS actual_id, p.id::INTEGER AS predicted_id,
       (SELECT count(*) FROM ev WHERE ev.model_version = v.model_version AND NOT failed
          AND ev.expected = a.label AND ev.predicted = p.label) AS n
FROM v, lab a, lab p
"""

CLASS_CONFIDENCE_SQL = f"""
WITH {EVAL_CTE}
SELECT model_version, expected, count(*) AS total, count(*) FILTER (WHERE correct) AS correct,
       (count(*) FILTER (WHERE correct)) / count(*) AS accuracy,
       avg(CASE WHEN failed THEN 0.0 ELSE confidence END) AS mean_confidence,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM ev GROUP BY model_version, expected
"""

FORMAT_PREDICTION_SQL = """
SELECT score_id, list_reduce(list_transform(string_split(replace(label, '_', ' '), ' '),
         lambda w: upper(w[1]) || lower(w[2:])), lambda a, b: a || ' ' || b) AS display_label,
       round_even(confidence::DECIMAL(20,10) * 100, 2)::DECIMAL(22,2)::VARCHAR || '%' AS confidence_text
FROM clip_scores
"""

SCORE_CONSISTENCY_SQL = """
WITH e AS (SELECT score_id, label, confidence, error, distribution,
             list_sort(list_transform(map_entries(distribution), lambda x: {'k': -x.value, 'label': x.key, 'p': x.value})) AS s
           FROM clip_scores),
f AS (SELECT *, error IS NOT NULL AS failed, CASE WHEN len(s) > 0 THEN s[1].label END AS top_label,
        CASE WHEN len(s) > 0 THEN s[1].p END AS top_p,
        coalesce(list_sum(map_values(distribution)), 0.0) AS prob_sum FROM e)
SELECT score_id, failed, top_label, top_p,
       CASE WHEN cardinality(distribution) = 0 THEN 0.0 ELSE prob_sum END AS prob_sum,
       coalesce((failed AND label = 'unknown' AND confidence = 0 AND cardinality(distribution) = 0)
         OR (NOT failed AND label = top_label AND confidence = top_p), false) AS label_ok,
       coalesce(failed OR abs(prob_sum - 1) <= 1e-5, false) AS sum_ok
FROM f
"""

PREDICTION_DRIFT_SQL = """
SELECT model_version, scored_at::DATE AS day, label, count(*) AS scores,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, scored_at::DATE) AS share,
       avg(confidence) AS mean_confidence
FROM clip_scores WHERE error IS NULL GROUP BY model_version, scored_at::DATE, label
"""

SCORING_FAILURES_SQL = """
SELECT model_version, regexp_replace(error, '^\\s+|\\s+$', '', 'g') AS error, count(*) AS failures,
       count(DISTINCT path) AS clips, min(scored_at) AS first_at, max(scored_at) AS last_at,
       count(*) FILTER (WHERE NOT suffix(lower(path), '.wav')) AS non_wav
FROM clip_scores WHERE error IS NOT NULL GROUP BY 1, 2
"""

RESCORE_BACKLOG_SQL = """
WITH cur AS (SELECT version FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1),
p AS (SELECT path, arg_max(scored_at, (scored_at, score_id)) AS last_scored_at,
        arg_max(model_version, (scored_at, score_id)) AS last_version,
        bool_or(model_version = (SELECT version FROM cur)) AS done FROM clip_scores GROUP BY path)
SELECT f.path, f.length, p.last_scored_at, p.last_version, p.last_scored_at IS NULL AS never_scored
FROM clip_files f LEFT JOIN p USING (path)
WHERE suffix(lower(f.path), '.wav') AND NOT coalesce(p.done, false)
"""

_LABS_CTE = (
    f"lab AS (SELECT unnest([{_CLASS_LIST}]) AS label, unnest(range(0, {len(CLASSES)})) AS id)"
)

TOP_CONFUSION_SQL = f"""
WITH {EVAL_CTE}, {_LABS_CTE},
v AS (SELECT DISTINCT model_version FROM ev WHERE NOT failed),
cells AS (SELECT v.model_version, a.label AS actual, p.label AS predicted, a.id AS ai, p.id AS pi,
            (SELECT count(*) FROM ev WHERE ev.model_version = v.model_version AND NOT failed
               AND ev.expected = a.label AND ev.predicted = p.label) AS n
          FROM v, lab a, lab p WHERE a.id <> p.id),
best AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY n DESC, ai, pi) AS r FROM cells)
SELECT model_version, CASE WHEN n = 0 THEN '{CLASSES[0]}' ELSE actual END AS actual,
       CASE WHEN n = 0 THEN '{CLASSES[0]}' ELSE predicted END AS predicted, n
FROM best WHERE r = 1
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {EVAL_CTE},
s AS (SELECT model_version, min(confidence * 100) AS lo0, max(confidence * 100) AS hi0, avg(confidence * 100) AS mean_pct
      FROM ev GROUP BY model_version),
b AS (SELECT model_version, mean_pct, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
w AS (SELECT *, (hi - lo) / 20.0 AS w FROM b),
c AS (SELECT ev.model_version, least(floor((ev.confidence * 100 - w.lo) / w.w), 19)::INTEGER AS bin, count(*) AS n
      FROM ev JOIN w USING (model_version) GROUP BY ALL)
SELECT w.model_version, g.bin::INTEGER AS bin, w.lo + g.bin * w.w AS lower, w.lo + (g.bin + 1) * w.w AS upper,
       coalesce(c.n, 0) AS count, w.mean_pct
FROM w CROSS JOIN (SELECT unnest(range(0, 20)) AS bin) g
LEFT JOIN c ON c.model_version = w.model_version AND c.bin = g.bin
"""

EVALUATE_MODEL_SQL = f"""
WITH {EVAL_CTE},
ok AS (SELECT * FROM ev WHERE NOT failed),
seen AS (SELECT model_version, expected AS label FROM ok UNION SELECT model_version, predicted FROM ok),
labs AS (SELECT DISTINCT v.model_version, l.label FROM (SELECT DISTINCT model_version FROM ev) v,
           (SELECT unnest([{_CLASS_LIST}]) AS label) l
         UNION SELECT model_version, label FROM seen),
m AS (SELECT l.model_version, l.label,
        (SELECT count(*) FROM ok WHERE ok.model_version = l.model_version AND expected = l.label AND predicted = l.label) AS tp,
        (SELECT count(*) FROM ok WHERE ok.model_version = l.model_version AND predicted = l.label) AS pn,
        (SELECT count(*) FROM ok WHERE ok.model_version = l.model_version AND expected = l.label) AS support,
        EXISTS (SELECT 1 FROM seen s WHERE s.model_version = l.model_version AND s.label = l.label) AS is_seen
      FROM labs l),
p AS (SELECT *, CASE WHEN pn > 0 THEN tp / pn ELSE 0.0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM m),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM p),
agg AS (SELECT model_version, coalesce(avg(f1) FILTER (WHERE is_seen), 0.0) AS macro_f1,
          CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END AS weighted_f1
        FROM f GROUP BY model_version),
acc AS (SELECT model_version, count(*) FILTER (WHERE correct) / count(*) AS accuracy FROM ev GROUP BY model_version)
SELECT f.model_version, f.label, f.precision, f.recall, f.f1, f.support, acc.accuracy, agg.macro_f1, agg.weighted_f1
FROM f JOIN agg USING (model_version) JOIN acc USING (model_version)
WHERE f.label IN ({_CLASS_LIST})
"""

TOP_K_LABELS_SQL = """
WITH s AS (SELECT c.score_id, c.path, c.error, c.distribution, v.label_map
           FROM clip_scores c LEFT JOIN model_versions v ON v.version = c.model_version),
e AS (SELECT score_id, path, unnest(map_keys(distribution)) AS label, unnest(map_values(distribution)) AS p, label_map
      FROM s WHERE error IS NULL),
r AS (SELECT score_id, path, label, p,
        row_number() OVER (PARTITION BY score_id ORDER BY p DESC, label_map[label] IS NULL, label_map[label], label) AS rank
      FROM e)
SELECT score_id, path, rank::INTEGER AS rank, label, p AS probability, NULL::VARCHAR AS error FROM r WHERE rank <= 3
UNION ALL
SELECT score_id, path, 1, 'unknown', 0.0, error FROM s WHERE error IS NOT NULL
"""

VERSION_AGREEMENT_SQL = """
WITH o AS (SELECT version, lag(version) OVER (ORDER BY published_at, version) AS previous_version FROM model_versions),
ls AS (SELECT model_version, path, label, error FROM (SELECT *, row_number() OVER (
         PARTITION BY model_version, path ORDER BY scored_at DESC, score_id DESC) AS rn FROM clip_scores) WHERE rn = 1),
ok AS (SELECT * FROM ls WHERE error IS NULL),
j AS (SELECT o.version, o.previous_version, n.label AS new_label, p.label AS old_label
      FROM o JOIN ok n ON n.model_version = o.version JOIN ok p ON p.model_version = o.previous_version AND p.path = n.path),
ch AS (SELECT version, new_label, count(*) AS n FROM j WHERE new_label <> old_label GROUP BY ALL)
SELECT version, previous_version, count(*) AS shared_clips, count(*) FILTER (WHERE new_label = old_label) AS agree,
       (count(*) FILTER (WHERE new_label = old_label)) / count(*) AS agreement,
       coalesce((SELECT map_from_entries(list((ch.new_label, ch.n))) FROM ch WHERE ch.version = j.version),
                MAP {}::MAP(VARCHAR, BIGINT)) AS changed_to
FROM j GROUP BY version, previous_version
"""


def classification_report(matrix: DataFrame, keys=("model_version",)) -> DataFrame:
    """A classification report from long confusion cells (keys..., actual, predicted, n).

    Per group: one row per class seen in the truth or the predictions (precision, recall and F1, 0 on
    a zero denominator, and support), then ``accuracy`` (in the f1 column, support = all cells),
    ``macro avg`` (unweighted mean over those classes) and ``weighted avg`` (weighted by support).
    """
    keys = list(keys)
    cells = matrix.where(F.col("n") > 0)
    as_true = cells.groupBy(*keys, F.col("actual").alias("row")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    as_pred = cells.groupBy(*keys, F.col("predicted").alias("row")).agg(F.sum("n").alias("predicted_n"))
    per = as_true.join(as_pred, [*keys, "row"], "full")
    tp = F.coalesce("tp", F.lit(0)).cast("double")
    precision = F.coalesce(F.try_divide(tp, F.col("predicted_n").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, F.col("support").cast("double")), F.lit(0.0))
    per = per.select(
        *keys, "row", precision.alias("precision"), recall.alias("recall"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"), tp.alias("_tp"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    per = per.withColumn("f1", f1)
    totals = per.groupBy(*keys).agg(
        F.sum("support").alias("_n"), F.sum("_tp").alias("_correct"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"), F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    n = F.col("_n").cast("double")

    def weighted(c: str):
        return F.coalesce(F.try_divide(F.col(c), n), F.lit(0.0))

    summary = totals.select(*keys, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), weighted("_correct").alias("f1"),
                 F.col("_n").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                 F.col("_mf").alias("f1"), F.col("_n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), weighted("_wp").alias("precision"), weighted("_wr").alias("recall"),
                 weighted("_wf").alias("f1"), F.col("_n").cast("long").alias("support")),
    )))
    cols = [*keys, "row", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(summary.select(*cols))
