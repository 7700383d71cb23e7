"""Mixing a corpus to target weights by raking (iterative proportional fitting).

Documents fall into cells by source, language and topic. Each cell starts with its share of the token
budget; then the cells are scaled to the target of each source, each language and each topic in turn,
never beyond the tokens a cell has, until all targets hold. A cell's sampling probability is its fitted
tokens over its present tokens, and a document stays when a hash of it falls below that.

Every class keeps its own target, however many there are. Up to ``LOCAL_CELLS`` cells are fitted in memory,
since a sweep over so few takes less time than starting a job; more are fitted by the same steps as a table.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm.storage import saved, spare_name, text_or_empty
from clipframe.llm.tokens import count_tokens
from clipframe.session import work_dir

LOCAL_CELLS = 200_000
SWEEPS = 200
TOLERANCE = 0.01  # of the token budget, by which a class may miss its target without notice
MARGINS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text contains: legal notices, contact data, tables, or plain prose."""
    lower = F.lower(text)
    return (
        F.when(lower.contains("copyright") | lower.contains("license") | lower.contains("licence"), "legal")
        .when(text.contains("@"), "contact")
        .when(text.contains(" | "), "tables")
        .otherwise("prose")
    )


def rake(tokens: np.ndarray, classes: list[np.ndarray], shares: list[np.ndarray], budget: float, sweeps: int = SWEEPS) -> np.ndarray:
    """Tokens to take from each cell so that each class of each margin gets its share of ``budget``.

    ``classes`` numbers each cell's class per margin. Targets that the present tokens cannot meet are met as
    closely as they allow."""
    taken = tokens * min(1.0, budget / max(1.0, tokens.sum()))
    for _ in range(sweeps):
        before = taken
        for own, share in zip(classes, shares):
            now = np.bincount(own, taken, len(share))
            taken = np.minimum(tokens, taken * (share * budget / np.maximum(now, 1e-9))[own])
        if np.allclose(before, taken, rtol=1e-6, atol=1e-6):
            break
    return taken


def _rake_table(cells: DataFrame, budget: float, total: float) -> DataFrame:
    """``cells`` with ``taken``: the steps of ``rake`` as a grouped sum and a join for each margin."""
    spark = cells.sparkSession
    fitted = cells.withColumn("taken", F.col("tokens") * min(1.0, budget / max(1.0, total)))
    path = None
    for _ in range(SWEEPS):
        fitted = fitted.withColumn("before", F.col("taken"))
        for m in MARGINS:
            sums = fitted.groupBy(m).agg(F.greatest(F.sum("taken"), F.lit(1e-9)).alias("now"))
            scaled = F.least("tokens", F.col("taken") * (F.col(f"{m}_share") * budget / F.col("now")))
            step = work_dir(spark, "raked")
            fitted.join(sums, m).withColumn("taken", scaled).select(fitted.columns).write.parquet(step)
            fitted = spark.read.schema(fitted.schema).parquet(step)
            if path:
                _remove(spark, path)
            path = step
        moved = F.abs(F.col("before") - F.col("taken")) > 1e-6 + 1e-6 * F.col("taken")
        if fitted.where(moved).isEmpty():
            break
    missed = [fitted.groupBy(m).agg(F.abs(F.sum("taken") - F.first(f"{m}_share") * budget).alias("gap")).agg(F.max("gap")).first()[0] for m in MARGINS]
    _report_gap(max(missed), budget)
    return fitted.drop("before")


def _report_gap(tokens: float, budget: float) -> None:
    """Tell how far the fit is from its targets, which the corpus may be too small to meet."""
    if tokens > TOLERANCE * budget:
        logging.getLogger(__name__).warning("a target is missed by %.2f %% of the token budget", 100 * tokens / budget)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove the table of a step that a later one has replaced."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def _with_shares(cells: DataFrame, total: float, evenness: float, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` with the share of the budget that each margin's class aims at, as ``source_share`` and so on."""
    out = cells
    for m in MARGINS:
        sizes = cells.groupBy(m).agg(F.sum("tokens").alias("size"))
        if targets.get(m):
            wanted = cells.sparkSession.createDataFrame([(str(k), float(v)) for k, v in targets[m].items()], f"{m} string, aim double")
            aims = sizes.join(wanted, m, "left").select(m, F.coalesce("aim", F.lit(0.0)).alias("aim"))
        else:
            aims = sizes.select(m, F.pow(F.col("size") / max(1.0, total), F.lit(1 - evenness)).alias("aim"))
        whole = max(aims.agg(F.sum("aim")).first()[0] or 0.0, 1e-12)
        out = out.join(aims.select(m, (F.col("aim") / whole).alias(f"{m}_share")), m)
    return out


def _classified(docs: DataFrame) -> DataFrame:
    """``docs`` with its three classes as ``_source, _lang, _topic``; null is a class of its own."""
    own = {f"_{m}": F.coalesce(F.col(m).cast("string"), F.lit("(none)")) for m in ("source", "lang")}
    return docs.withColumns(own | {"_topic": topic_of(text_or_empty())})


def sampling_table(docs: DataFrame, tokenizer: str, keep: float, evenness: float, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``source, lang, topic, probability``: the sampling probability of each cell."""
    counted = count_tokens(_classified(docs).select("text", *(F.col(f"_{m}").alias(m) for m in MARGINS)), tokenizer)
    cells = saved(counted.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens")), "cells")
    count, total = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    cells = saved(_with_shares(cells, total, evenness, targets or {}), "shares")
    chance = F.when(F.col("tokens") > 0, F.col("taken") / F.col("tokens")).otherwise(1.0).alias("probability")
    if count > LOCAL_CELLS:
        return saved(_rake_table(cells, keep * total, total).select(*MARGINS, chance), "chances")
    table = cells.orderBy(*MARGINS).toPandas()
    classes, shares = [], []
    for m in MARGINS:
        own, names = table[m].factorize()
        share = np.zeros(len(names))
        share[own] = table[f"{m}_share"]
        classes.append(own)
        shares.append(share)
    table["taken"] = rake(table["tokens"].to_numpy(), classes, shares, keep * total)
    _report_gap(max((np.abs(np.bincount(own, table["taken"], len(share)) - share * keep * total).max() for own, share in zip(classes, shares) if len(share)), default=0), keep * total)
    rows = list(table[[*MARGINS, "tokens", "taken"]].itertuples(index=False, name=None))
    fitted = docs.sparkSession.createDataFrame(rows, "source string, lang string, topic string, tokens double, taken double")
    # At most LOCAL_CELLS rows, whatever the data.
    return F.broadcast(fitted.select(*MARGINS, chance))


def mix_sources(docs: DataFrame, tokenizer: str, keep: float = 0.8, evenness: float = 0.3, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``probability`` and ``kept``, sampled to about ``keep`` of all tokens.

    ``targets`` gives shares per class of ``source``, ``lang`` or ``topic``; a margin without targets aims at
    its present shares to the power ``1 - evenness``, which lifts small classes. A class that given targets do
    not name has a share of 0. A null source or language is
    a class of its own, and a null text has no tokens. Equal rows are kept or dropped together. Columns named
    like the results are replaced.
    """
    # Columns named like the working ones step aside meanwhile.
    aside = {c: spare_name(docs, f"{c}_aside") for c in docs.columns if c.lower() in {f"_{m}" for m in MARGINS}}
    docs = docs.withColumnsRenamed(aside)
    chances = sampling_table(docs, tokenizer, keep, evenness, targets).withColumnsRenamed({m: f"_{m}" for m in MARGINS})
    rows = _classified(docs.drop("topic", "probability", "kept")).withColumn("topic", F.col("_topic"))
    joined = rows.join(chances, [f"_{m}" for m in MARGINS], "left").drop(*(f"_{m}" for m in MARGINS))
    joined = joined.withColumnsRenamed({new: old for old, new in aside.items()})
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 53)) / float(1 << 53)
    return joined.withColumn("probability", F.coalesce("probability", F.lit(1.0))).withColumn("kept", draw < F.col("probability"))
