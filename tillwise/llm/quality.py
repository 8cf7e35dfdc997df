"""Document quality by hierarchical empirical Bayes over sites.

A small logistic classifier gives each document's own evidence from its text.
Sites add what their other documents show: the share of good documents of a host
is shrunk toward the share of the whole corpus, and that of a path toward its
host, each by as many pseudo-documents as the spread between sites warrants.
A host with few documents therefore says little, and a path without other
documents says what its host says. Evidence and site prior add up as log odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table, replaced, saved

TRAINING_ROWS = 20_000  # labelled documents the classifier is fitted on, at most
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"-:;?()")
STRENGTH = (1.0, 1000.0)  # pseudo-documents of a prior, least and most


def features_of(text: str) -> list[float]:
    """Shares of upper-case, repeated, distinct and marked words, word length and text length."""
    words = text.split()
    n = len(words) or 1
    raw = text.encode("utf-8", "surrogatepass")
    marks = len(raw) - len(raw.translate(None, MARKS))
    return [
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        min(marks / n, 4.0),
        np.log1p(len(set(words)) / n * 10),
        min(len(text) / n, 40.0) / 10,
        np.log1p(len(words)) / 10,
    ]


def features(text: Column) -> Column:
    def rows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([features_of(t) for t in batch])

    return F.pandas_udf(rows, "array<double>")(F.coalesce(text, F.lit("")))


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights (constant last) by Newton steps, and the log odds of the labels."""
    if not len(good):
        return np.zeros(7), 0.0
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    target = good * 0.998 + 0.001
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (p - target) + ridge * w)
        w -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-7:
            break
    share = (good.sum() + 1) / (len(good) + 2)
    return w, float(np.log(share / (1 - share)))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.ln(p / (1 - p))


def _strength(sites: DataFrame) -> float:
    """Pseudo-documents of the prior over sites, from the spread of their shares (method of moments)."""
    row = sites.where("n > 1").agg(F.sum("n"), F.sum("good"), F.sum(F.col("good") * F.col("good") / F.col("n")), F.count("*")).first()
    n, good, squares, count = row
    if not count or count < 2:
        return STRENGTH[1]
    mean = good / n
    within = max(mean * (1 - mean), 1e-9)
    between = max((squares - n * mean * mean - (count - 1) * within) / n, 1e-9)
    return float(np.clip(within / between - 1, *STRENGTH))


def quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add `quality_score`, the probability that a document is good, to the documents.

    `labels` has doc_id and quality (0/1). Null hosts and paths count as sites of
    their own; null and empty texts are judged like any text without words.
    Without labels every document's own evidence is neutral. An existing column
    `quality_score` is replaced.
    """
    prepare(documents.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    seen = saved(documents.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), features(F.col("text")).alias("x")), "features")
    sample = seen.join(F.broadcast(picked), "doc_id").select("doc_id", "x", "quality").orderBy("doc_id", "x").collect()
    weights, base = fit_logistic(np.array([r.x for r in sample]).reshape(len(sample), 6), np.array([r.quality > 0 for r in sample], float))

    def evidence(x: Column) -> Column:
        return sum((x[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))

    def chance(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    paths = saved(seen.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance(evidence(F.col("x")))).alias("good")), "paths")
    hosts = saved(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "hosts")
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else total
    by_host, by_path = _strength(hosts), _strength(paths)
    host_share = (F.col("h.good") + by_host * overall) / (F.col("h.n") + by_host)
    sites = paths.alias("p").join(hosts.alias("h"), "host").select("host", "path", F.col("p.n").alias("quality_site_n_"), F.col("p.good").alias("quality_site_good_"), host_share.alias("quality_site_prior_"))

    judged = replaced(documents, quality_host_=F.coalesce(host.cast("string"), F.lit("")), quality_path_=F.coalesce(path.cast("string"), F.lit("")), quality_own_=evidence(features(F.col("text"))))
    sites = saved(sites, "sites").withColumnsRenamed({"host": "quality_host_", "path": "quality_path_"})
    own = F.col("quality_own_")
    # The document's own share is taken out of its path before the path speaks for it.
    others = (F.col("quality_site_good_") - chance(own) + by_path * F.col("quality_site_prior_")) / (F.col("quality_site_n_") - 1 + by_path)
    joined = judged.join(sites, ["quality_host_", "quality_path_"], "left")
    names = [c for c in documents.columns if c.lower() != "quality_score"]
    return joined.select(*(f"`{c}`" for c in names), chance(own - base + _log_odds(others)).alias("quality_score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, taking its source as host and its language as path."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality(documents, labels, F.col("source"), F.col("lang"))
    return scored.select("doc_id", "source", "lang", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents at or above the threshold, with their columns unchanged."""
    scored = quality(documents, labels, F.col("source"), F.col("lang"))
    return scored.where(F.col("quality_score") >= threshold).select(*(f"`{c}`" for c in documents.columns))
