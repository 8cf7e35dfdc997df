"""Toxicity scores for documents from a string-kernel machine (see `string_kernel`).

Null and empty texts score like a text without any suspicious word. With labels
of one kind only, every document scores the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.string_kernel import SentenceMachine, Vocabulary, evidence_of, fit
from tillwise.llm.tables import prepare, read_table, replaced, text_of

TRAINING_ROWS = 4_000  # labelled documents the machine is fitted on, at most
TRAINING_CHARS = 8_000_000  # and characters that these have together, at most
TOXIC_FROM = 0.3  # score from which a document counts as toxic
KNOWN_WORDS = 400_000  # words whose scores a task remembers before it starts afresh


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SentenceMachine | float:
    """Fit on a fixed pseudo-random sample of the labelled documents, long ones included.

    `labels` has doc_id and toxic (0/1). Returns the machine, or the share of
    toxic labels when only one kind occurs.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", text_of().alias("text")).join(F.broadcast(picked), "doc_id")
    sample, size = [], 0
    for row in texts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").toLocalIterator():
        size += len(row.text)
        if size > TRAINING_CHARS and sample:
            break
        sample.append(row)
    toxic = np.array([r.toxic > 0 for r in sample], bool)
    machine = fit([r.text for r in sample], toxic) if len(sample) else None
    return machine or (float(toxic.mean()) if len(sample) else 0.0)


def toxicity(text: Column, model: SentenceMachine | float) -> Column:
    """Score from 0 to 1 of each whole text."""
    if isinstance(model, float):
        return F.lit(model)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary, known = Vocabulary(), np.zeros(0)
        for batch in batches:
            evidence = []
            for start in range(0, len(batch), 100):
                read = [vocabulary.sentences(t) for t in batch.iloc[start : start + 100]]
                known = np.concatenate([known, model.word_scores(vocabulary.words[len(known) :])])
                evidence += [evidence_of(known[ids], starts, model.bias) for ids, starts in read]
                if len(known) > KNOWN_WORDS:
                    vocabulary, known = Vocabulary(), np.zeros(0)
            yield pd.Series(model.probability(np.array(evidence, float)))

    return F.pandas_udf(scores, "double")(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a fixed quarter by id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training."""
    prepare(spark)
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """Documents that score below the threshold, with their columns unchanged."""
    prepare(documents.sparkSession)
    model = train(documents, labels)
    scored = replaced(documents, toxicity_score_=toxicity(F.col("text"), model))
    return scored.where(F.col("toxicity_score_") < threshold).drop("toxicity_score_")
