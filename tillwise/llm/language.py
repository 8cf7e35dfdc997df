"""Tells a text's language by prediction by partial matching over bytes.

Each language has a tree of contexts of up to four bytes with the bytes seen after
them. A byte costs by its share after the longest context that the language knows;
if it was never seen there, an escape is paid and the next shorter context tried,
down to all byte values alike. Shares and escapes are those of method C: as many
escapes as different bytes seen. The language that codes a text shortest wins.

Counts are frozen after training, so a byte always costs the same after the same
four bytes. These costs are tabulated for all languages at once, and whole texts
are coded by lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table, saved

ORDER = 4  # bytes of context
TRAINING_TEXTS = 1_000  # texts that a language is learned from, on average where it has more
CONTEXTS = 500_000  # contexts with their next byte that are kept in all, the most frequent ones of each language and length
SURE = 200  # bytes: longer texts don't raise the score further
UNKNOWN = "und"
STRETCH = 1 << 18  # bytes coded at once

# A-Z are lower-cased; ASCII characters other than letters part words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def folded(text: str) -> np.ndarray:
    """The bytes of a text's words, lower-cased and parted by single blanks, after ORDER blanks; empty without words."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    return np.frombuffer(b" " * ORDER + b" ".join(words) + b" " if words else b"", np.uint8)


def grams(data: np.ndarray, context: int) -> np.ndarray:
    """Each byte after the first ORDER ones with `context` bytes before it, as one number."""
    size = len(data) - ORDER
    codes = np.zeros(max(size, 0), np.uint64)
    for back in range(context, -1, -1) if size > 0 else ():
        codes = codes << np.uint64(8) | data[ORDER - back : ORDER - back + size]
    return codes


class ContextTrees:
    """Frozen context trees of several languages, from counts with columns lang, context (its length), gram and n."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.languages = sorted(counts["lang"].unique())
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for context in range(ORDER + 1):
            level = counts[counts["context"] == context]
            known, row = np.unique(level["gram"].to_numpy().astype(np.uint64), return_inverse=True)
            n = np.zeros((len(known), len(self.languages)), np.float32)
            np.add.at(n, (row, np.searchsorted(self.languages, level["lang"])), level["n"].to_numpy())
            contexts, first, of = np.unique(known >> np.uint64(8), return_index=True, return_inverse=True)
            total, different = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(np.float32), first)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + different) / different), 0).astype(np.float32)
                cost = np.where(n > 0, np.log2((total + different)[of] / n), escape[of] + self._cost(known, context - 1)).astype(np.float32)
            self.levels.append((known, cost, contexts, escape))

    def _cost(self, codes: np.ndarray, context: int) -> np.ndarray:
        """Bits that each gram's last byte costs after `context` bytes, per language."""
        if context < 0:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        known, cost, contexts, escape = self.levels[context]
        codes = codes & np.uint64((1 << 8 * (context + 1)) - 1)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        bits = cost[at]
        new = np.flatnonzero(known[at] != codes)
        if len(new):
            before = codes[new] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            bits[new] = np.where((contexts[at] == before)[:, None], escape[at], 0) + self._cost(codes[new], context - 1)
        return bits

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that the folded text takes in each language."""
        bits = np.zeros(len(self.languages))
        for start in range(0, max(len(data) - ORDER, 0), STRETCH):
            bits += self._cost(grams(data[start : start + STRETCH + ORDER], ORDER), ORDER).sum(0, dtype=float)
        return bits


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each byte follows each context, from columns lang and text: lang, context, gram and n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, same in batch.groupby("lang"):
                data = [folded(t) for t in same["text"]]
                for context in range(ORDER + 1):
                    codes, n = np.unique(np.concatenate([grams(d, context) for d in data]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "context": context, "gram": codes.astype(np.int64), "n": n})

    return texts.mapInPandas(counted, "lang string, context int, gram long, n long").groupBy("lang", "context", "gram").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, texts: int = TRAINING_TEXTS, contexts: int = CONTEXTS) -> ContextTrees | None:
    """Learn every language in `documents` (doc_id, text, lang) from a fixed pseudo-random sample of its texts.

    Null languages and texts teach nothing. Returns None when there is nothing to learn from.
    """
    prepare(documents.sparkSession)
    known = documents.where("lang is not null and text is not null and doc_id is not null").select("lang", "doc_id", "text")
    shares = known.groupBy("lang").agg((F.lit(float(texts)) / F.count("*")).alias("share"))
    sample = known.join(saved(shares, "languages"), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    counts = saved(count_contexts(sample.select("lang", "text")), "contexts")
    languages = counts.select("lang").distinct().count()
    if not languages:
        return None
    frequent = Window.partitionBy("lang", "context").orderBy(F.desc("n"), "gram")
    kept = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= max(contexts // (languages * (ORDER + 1)), 1)).drop("place")
    return ContextTrees(kept.toPandas())


def language(text: Column, trees: ContextTrees | None) -> Column:
    """The language of each whole text and how sure that is, from 0 to 1, as a struct of lang and score.

    A null text or one without a letter is of unknown language (`und`, 0), as is
    every text when no language was learned. Languages that code a text equally
    short are chosen in alphabetical order.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return unknown

    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                data = folded(text)
                bits = trees.code_lengths(data)
                best = int(bits.argmin())
                longer = (bits - bits[best]) * min(1, SURE / max(len(data), 1))
                rows.append((trees.languages[best], 1 / np.exp2(-longer).sum()))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    found = F.pandas_udf(told, "lang string, score double")(F.coalesce(text, F.lit("")))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """Documents whose language is kept for testing: a fixed quarter by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as told from its text, and whether its label was kept from training."""
    documents = read_table(spark, folder, "documents")
    kept = held_out(F.col("doc_id"))
    trees = train(documents.where(~kept))
    told = documents.select("doc_id", kept.alias("held_out"), language(F.col("text"), trees).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
