"""Finds benchmark items inside training documents.

The items form a small inverted index with BM25 weights, divided by what an item
would score against itself, so that a passage's score is the weighted share of the
item's words that it holds. Every passage of every document is a query. Postings
are grouped in blocks with their largest weights, and only items that could reach
the threshold are looked at (block-max WAND). A retrieved item counts as leaked when
the document holds at least `OVERLAP` of its five-word shingles, and at least half
of its answer's words where the item has an answer line.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table, replaced, saved, text_of

SHINGLE = 5
OVERLAP = 0.8
THRESHOLD = 0.6  # weighted share of an item's words that a passage has to hold
PASSAGE = 64  # words; passages are twice as long and overlap by half
BLOCKS = 32  # groups of parts with their own largest weights
SHARD = 20_000  # items indexed at a time
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass
class Item:
    item_id: int
    shingles: set[tuple[str, ...]]
    answer: set[str]


class ItemIndex:
    """BM25 index over parts of items, each no longer than a passage."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.5) -> None:
        self.items, parts, self.part_item = [], [], []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            question, _, answer = text.strip().rpartition("\n")
            self.items.append(Item(item_id, shingles_of(words), set(words_of(answer)) if question else set()))
            for at in range(0, len(words), PASSAGE):
                if at == 0 or len(words) - at >= PASSAGE // 4:
                    parts.append(Counter(words[at : at + PASSAGE]))
                    self.part_item.append(len(self.items) - 1)
        frequency = Counter(w for p in parts for w in p)
        mean = sum(p.total() for p in parts) / max(1, len(parts))
        postings = defaultdict(list)
        for n, part in enumerate(parts):
            weight = {w: log(1 + (len(parts) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c * (k1 + 1) / (c + k1 * (1 - b + b * part.total() / mean)) for w, c in part.items()}
            whole = sum(weight.values())
            for w, x in weight.items():
                postings[w].append((n, x / whole))
        self.postings = {w: ([n for n, _ in p], [x for _, x in p]) for w, p in postings.items()}
        self.numbers = {w: i for i, w in enumerate(self.postings)}
        self.words = list(self.postings)
        self.block = max(1, -(-len(parts) // BLOCKS))
        # The largest weight of each word in each block of parts.
        self.block_max = np.zeros((len(self.words), BLOCKS), np.float32)
        for i, (numbers, weights) in enumerate(self.postings.values()):
            np.maximum.at(self.block_max[i], np.array(numbers) // self.block, weights)

    def promising(self, words: list[str]) -> Iterator[tuple[set[str], int]]:
        """Passages of a text with the blocks whose parts could reach the threshold.

        A passage's bound for a block adds up its distinct words' largest weights there.
        """
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(found >= 0)
        if not len(at):
            return
        # A word stands in the passage that starts before it and in the one before that.
        passage, word = at // PASSAGE, found[at]
        keys = np.unique(np.concatenate([passage * len(self.words) + word, (np.maximum(passage - 1, 0)) * len(self.words) + word]))
        passage, word = np.divmod(keys, len(self.words))
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        bounds = np.add.reduceat(self.block_max[word], first, axis=0)
        for i, block in zip(*np.nonzero(bounds >= THRESHOLD - 1e-4), strict=True):
            end = first[i + 1] if i + 1 < len(first) else len(word)
            yield {self.words[w] for w in word[first[i] : end]}, int(block)

    def search(self, words: set[str], block: int) -> list[tuple[int, float]]:
        """Parts of a block that score at least the threshold. The cursors of the words'
        postings skip parts that their largest weights together cannot lift that far (WAND)."""
        start, stop = block * self.block, (block + 1) * self.block
        cursors, found = [], []
        for w in words:
            numbers, _ = self.postings[w]
            at = bisect_left(numbers, start)
            if at < len(numbers) and numbers[at] < stop:
                cursors.append([numbers[at], at, w, float(self.block_max[self.numbers[w], block])])
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for part, _, _, most in cursors:
                bound += most
                if bound >= THRESHOLD - 1e-4:
                    pivot = part
                    break
            if pivot is None:
                break
            if cursors[0][0] == pivot:
                score = sum(self.postings[w][1][at] for part, at, w, _ in cursors if part == pivot)
                if score >= THRESHOLD - 1e-9:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors:
                if cursor[0] < target:
                    numbers = self.postings[cursor[2]][0]
                    cursor[1] = bisect_left(numbers, target, cursor[1])
                    cursor[0] = numbers[cursor[1]] if cursor[1] < len(numbers) else stop
            cursors = [c for c in cursors if c[0] < stop]
        return found

    def leaks(self, text: str) -> list[tuple[int, float]]:
        """Items that the text contains, with the share of their shingles found."""
        words = words_of(text)
        candidates = {self.part_item[part] for passage, block in self.promising(words) for part, _ in self.search(passage, block)}
        if not candidates:
            return []
        shingles = {n: shingles_of(words, n) for n in {len(next(iter(self.items[i].shingles))) for i in candidates}}
        present, found = set(words), []
        for i in candidates:
            item = self.items[i]
            share = len(item.shingles & shingles[len(next(iter(item.shingles)))]) / len(item.shingles)
            if share >= OVERLAP and len(item.answer & present) * 2 >= len(item.answer):
                found.append((item.item_id, share))
        return sorted(found)


def shingles_of(words: list[str], size: int = SHINGLE) -> set[tuple[str, ...]]:
    """Runs of `size` words; a shorter text is one run."""
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if size else set()


def _leak_finder(index: Broadcast):
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"item_id": i, "overlap": x} for i, x in index.value.leaks(t)] for t in batch], dtype=object)

    return F.pandas_udf(leaks, "array<struct<item_id:bigint,overlap:double>>")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `leaks`, an array of (item_id, overlap), to the documents.

    Items without words match nothing; null texts are empty. The items are
    indexed in shards of `SHARD`, one after the other, so that executors hold one
    index of a bounded number of items however large the benchmark is. An
    existing column `leaks` is replaced.
    """
    prepare(documents.sparkSession)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    shards = max(1, -(-items.count() // SHARD))
    kept = [f"`{c}`" for c in documents.columns if c.lower() != "leaks"]

    def index_of(shard: int) -> Broadcast:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard)
        return documents.sparkSession.sparkContext.broadcast(ItemIndex(sorted((r.item_id, r.text) for r in part.collect())))

    if shards == 1:
        return documents.select(*kept, _leak_finder(index_of(0))(text_of()).alias("leaks"))

    # What a text leaks depends on the text alone, so each shard's finds are kept by the text's digest.
    digest, found = F.sha2(text_of().cast("binary"), 256), []
    for shard in range(shards):
        index = index_of(shard)
        found.append(saved(documents.select(digest.alias("leaking_text_"), F.explode(_leak_finder(index)(text_of())).alias("leak")).distinct(), "leaks"))
        index.unpersist()
    leaks = reduce(DataFrame.union, found).groupBy("leaking_text_").agg(F.array_sort(F.collect_list("leak")).alias("leaks"))
    marked = replaced(documents.select(*kept), leaking_text_=digest).join(leaks, "leaking_text_", "left")
    return marked.select(*kept, F.coalesce("leaks", F.array().cast(leaks.schema["leaks"].dataType)).alias("leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document and item."""
    found = find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.overlap")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without benchmark items, with their columns unchanged."""
    marked = find_leaks(documents, benchmark)
    return marked.where(F.size("leaks") == 0).select(*(f"`{c}`" for c in documents.columns))
