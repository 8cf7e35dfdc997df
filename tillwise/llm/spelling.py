"""Groups spelling variants of words: words one inserted, deleted or replaced letter apart.

Two words are one edit apart exactly when their common prefix and common suffix
together reach the longer length minus one. The place of the edit is where the
common prefix ends, so words are brought together by what they share around a
range of possible places: a key holds the longer length, the range, and the text
before and after it. Each pair then meets under exactly one key.

The words of a key are compared as dense tiles: padded matrices of code points,
one aligned to the start and one to the end, block against block. A key shared by
more words than a tile holds is split into the two halves of its range, down to a
single place, where no more words can meet than there are letters. So the work
stays in proportion to the vocabulary, however many words begin or end alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, saved, text_of

LEAST_LENGTH = 5  # code points
LEAST_COUNT = 3
TILE = 256  # words of one key that are compared at once
CELLS = 1 << 22  # code points compared in one step, at most
KEPT_WORDS = 500_000  # words a task counts before it passes them on

# Texts are read as Latin-1, where every letter up to U+00FF is one byte: A-Z are lower-cased, other characters part words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each run of letters (A-Z and U+00C0 to U+00FF) occurs in the texts: word and n.

    Only A-Z are lower-cased. A null text has no words.
    """
    prepare(documents.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())}).astype({"word": "str", "n": "int64"})

        for batch in batches:
            for text in batch["text"]:
                counts.update(text.encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > KEPT_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    return documents.select(text_of().alias("text")).mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _key(word: Column, longer: Column, first: Column, last: Column) -> Column:
    """What a word shares with all words one edit away whose edit lies from `first` to `last`."""
    after = longer - 1 - last
    around = F.xxhash64(F.substring(word, F.lit(1), first), F.when(after > 0, F.right(word, after)).otherwise(""))
    return F.struct(longer.alias("longer"), first.alias("first"), last.alias("last"), around.alias("around"))


def _halves(first: Column, last: Column) -> Column:
    middle = F.floor((first + last) / 2).cast("int")
    return F.filter(F.array(F.struct(first.alias("first"), middle.alias("last")), F.struct((middle + 1).alias("first"), last.alias("last"))), lambda r: r["first"] <= r["last"])


def _split(members: DataFrame) -> DataFrame:
    """The members of keys (word, n, longer, first, last) under the halves of their ranges."""
    ranges = members.select("word", "n", "longer", F.explode(_halves(F.col("first"), F.col("last"))).alias("r"))
    return ranges.select("word", "n", _key(F.col("word"), F.col("longer"), F.col("r.first"), F.col("r.last")).alias("key"))


def _keyed(words: DataFrame) -> DataFrame:
    """Every word under the keys of two ranges, once as the longer word of a pair or its equal, once as the shorter one."""
    sides = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("longer"))
    return _split(sides.select("*", F.lit(0).alias("first"), (F.col("longer") - 1).alias("last")))


def near_words(group: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Compare the words of every key of a table (longer, first, last, members); see `near`."""
    size = group["members"].str.len().to_numpy()
    # Keys of like size and length form one stack of tiles.
    for _, alike in group.groupby([group["longer"], np.ceil(np.log2(size))], sort=False):
        members, longer = alike["members"].to_list(), int(alike["longer"].iloc[0])
        rows, width = max(map(len, members)), longer + 1
        words = [[m["word"] for m in g] + [""] * (rows - len(g)) for g in members]
        places = alike[["first", "last"]].to_numpy()
        block = min(rows, max(1, isqrt(CELLS // width)))
        keys = max(1, CELLS // (block * block * width))
        for at in range(0, len(words), keys):
            some = words[at : at + keys]
            heads = _matrix(some, width)
            tails = _matrix([[w[::-1] for w in g] for g in some], width)
            count, best = _compare(heads, tails, longer, places[at : at + keys], block)
            key, row = np.nonzero(count)
            found = [(some[k][i], members[at + k][j]["word"], members[at + k][j]["n"]) for k, i, j in zip(key.tolist(), row.tolist(), best[key, row].tolist(), strict=True)]
            yield pd.DataFrame(found, columns=["word", "form", "form_n"]).assign(n_near=count[key, row])


def _matrix(words: list[list[str]], width: int) -> np.ndarray:
    """Code points of every word, padded with zeros: key, word, place."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), -1, width)


def _compare(heads: np.ndarray, tails: np.ndarray, longer: int, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of near words of each word, and the place of the first one."""
    keys, rows, _ = heads.shape
    count, best = np.zeros((keys, rows), np.int64), np.full((keys, rows), rows)
    length = (heads != 0).sum(2)
    first, last = places[:, 0, None, None], places[:, 1, None, None]
    for i in range(0, rows, block):
        for j in range(0, rows, block):
            left, right = np.s_[:, i : i + block, None], np.s_[:, None, j : j + block]
            # The first difference ends what two words have in common; equal words have none, which reads as 0.
            prefix, suffix = (heads[left] != heads[right]).argmax(3), (tails[left] != tails[right]).argmax(3)
            differ = (heads[left] != heads[right]).any(3)
            near = differ & (prefix + suffix >= longer - 1) & (prefix >= first) & (prefix <= last)
            near &= (np.maximum(length[left], length[right]) == longer) & (np.minimum(length[left], length[right]) > 0)
            count[:, i : i + block] += near.sum(2)
            found = np.where(near.any(2), near.argmax(2) + j, rows)
            best[:, i : i + block] = np.minimum(best[:, i : i + block], found)
    return count, best


def near(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number n_near, and the most frequent of them with its count (form, form_n).

    `words` has distinct words and their counts n. Ties go to the smaller word in code-point order.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from near_words(batch)

    keyed, found = _keyed(words), []
    while True:
        keyed = saved(keyed, "spelling-keys")
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size"))
        # At a single place all words of a key differ in one letter, so their number is bounded by the letters there are.
        crowded = saved(sizes.where((F.col("size") > TILE) & (F.col("key.first") < F.col("key.last"))).select("key"), "spelling-crowds")
        tiles = keyed.join(crowded, "key", "left_anti").groupBy("key").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "n"))).alias("members"))
        tiles = tiles.where(F.size("members") > 1).select("key.longer", "key.first", "key.last", F.transform("members", lambda m: F.struct(m["word"].alias("word"), m["n"].alias("n"))).alias("members"))
        found.append(saved(tiles.mapInPandas(compared, "word string, form string, form_n long, n_near long"), "near-words"))
        if crowded.isEmpty():
            break
        keyed = _split(keyed.join(crowded, "key", "left_semi").select("word", "n", "key.longer", "key.first", "key.last"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    merged = reduce(DataFrame.union, found).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: word and root of every row of `forms` (word, form)."""
    # A pointer that reaches a word without a form stays there; the others double their reach in every round.
    links = saved(forms.select("word", F.coalesce("form", "word").alias("root")), "spelling-roots")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(links.join(on, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "spelling-roots")
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links


def spelling_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Spelling groups of a vocabulary (word, n): word, form, root, n, n_near and form_n.

    Words shorter or rarer than the limits take no part, nor do null ones; the
    counts of repeated rows are added up. A word's form is the most frequent word
    one edit away, if that occurs at least twice as often; its root is the last
    of its form's forms, or the word itself. An empty vocabulary gives no rows.
    """
    prepare(counts.sparkSession)
    words = counts.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    words = saved(words, "vocabulary")
    known = words.join(near(words), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    forms = saved(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    return forms.join(roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
