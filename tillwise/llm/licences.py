"""Finds licences in texts with a positional index of their rare words.

Two kinds of things are looked for. A mention is a fixed phrase, such as "MIT
License", with the words usually around it. A licence text is recognised however it
was altered or shortened: the index holds the rarest words of every text with their
positions, by document frequency in the corpus. Each of a document's own rare
licence words points to the places where a text would have to start; where several
words agree on a place, the text is laid over the document there. One of its key
phrases has to stand there whole, and the share of its words that are present,
weighted by rarity, gives the score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce
from math import log
from operator import or_
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import licence_texts
from tillwise.llm.tables import read_table
from tillwise.llm.url_rules import LOWER, UPPER


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrase: str
    base: bool = False  # counted in the base columns

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase_at(self) -> int:
        words, phrase = self.words, self.phrase.split()
        return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


#: Notices in lower case without punctuation.
NOTICES = [
    Notice("mit", "released under the mit license", "mit license", base=True),
    Notice("apache", "licensed under the apache license version 2 0", "apache license", base=True),
    Notice("gpl", "licensed under the gnu general public license version 3", "general public license", base=True),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
]


@dataclass(frozen=True)
class LicenceText:
    """A licence's text and its key phrases, of which a copy has at least one."""

    label: str
    text: str
    phrases: tuple[str, ...]

    @cached_property
    def words(self) -> list[str]:
        return [w for w in re.split(_BETWEEN, self.text.lower()) if w]


TEXTS = [
    LicenceText("mit", licence_texts.MIT, ("permission is hereby granted free of charge", "to deal in the software", "substantial portions of the software", "other dealings in the software")),
    LicenceText("bsd", licence_texts.BSD, ("use in source and binary forms", "redistributions of source code", "redistributions in binary form")),
    LicenceText("isc", licence_texts.ISC, ("with or without fee", "modify and or distribute this software", "the author disclaims all warranties")),
    LicenceText("apache", licence_texts.APACHE, ("apache license version 2 0", "except in compliance with the license")),
    LicenceText("gpl", licence_texts.GPL, ("gnu general public license", "free software foundation")),
    LicenceText("mpl", licence_texts.MPL, ("mozilla public license",)),
]
RARE = 24  # words by which a licence text is indexed
AGREE = 3  # of them have to agree on where it starts,
SHIFT = 12  # give or take so many words
LEAST_SHARE = 0.4  # of a text's weighted words that a copy has
MENTIONED = 0.3  # score of a mere mention, at most

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def rarity(documents: DataFrame, notices: list[Notice] = NOTICES, texts: list[LicenceText] = TEXTS) -> dict[str, float]:
    """Inverse document frequency over all documents of every word of the notices and licence texts."""
    vocabulary = sorted({w for n in [*notices, *texts] for w in n.words})
    held = F.explode(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary))))
    counts = {r.word: r["count"] for r in documents.select(held.alias("word")).groupBy("word").count().collect()}
    total = documents.count()
    return {w: log((total + 1) / (counts.get(w, 0) + 0.5)) + 1e-6 for w in vocabulary}


def copies(words: Column, texts: list[LicenceText], weight: dict[str, float]) -> Column:
    """Places in a document's words where a licence text stands, whole or in part: start, label, base (false) and score."""
    postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for number, text in enumerate(texts):
        # A word that occurs once tells the start best; equally rare ones are taken from all over the text.
        for word in sorted(set(text.words), key=lambda w: (text.words.count(w) > 1, -weight[w], crc32(w.encode())))[:RARE]:
            postings[word] += [(number, at) for at, w in enumerate(text.words) if w == word]
    nowhere = F.array().cast("array<struct<text:int,start:int>>")
    index = F.create_map(*(c for word, places in postings.items() for c in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("text"), F.lit(at).alias("start")) for n, at in places)))))
    rare = F.array(*map(F.lit, postings))
    # Every rare word says where each text that has it would start.
    said = F.transform(words, lambda w, i: F.transform(F.coalesce(F.when(F.array_contains(rare, w), F.try_element_at(index, w)), nowhere), lambda p: F.struct(p["text"].alias("text"), (i - p["start"]).alias("start"))))
    starts = F.array_sort(F.flatten(said))

    def agreed(starts: Column) -> Column:
        """The first of each group of close starts with enough members."""

        def close(a: Column, b: Column) -> Column:
            return F.coalesce((a["text"] == b["text"]) & (b["start"] - a["start"] <= SHIFT), F.lit(False))

        backed = F.filter(starts, lambda s, i: close(s, F.get(starts, i + AGREE - 1)))
        return F.transform(F.array(backed), lambda b: F.filter(b, lambda s, i: ~close(F.get(b, i - 1), s)))[0]

    def judged(place: Column) -> Column:
        score = F.lit(0.0)
        for number, text in enumerate(texts):
            here = F.slice(words, F.greatest(place["start"] - SHIFT, F.lit(0)) + 1, len(text.words) + 2 * SHIFT)
            known = sorted(set(text.words))
            total = sum(weight[w] for w in known)
            shares = F.create_map(*(c for w in known for c in (F.lit(w), F.lit(weight[w] / total))))
            share = F.aggregate(F.array_intersect(here, F.array(*map(F.lit, known))), F.lit(0.0), lambda sum_, w: sum_ + F.element_at(shares, w))
            spoken = F.concat(F.lit(" "), F.array_join(here, " "), F.lit(" "))
            whole = reduce(or_, (F.contains(spoken, F.lit(f" {p} ")) for p in text.phrases))
            score = F.when(place["text"] == number, F.when(whole, share).otherwise(0.0)).otherwise(score)
        label = F.element_at(F.array(*(F.lit(t.label) for t in texts)), place["text"] + 1)
        return F.struct(F.greatest(place["start"], F.lit(0)).cast("long").alias("start"), label.alias("label"), F.lit(False).alias("base"), F.least(score, F.lit(1.0)).alias("score"))

    empty = F.array().cast("array<struct<start:bigint,label:string,base:boolean,score:double>>")
    found = F.transform(F.array(starts), lambda s: F.filter(F.transform(agreed(s), judged), lambda p: p["score"] >= LEAST_SHARE))[0]
    return F.when(F.size(F.array_intersect(words, rare)) >= AGREE, found).otherwise(empty)


def scan(documents: DataFrame, notices: list[Notice] = NOTICES, texts: list[LicenceText] = TEXTS) -> DataFrame:
    """Add n_words, places and licence_score to documents with a column text.

    `places` lists every mention and licence text found: start (in words from 0),
    label, base and score; a mere mention scores `MENTIONED` at most. Existing columns of these names are replaced. Null and empty
    texts have no words and no places.
    """
    weight = rarity(documents, notices, texts)
    anchors = {n: max(n.phrase.split(), key=lambda w: (weight[w], w)) for n in notices}
    rare = F.array(*map(F.lit, sorted(set(anchors.values()))))
    names = ("n_words", "places", "licence_score")
    kept = [f"`{c}`" for c in documents.columns if c.lower() not in names]
    read = documents.select(*kept, words_of(F.col("text")).alias("words_"))
    hits = F.filter(F.sequence(F.lit(0), F.size("words_") - 1), lambda i: F.array_contains(rare, F.get("words_", i)))
    nowhere = F.array().cast("array<int>")
    read = read.withColumn("hits_", F.when(F.arrays_overlap("words_", rare), hits).otherwise(nowhere))

    def found(notice: Notice) -> Column:
        phrase, anchor = notice.phrase.split(), anchors[notice]
        starts = F.transform(F.filter("hits_", lambda i: F.get("words_", i) == anchor), lambda i: i - phrase.index(anchor))
        whole = F.filter(starts, lambda s: F.forall(F.array(*(F.coalesce(F.get("words_", s + j) == w, F.lit(False)) for j, w in enumerate(phrase))), lambda ok: ok))
        total = sum(weight[w] for w in notice.words)

        def score(s: Column) -> Column:
            return sum(F.when(F.get("words_", s + (j - notice.phrase_at)) == w, weight[w] / total).otherwise(0.0) for j, w in enumerate(notice.words))

        return F.transform(whole, lambda s: F.struct(s.cast("long").alias("start"), F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), (F.least(score(s), F.lit(1.0)) * MENTIONED).alias("score")))

    places = F.when(F.size("hits_") > 0, F.concat(*map(found, notices))).otherwise(F.array().cast("array<struct<start:bigint,label:string,base:boolean,score:double>>"))
    scanned = read.select(*kept, F.size("words_").cast("long").alias("n_words"), F.concat(places, copies(F.col("words_"), texts, weight)).alias("places"))
    return scanned.withColumn("licence_score", F.coalesce(F.array_max("places.score"), F.lit(0.0)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the number and range of the plain licence names."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("places", lambda p: p["base"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.col("licence_score").alias("score"),
    )
