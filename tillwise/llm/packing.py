"""Packs tokenised documents into training sequences with a controlled source mixture.

Documents are cut into segments no longer than a sequence. Each source has a
queue of segments, and deficit round-robin serves the queues: in every window of
`WINDOW_TOKENS` a source earns tokens in proportion to its target share and sends
segments as long as its credit covers them; what is left over, or was sent ahead,
carries on to the next window. A segment's window therefore follows from the tokens queued before
it, which a running sum over all partitions gives without walking the queues.

Windows are packed independently: their segments are laid end to end and cut
where a sequence is full, so only a window's last sequence has padding.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table, saved, text_of

SEQUENCE = 2048  # tokens
WINDOW_TOKENS = 256 * SEQUENCE
END_OF_DOCUMENT = 1
KNOWN_WORDS = 300_000  # words whose ids a worker remembers before it starts afresh
MARKS = ".,!?;:*%$#&|"


class WordIds(dict):
    """Token ids of space-separated pieces of text, as bytes, each tokenised once.

    Only for byte-level tokenizers that lower-case, drop white space and part
    letters from marks: the ids of a text are then the ids of its pieces in turn.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 65536 else "I"
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # Letters as the vocabulary spells their bytes.
        self.spelling = {c: "".join(part for part, _ in as_bytes.pre_tokenize_str(chr(c))) for c in range(0x80, 0x250)}

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        # A capital dotted I is lower-cased to two characters, the second of which may join a mark after it.
        if word and len(word) < len(piece) and word.isalpha() and "\u0130" not in word:
            return self[word] + self[piece[len(word) :]]
        low = word.lower()
        if low.isalpha() and max(low) < "\u0250" and "\u0130" not in word:  # one plain word: nothing to split or normalise
            word = low
            ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = array(self.code, ids).tobytes()
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One memory of words per worker process."""
    return WordIds(tokenizer_file)


def token_segments(documents: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Segments of every document's ids: doc_id, source, start, doc_tokens, part, queued, length and ids.

    `queued` counts the tokens of the same source up to the segment's end within the partition `part`.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, queued, part = word_ids(tokenizer_file), Counter(), TaskContext.get().partitionId()
        end = array(words.code, [END_OF_DOCUMENT]).tobytes()
        size = len(end)
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(batch["doc_id"], batch["source"], batch["text"], strict=True):
                ids = words.of(text) + end
                for at in range(0, len(ids), sequence * size):
                    piece = ids[at : at + sequence * size]
                    queued[source] += len(piece) // size
                    rows.append((doc_id, source, at // size, len(ids) // size, part, queued[source], len(piece) // size, piece))
                if len(words) > KNOWN_WORDS:
                    words.clear()
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows = []
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, source string, start long, doc_tokens long, part int, queued long, length int, ids binary"
    names = [c.split()[0] for c in schema.split(", ")]
    read = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), text_of().alias("text"))
    return read.mapInPandas(segments, schema)


def pack(documents: DataFrame, tokenizer_file: str, shares: Mapping[str, float] | None = None, sequence: int = SEQUENCE, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences.

    `shares` are target weights by source; without them, or for sources not
    named, a source's share of all tokens counts, which makes every queue last
    to the end. When a queue runs dry the others go on without it.

    Returns doc_id, source, start, length, doc_tokens, sequence_id, offset and
    ids (little-endian, two bytes each while the vocabulary allows). A null text
    is empty and a null source a source of its own; an empty document is its end
    mark alone. Repeated rows are packed as often as they occur.
    """
    prepare(documents.sparkSession)
    segments = saved(token_segments(documents, tokenizer_file, sequence), "segments")
    sums = segments.groupBy("source", "part").agg(F.sum("length").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = sums.groupBy("source").agg(F.sum("tokens").alias("weight"))
    if shares:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        everything = totals.agg(F.sum("weight").alias("everything"))
        totals = totals.crossJoin(F.broadcast(everything)).select("source", F.coalesce(given[F.col("source")] * F.col("everything"), F.col("weight")).alias("weight"))
    whole = totals.agg(F.sum("weight").alias("whole"))
    quotas = totals.crossJoin(F.broadcast(whole)).select("source", (F.col("weight") / F.col("whole") * window_tokens).alias("quota"))
    queues = saved(sums.select("source", "part", before.alias("before")).join(quotas, "source"), "queues")

    # A segment goes out when its source's credit covers a part of it that differs from source to
    # source; if all had to wait for the whole, every source with one segment would send it in the last window.
    waiting = F.pmod(F.xxhash64("source"), F.lit(1024)) / 1024
    window = F.ceil((F.col("before") + F.col("queued") - waiting * F.col("length")) / F.col("quota") - 1e-9) - 1
    served = segments.join(queues, ["source", "part"]).withColumn("window", F.greatest(window, F.lit(0)))
    # A repeated row has equal doc_id and start; part and queued keep it apart.
    order = Window.partitionBy("window").orderBy(F.xxhash64("doc_id"), "doc_id", "part", "queued")
    place = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    placed = served.withColumn("place", place)
    room = F.lit(sequence) - F.col("place") % sequence
    first = F.least(room, F.col("length"))
    width = (F.length("ids") / F.col("length")).cast("int")
    cuts = F.filter(F.array(F.struct(F.lit(0).cast("long").alias("skip"), first.cast("long").alias("length")), F.struct(first.cast("long").alias("skip"), (F.col("length") - first).cast("long").alias("length"))), lambda c: c["length"] > 0)
    pieces = placed.withColumn("width", width).withColumn("cut", F.explode(cuts))
    at = F.col("place") + F.col("cut.skip")
    return pieces.select(
        "doc_id",
        "source",
        (F.col("start") + F.col("cut.skip")).alias("start"),
        F.col("cut.length").alias("length"),
        "doc_tokens",
        (F.col("window") * (1 << 20) + F.floor(at / sequence)).alias("sequence_id"),
        (at % sequence).alias("offset"),
        F.substring("ids", (F.col("cut.skip") * F.col("width") + 1).cast("int"), (F.col("cut.length") * F.col("width")).cast("int")).alias("ids"),
    )


def ids_checksum(ids: pd.Series, length: pd.Series) -> pd.Series:
    """CRC-32 of the ids written as little-endian unsigned 32-bit numbers."""
    return pd.Series([crc32(np.frombuffer(b, f"<u{len(b) // n}").astype("<u4").tobytes()) for b, n in zip(ids, length, strict=True)], dtype="int64")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of their ids."""
    return piece_digests(read_table(spark, folder, "documents"))


def piece_digests(documents: DataFrame) -> DataFrame:
    checksum = F.pandas_udf(ids_checksum, "long")
    pieces = pack(documents, default_tokenizer())
    return pieces.select("doc_id", "start", "length", checksum("ids", "length").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
