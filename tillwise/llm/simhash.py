"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each set where most of the document's word shingles
hash to a set bit. Two documents are linked when their fingerprints differ in a
few bits, and groups are the connected components of the links.

Each distinct fingerprint gets a table of its Hamming distances to reference
fingerprints (pivots), one for each of its four 16-bit blocks. Fingerprints within
two bits agree in at least two blocks, hence also in all distances of these blocks:
those are the keys under which pairs meet. Over the whole fingerprint, distances to
the same pivot differ by no more than the fingerprints themselves do, so a pair is
discarded when any coordinate differs by more; only survivors are compared. Keys
shared by many fingerprints are not paired up: their members are linked through the
fingerprints one bit away, which finds the same links with a number of rows in
proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm.components import connected_components
from tillwise.llm.tables import prepare, read_table, saved

SHINGLE = 3
MAX_BITS = 2  # the key and neighbour searches below are exact up to this distance
PIVOTS = 12
CROWD = 24  # fingerprints sharing a key beyond which they are linked through neighbours


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter((xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts.tolist(), ends.tolist(), strict=True)), "<u8", len(starts))
    ones = sum(np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of each whole text; null counts as empty."""

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in batch], dtype="int64")

    return F.pandas_udf(prints, "long")(F.coalesce(text, F.lit("")))


def pivot_table(fingerprint: Column, pivots: int = PIVOTS) -> Column:
    """Hamming distances to the reference fingerprints within each 16-bit block: an array by block, then pivot."""
    references = np.random.default_rng(7).integers(-(2**63), 2**63 - 1, pivots, np.int64)
    blocks = [0xFFFF, 0xFFFF << 16, 0xFFFF << 32, -(1 << 48)]
    return F.array(*(F.array(*(F.bit_count(fingerprint.bitwiseXOR(F.lit(int(p))).bitwiseAND(F.lit(b))).cast("tinyint") for p in references)) for b in blocks))


def _keys(table: Column) -> Column:
    """The six keys made of the distances of two blocks, and which two they are."""
    return F.array(*(F.struct(F.lit(n).cast("tinyint").alias("place"), F.xxhash64(table[i], table[j]).alias("distances")) for n, (i, j) in enumerate(combinations(range(4), 2))))


def links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (`print`, `id`) that differ in at most `bits`, as id pairs a and b.

    Members of crowded keys come out linked through one of each neighbourhood
    instead of in all pairs; the components are the same.
    """
    if bits > MAX_BITS:
        raise ValueError(f"fingerprints can be linked at up to {MAX_BITS} differing bits")
    tables = saved(prints.select("id", "print", pivot_table(F.col("print")).alias("table")), "pivot-tables")
    keyed = tables.select("*", F.explode(_keys(F.col("table"))).alias("key")).select("id", "print", "table", "key.*")
    crowds = keyed.groupBy("place", "distances").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(keyed.join(crowds, ["place", "distances"]), "pivot-keys")

    whole = F.zip_with(F.zip_with(F.col("table")[0], F.col("table")[1], lambda x, y: x + y), F.zip_with(F.col("table")[2], F.col("table")[3], lambda x, y: x + y), lambda x, y: x + y)
    few = shared.where(F.col("members") <= CROWD).select("id", "print", "place", "distances", whole.alias("whole"))
    left, right = few.alias("l"), few.alias("r")
    near = F.forall(F.zip_with("l.whole", "r.whole", lambda x, y: F.abs(x - y) <= bits), lambda ok: ok)
    same = F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= bits
    pairs = left.join(right, (F.col("l.place") == F.col("r.place")) & (F.col("l.distances") == F.col("r.distances")) & (F.col("l.id") < F.col("r.id")) & near & same)
    pairs = pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))

    crowded = shared.where(F.col("members") > CROWD).select("id", "print").distinct()
    reach = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    if bits == 2:  # two fingerprints within two bits have a common fingerprint within one bit of both
        around = crowded.select("id", F.explode(F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit(m)) for m in reach))).alias("centre"))
        groups = around.groupBy("centre").agg(F.collect_list("id").alias("ids"))  # 65 at most
        star = groups.where(F.size("ids") > 1).select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
    else:
        around = crowded.select("id", F.explode(F.array(*(F.col("print").bitwiseXOR(F.lit(m)) for m in reach))).alias("print")) if bits else crowded.limit(0)
        star = around.withColumnRenamed("id", "a").join(crowded.withColumnRenamed("id", "b"), "print").select("a", "b")
    return pairs.union(star.where("a <> b")).distinct()


def fingerprint_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """The group of every distinct fingerprint in column `print`: print and group, the group's smallest fingerprint."""
    distinct = saved(prints.select("print").distinct().withColumn("id", F.col("print")), "distinct-prints")
    roots = connected_components(links(distinct, bits))
    return saved(distinct.join(roots, distinct.id == roots.node, "left").select("print", F.coalesce("root", "id").alias("group")), "print-groups")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: doc_id, print and component_id.

    The group's id is the smallest doc_id that can be reached over links. Texts
    that are null, empty or blank share fingerprint 0. A row without a doc_id
    gets a fingerprint and joins its group, but never names it.
    """
    prepare(documents.sparkSession)
    prints = saved(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "prints")
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")).join(fingerprint_groups(prints, bits), "print")
    ids = smallest.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return prints.join(saved(smallest.join(ids, "group").select("print", "component_id"), "print-ids"), "print", "left").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, null last.

    Rows are told apart by id and text, so a document stays when another one under
    its id is a copy. Of rows equal in both, one stays, whatever its other columns.
    """
    prepare(documents.sparkSession)
    row = [F.col("doc_id"), F.md5(F.coalesce("text", F.lit("")))]
    prints = saved(documents.select(row[0], row[1].alias("digest"), fingerprint(F.col("text")).alias("print")), "prints")
    rows = prints.groupBy("doc_id", "digest", "print").agg(F.count("*").alias("rows")).join(fingerprint_groups(prints), "print")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest", "rows"))
    keepers = saved(rows.groupBy("group").agg(first.alias("first")).select("first.*"), "keepers")

    def kept(some: DataFrame) -> DataFrame:
        found = some.select(F.col("doc_id").alias("kept_id_"), F.col("digest").alias("kept_digest_"))
        return documents.join(found, row[0].eqNullSafe(F.col("kept_id_")) & (row[1] == F.col("kept_digest_")), "left_semi")

    repeated = kept(keepers.where("rows > 1"))
    once = repeated.withColumn("kept_digest_", row[1]).dropDuplicates(["doc_id", "kept_digest_"]).drop("kept_digest_")
    return kept(keepers.where("rows = 1")).union(once)
