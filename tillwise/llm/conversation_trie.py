"""The prefix tree of conversations: which openings they share, and how many words sharing saves.

Every turn gets a fixed-width id, a digest of its role and text, so a conversation
is a byte string and an opening is a prefix that ends between two ids. Tasks put
conversations into adaptive radix trees (`radix_tree`) and emit a row at each depth
that is a whole number of turns; an opening found in several trees is merged by its
digest. An opening that a third of all conversations share thus leaves each tree
as one row.

Sums over subtrees add up by conversation and need no walk over the merged tree:
each opening is owned by its smallest member, which alone counts the opening's
words and end for all openings above it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.radix_tree import RadixTree
from tillwise.llm.tables import prepare, saved, text_of

ID_BYTES = 16
TREE_TURNS = 200_000  # turns that a task's tree takes before its openings are passed on
CHUNK = 10_000  # conversation ids are put in order by ranges of this size


def _opening(path: Column) -> Column:
    return F.substring(F.unhex(F.sha2(path, 256)), 1, ID_BYTES)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, the ids of its turns in one binary (path), and their numbers of words.

    Turns are in the order of `turn`, null first, then of their ids.
    `conversations` may name conversations that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), text_of()
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    said = F.struct("turn", F.substring(digest, 1, 2 * ID_BYTES).alias("id"), words.alias("words"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))  # leaves out nulls
    return ordered.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("path"), F.col("said.words").alias("words"))


def openings_of(tree: RadixTree, words: dict[bytes, int]) -> Iterator[tuple]:
    """The openings in a tree whose values are (member, depth from which it owns its openings, ends).

    Yields opening, the one above, depth, members, smallest member, then three sums
    over the subtree: each member's words, the words of owned openings, and ends.
    """
    key, digests, totals = bytearray(), [sha256()], {}
    for node, length, after in tree.walk():
        above = (length - len(node.path)) // ID_BYTES
        if not after:
            key[length - len(node.path) :] = node.path
            del digests[above + 1 :]
            for depth in range(above, length // ID_BYTES):
                digests.append(digests[-1].copy())
                digests[-1].update(key[depth * ID_BYTES : (depth + 1) * ID_BYTES])
            continue
        parts = [totals.pop(id(below)) for below in node.below()]
        parts += [(1, member, owned, 0, 0, ends) for member, owned, ends in node.values]
        count, least, owned, said, own, ends = (f(p[i] for p in parts) for i, f in enumerate((sum, min, min, sum, sum, sum)))
        # Only depths that are whole turns are openings; a path can hold several of them.
        for depth in range(length // ID_BYTES, above, -1):
            size = words[bytes(key[(depth - 1) * ID_BYTES : depth * ID_BYTES])]
            said, own = said + count * size, own + size * (owned <= depth)
            yield digests[depth].digest()[:ID_BYTES], digests[depth - 1].digest()[:ID_BYTES], depth, count, least, said, own, ends
        if not length:
            yield digests[0].digest()[:ID_BYTES], None, 0, count, least, said, own, ends
        totals[id(node)] = count, least, owned, said, own, ends


_OPENING = "opening binary, above binary, depth long, n_convs long, conv_id long, said long, own long, ends long"


def _emit_openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put sequences (conv_id, path, words, owned, ends) into trees of bounded size and emit their openings."""
    names = [c.split()[0] for c in _OPENING.split(", ")]

    def rows() -> pd.DataFrame:
        return pd.DataFrame(openings_of(tree, sizes), columns=names)

    tree, sizes, held = RadixTree(), {}, 0
    for batch in batches:
        for conv_id, path, words, owned, ends in batch.itertuples(index=False):
            path = bytes(path)
            sizes.update((path[i * ID_BYTES : (i + 1) * ID_BYTES], int(n)) for i, n in enumerate(words))
            tree.insert(path, (conv_id, owned, ends))
            held += 1 + len(words)
            if held > TREE_TURNS:
                yield rows()
                tree, sizes, held = RadixTree(), {}, 0
    if held:
        yield rows()


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one.

    Returns opening (its id), above (the id of the opening one turn shorter), depth
    in turns, conv_id (the smallest member), n_convs (members), n_children, and over
    the subtree with the opening itself n_leaves and saved_tokens: the words that
    need not be repeated when each opening is kept once instead of by each member.
    Without conversations there are no rows.
    """
    prepare(sequences.sparkSession)

    def trees(rows: DataFrame, owned: str, ends: str, *sums: Column) -> DataFrame:
        emitted = rows.selectExpr("conv_id", "path", "words", f"{owned} as owned", f"{ends} as ends").mapInPandas(_emit_openings, _OPENING)
        return emitted.groupBy("opening").agg(*sums)

    whole = [F.first(c).alias(c) for c in ("above", "depth")] + [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("said").alias("said")]
    nodes = saved(trees(sequences, "0L", "0L", *whole), "openings")
    children = nodes.where("above is not null").groupBy(F.col("above").alias("opening")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "opening", "left").fillna(0, "n_children"), "openings")
    # A member that is an opening's smallest is so for all longer openings of its own, too.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max((F.col("n_children") == 0).cast("long")).alias("ends"))
    sums = trees(sequences.join(owners, "conv_id"), "owned", "ends", F.sum("own").alias("own"), F.sum("ends").alias("n_leaves"))
    return nodes.join(sums, "opening").select("opening", "above", "depth", "conv_id", "n_convs", "n_children", "n_leaves", (F.col("said") - F.col("own")).alias("saved_tokens"))


def members_ending(sequences: DataFrame, digest: Callable[[], object] = sha256) -> DataFrame:
    """For each opening that is a whole conversation, a digest of the ids of those conversations.

    The ids are joined in numeric order, by ranges, and the ranges digested one
    after the other, so that no task holds all ids of an opening.
    """
    start = F.col("conv_id") - F.pmod("conv_id", F.lit(CHUNK))
    ranges = sequences.groupBy(_opening(F.col("path")).alias("opening"), start.alias("start")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for opening, ids in zip(batch["opening"], batch["ids"], strict=True):
                if opening == current:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = opening, digest()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["opening", "ends_digest"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["opening", "ends_digest"])

    return ranges.repartition("opening").sortWithinPartitions("opening", "start").select("opening", "ids").mapInPandas(digests, "opening binary, ends_digest string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations given as turns (conv_id, turn, role, text), each opening named by its smallest member.

    Null roles and texts are empty; rows without a conv_id take no part. Returns
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and
    ends_sha256, the digest of the ids of the conversations that end there.
    """
    sequences = saved(turn_sequences(turns, conversations), "turn-sequences")
    nodes = saved(prefix_tree(sequences), "prefix-tree")
    parents = nodes.select(F.col("opening").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(members_ending(sequences), "opening", "left").join(parents, "above", "left")
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
