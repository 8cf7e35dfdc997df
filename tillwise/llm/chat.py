"""Formats conversations of many layouts as training text.

A record's layout is told by a fingerprint of its nested field paths, which
selects a declarative mapping to canonical turns (role and text). The turns are
then written with marks around them:

    <|user|>text of the turn</s><|assistant|>text of the turn</s>

Anything inside a text that could be read as a control string gets a backslash
after its first character, one more if it already has some, so that the original
text can be restored exactly. The loss mask covers the assistants' texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one layout's fields become turns.

    `fields` are top-level fields in the order of their turns, each with its
    role. A layout with `turns` instead holds an array of turns with a role and
    a text field; `roles` renames its roles.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def paths(self) -> str:
        """The field paths as `field_paths` writes them."""
        if self.turns:
            return f"{self.turns}[{','.join(sorted([self.role, self.text]))}]"
        return ",".join(sorted(name for name, _ in self.fields))


LAYOUTS = [
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("shared", turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt-response", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("prompt-completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("instruction-input", fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
]


#: Texts may be of any length; by default longer ones than 20 million characters read as null.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def field_paths(record: Column, nested: list[str]) -> Column:
    """Sorted fields of a JSON object; those of the names in `nested` that hold an array of objects show its first element's fields. Null for other JSON."""
    fields = F.map_keys(F.from_json(record, "map<string,string>", _ANY_LENGTH))
    arrays = F.from_json(record, ", ".join(f"`{name}` array<map<string,string>>" for name in nested), _ANY_LENGTH)
    inner = F.create_map(*(c for name in nested for c in (F.lit(name), F.map_keys(F.get(arrays[name], F.lit(0))))))

    def path(name: Column) -> Column:
        below = F.concat(F.lit("["), F.array_join(F.array_sort(F.try_element_at(inner, name)), ","), F.lit("]"))
        return F.concat(name, F.coalesce(below, F.lit("")))

    return F.array_join(F.transform(F.array_sort(fields), path), ",")


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Add `layout` and `turns` to records with a JSON column `record`.

    A record of an unknown layout, or that is null or no JSON object, has null
    in both. Missing roles and texts are empty. Existing columns of these names
    are replaced.
    """
    nested = sorted({name for layout in layouts for name in (layout.turns, *(f for f, _ in layout.fields)) if name})
    marked = records.withColumn("fingerprint_", F.xxhash64(field_paths(F.col("record"), nested)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        known = F.col("fingerprint_") == F.xxhash64(F.lit(layout.paths))
        name, turns = F.when(known, layout.name).otherwise(name), F.when(known, _turns(layout)).otherwise(turns)
    kept = [f"`{c}`" for c in records.columns if c.lower() not in ("layout", "turns")]
    return marked.select(*kept, name.alias("layout"), turns.alias("turns"))


def _turns(layout: Layout) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.turns:
        schema = f"`{layout.turns}` array<struct<`{layout.role}`:string,`{layout.text}`:string>>"

        def renamed(role: Column) -> Column:
            for old, new in layout.roles.items():
                role = F.when(role == old, new).otherwise(role)
            return role

        return F.transform(F.from_json("record", schema, _ANY_LENGTH)[layout.turns], lambda t: turn(renamed(t[layout.role]), t[layout.text]))
    schema = ", ".join(f"`{name}` string" for name, _ in layout.fields)
    parsed = F.from_json("record", schema, _ANY_LENGTH)
    return F.array(*(turn(F.lit(role), parsed[name]) for name, role in layout.fields))


END = "</s>"
_CONTROL = r"(?=[|/sSI<])"  # what may follow the first character of <|role|>, </s>, <s>, [INST], [/INST] and <<SYS>>


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add `formatted` and `loss_mask` to conversations with a column `turns`.

    `loss_mask` has one entry per turn: how many characters to skip, and how many
    after them to train on. Both are null where the turns are. Existing columns
    of these names are replaced.
    """
    written = F.transform("turns", lambda t: F.struct(F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit("|>")).alias("mark"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    kept = [f"`{c}`" for c in conversations.columns if c.lower() not in ("formatted", "loss_mask")]
    rows = conversations.select(*kept, written.alias("written_"))
    # The end mark after a text belongs to the next stretch to skip, so entries count it before their own mark.
    skipped = F.transform("written_", lambda t, i: F.struct((F.length(t["mark"]) + F.when(i > 0, len(END)).otherwise(0)).alias("mark"), F.length(t["text"]).alias("text"), t["learn"].alias("learn")))
    mask = F.transform(skipped, lambda t: F.struct((t["mark"] + F.when(t["learn"], 0).otherwise(t["text"])).cast("long").alias("skip"), F.when(t["learn"], t["text"]).otherwise(0).cast("long").alias("learn")))
    text = F.array_join(F.transform("written_", lambda t: F.concat(t["mark"], t["text"], F.lit(END))), "")
    return rows.select(*kept, text.alias("formatted"), mask.alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Restore `turns` and `learned`, the texts under the loss mask, from `formatted` and `loss_mask`."""
    pieces = F.split("formatted", END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    mark = r"(?s)^<\|([^|]*)\|>(.*)$"
    # A piece is one turn; under the mask lie its last `learn` characters.
    turns = F.transform(pieces, lambda p: F.struct(F.url_decode(F.regexp_extract(p, mark, 1)).alias("role"), unescape(F.regexp_extract(p, mark, 2)).alias("text")))
    under = F.transform(F.filter(F.arrays_zip(pieces.alias("piece"), F.col("loss_mask").alias("mask")), lambda x: x["mask"]["learn"] > 0), lambda x: unescape(F.right(x["piece"], x["mask"]["learn"])))
    kept = [f"`{c}`" for c in formatted.columns if c.lower() not in ("turns", "learned")]
    return formatted.select(*kept, turns.alias("turns"), F.array_join(under, "").alias("learned"))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format the records and describe what can be read back: turns, and the text under the loss mask."""
    back = read_back(format_turns(canonical_turns(records)).drop("record", "turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def records_of(turns: DataFrame) -> DataFrame:
    """One JSON record in the messages layout per conversation, from rows of conv_id, turn, role and text.

    Turns are in order of `turn`, then role and text; null roles and texts are empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    messages = F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))
