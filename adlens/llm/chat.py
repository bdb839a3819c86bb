"""Turns conversation records of many layouts into one marked-up training text.

A record's layout is known by its schema fingerprint: the hash of its nested field
paths.  Each known fingerprint selects a declarative mapping from those fields to turns of
(role, text), so a new layout needs a new ``Layout`` and no code.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """How one layout gives turns.

    ``turns`` pairs a role with the field of its text, for records with a field per
    turn.  ``items`` names an array of messages instead, with ``role`` and ``text`` fields in each; without
    ``items``, every row is one turn and ``order`` sorts the rows of a conversation.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    order: str = ""

    @property
    def paths(self) -> frozenset[str]:
        inside = f"{self.items}[]." if self.items else ""
        named = [self.order] + [inside + field for field in (self.role, self.text) if field]
        return frozenset(p for p in [*named, *(field for _, field in self.turns)] if p)


LAYOUTS = (
    Layout("message rows", role="role", text="text", order="turn"),
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value"),
    Layout("instruction with input", turns=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt and response", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("question and answer", turns=(("user", "question"), ("assistant", "answer"))),
)
# Other names of the roles in use.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and tokenizers in common use treat as commands.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_HEADS, _TAILS = r"[<\[]", "|".join(re.escape(c[1:]) for c in CONTROLS)


def escape(text: Column) -> Column:
    r"""``text`` without control strings: each gets a ``\`` after its first character, ahead of those it has there."""
    return F.regexp_replace(text, rf"({_HEADS})(\\*)(?=(?:{_TAILS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_HEADS})\\(\\*)(?=(?:{_TAILS}))", "$1$2")


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """The nested field paths of a schema, array elements marked by ``[]``."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, dot + f.name) for f in schema))
    return {prefix}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def choose_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema's fields have; fields that a layout does not use are left out of it.

    Of several, the one with the most fields wins, then the first.
    """
    paths, known = field_paths(schema), {fingerprint(layout.paths): layout for layout in reversed(layouts)}
    seen = [known[mark] for layout in layouts if (mark := fingerprint(paths & layout.paths)) in known]
    if not seen:
        raise ValueError(f"no layout for the fields {sorted(paths)}")
    return max(seen, key=lambda layout: len(layout.paths))


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = F.coalesce(role.cast("string"), F.lit(""))
    return F.struct(F.coalesce(names[role], role).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, id_col: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, turns) with ``turns`` an array of (role, text), from records of any known layout.

    Rows of one turn each are gathered by conversation and sorted by their order
    field; equal places are sorted by role and text, and repeated rows stay.  NULL roles and texts are empty.
    Fields that are absent from a record (NULL) give no turn in layouts with a field per turn.
    """
    layout = choose_layout(records.schema, layouts)
    key = F.col(id_col).alias("conv_id")
    if layout.turns:
        each = [F.when(F.col(field).isNotNull(), _turn(F.lit(role), F.col(field))) for role, field in layout.turns]
        return records.select(key, F.array_compact(F.array(*each)).alias("turns"))
    if layout.items:
        items = F.coalesce(F.col(layout.items), F.array().cast(records.schema[layout.items].dataType))
        return records.select(key, F.transform(items, lambda m: _turn(m[layout.role], m[layout.text])).alias("turns"))
    rows = records.select(key, F.struct(F.col(layout.order).alias("order"), _turn(F.col(layout.role), F.col(layout.text)).alias("turn")).alias("row"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).getField("turn").alias("turns"))


def _turns_in_json(record: Column | str, layout: Layout) -> tuple[Column, Column]:
    """The field paths of a JSON record that matter to ``layout``, and its turns if they fit."""
    no_paths = F.array().cast("array<string>")
    if layout.items:
        fields = F.json_object_keys(F.get_json_object(record, f"$.{layout.items}[0]"))
        paths = F.transform(F.coalesce(fields, no_paths), lambda k: F.concat(F.lit(f"{layout.items}[]."), k))
        items = F.from_json(F.get_json_object(record, f"$.{layout.items}"), f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")
        return paths, F.transform(items, lambda m: F.struct(m[layout.role].alias("role"), m[layout.text].alias("text")))
    turns = [F.struct(F.lit(role).alias("role"), F.get_json_object(record, f"$.{field}").alias("text")) for role, field in layout.turns]
    return F.coalesce(F.json_object_keys(record), no_paths), F.array(*turns)


def turns_of_json(records: DataFrame, id_col: str = "conv_id", json_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, layout, turns) for JSON records that each have a layout of their own.

    The fingerprint is taken of each record's own fields; an array has those of its first message.
    Records of no known layout keep their row, with NULL ``layout`` and ``turns``.
    """
    fits = []
    for layout in sorted((x for x in layouts if x.turns or x.items), key=lambda x: -len(x.paths)):
        paths, turns = _turns_in_json(json_col, layout)
        own = F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, layout.paths))))
        known = F.sha2(F.concat_ws("\n", own), 256) == fingerprint(layout.paths)
        fits.append(F.when(known, F.struct(F.lit(layout.name).alias("layout"), turns.alias("turns"))))
    chosen = records.select(F.col(id_col).alias("conv_id"), F.coalesce(*fits).alias("chosen"))
    return chosen.select("conv_id", "chosen.layout", F.transform("chosen.turns", lambda t: _turn(t["role"], t["text"])).alias("turns"))


def format_chat(conversations: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, formatted, segments) from (conv_id, turns).

    ``formatted`` marks each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>`` with control strings in roles
    and texts escaped.  ``segments`` cuts it into (text, loss); the loss mask covers the texts of the roles in ``learn``.
    """

    def cut(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        return F.array(piece(head, F.lit(False)), piece(escape(t["text"]), t["role"].isin(*learn)), piece(F.lit(END), F.lit(False)))

    cuts = conversations.select("conv_id", F.flatten(F.transform("turns", cut)).alias("segments"))
    return cuts.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    pieces = F.split(formatted, re.escape(END))
    inner = F.slice(pieces, 1, F.size(pieces) - 1)
    cut = lambda p: F.split(F.substring(p, len(TURN) + 1, 2**31 - 1), re.escape(TEXT))
    return F.transform(
        F.transform(inner, cut), lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text"))
    )


def masked_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
