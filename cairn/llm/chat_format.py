"""Turn chat records of any known layout into one training format.

Every record is a JSON text.  Its layout is told by a hash of its nested field paths,
which selects a declared mapping to turns of a role and a text.  Turns are written in
a template with control strings; those inside texts are escaped, so that the turns can
be read back exactly.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.frames import need

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning to common chat templates; none may stand in a text as it is.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")


@dataclass(frozen=True)
class Layout:
    """How records of one shape map to turns.

    ``example`` shows the fields.  Turns come either from the array ``turns``, whose elements
    hold a role and a text in the two fields of ``parts``, or from single fields: ``parts``
    then lists pairs of a role and the field with its text.
    """

    name: str
    example: str
    parts: tuple
    turns: str = ""


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', ("role", "content"), "messages"),
    Layout("no messages", '{"messages": []}', ("role", "content"), "messages"),
    Layout("from and value", '{"conversations": [{"from": "", "value": ""}]}', ("from", "value"), "conversations"),
    Layout("prompt", '{"prompt": "", "response": ""}', (("user", "prompt"), ("assistant", "response"))),
    Layout("prompt with system", '{"system": "", "prompt": "", "response": ""}',
           (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", '{"instruction": "", "output": ""}', (("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", '{"instruction": "", "input": "", "output": ""}',
           (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)

#: Names that some layouts give to the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def layout_hash(record: Column) -> Column:
    """A hash of the nested field paths of a JSON text, whatever the values; NULL if it is no JSON."""
    shape = F.schema_of_variant(F.try_parse_json(record))
    return F.xxhash64(F.regexp_replace(shape, r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9,]+\))?", ""))


def turns_of(record: Column, layout: Layout) -> Column:
    """The turns of a record that has this layout."""
    if layout.turns:
        role, text = layout.parts
        fields = F.from_json(record, f"`{layout.turns}` array<struct<`{role}`: string, `{text}`: string>>")
        return F.transform(fields[layout.turns], lambda t: turn(t[role], t[text]))
    fields = F.from_json(record, ", ".join(f"`{field}` string" for _, field in layout.parts))
    return F.array(*(turn(F.lit(role), fields[field]) for role, field in layout.parts))


def turn(role: Column, text: Column) -> Column:
    name = F.coalesce(role, F.lit(""))
    for given, usual in ROLE_NAMES.items():
        name = F.when(name == given, usual).otherwise(name)
    return F.struct(name.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout`` (its name) and ``turns`` (role and text of each turn).

    NULL roles and texts become empty.  A record that is NULL, no JSON or of no known layout
    keeps its row, with a NULL layout and no turns.  Columns of those names are replaced.
    """
    need(records, record)
    known, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role: string, text: string>>")
    found = layout_hash(F.col(record))
    for layout in LAYOUTS:
        fits = found == layout_hash(F.lit(layout.example))
        known = F.when(fits, layout.name).otherwise(known)
        turns = F.when(fits, turns_of(F.col(record), layout)).otherwise(turns)
    return records.withColumns({"layout": known, "turns": turns})


def control_pattern(escaped: bool) -> str:
    """Matches the first letter of a control string and the backslashes after it."""
    rests = "|".join(re.escape(c[1:]) for c in CONTROLS)
    return rf"([<\[]){chr(92) * 2 if escaped else ''}(\\*)(?={rests})"


def escape(text: Column) -> Column:
    """Put one more backslash behind the first letter of every control string."""
    return F.regexp_replace(text, control_pattern(escaped=False), r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, control_pattern(escaped=True), "$1$2")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``formatted``, the text to train on, and ``loss_spans``.

    A loss span (``start`` from 1, ``length``, in characters) covers the text of an assistant
    turn, on which a model is trained.  A record without turns gives an empty text.
    See :func:`canonical_turns` for unknown layouts and NULLs; rows are never dropped.
    """
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
    turned = canonical_turns(records, record).withColumn("turns", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body"))))
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(f"{END}\n"))))
    first = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<role: string, start: int, length: int>>").alias("spans"))
    walked = F.aggregate("turns", first, lambda seen, t: F.struct(
        (seen["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END) + 1).alias("at"),
        F.concat(seen["spans"], F.array(F.struct(t["role"].alias("role"), (seen["at"] + F.length(t["head"])).alias("start"),
                                                 F.length(t["body"]).alias("length")))).alias("spans")))
    spans = F.transform(F.filter(walked["spans"], lambda s: s["role"] == "assistant"), lambda s: F.struct(s["start"], s["length"]))
    return turned.withColumns({"formatted": whole, "loss_spans": spans}).drop("turns")


def read_turns(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) of a formatted chat."""
    parts = F.filter(F.split(formatted, re.escape(f"{END}\n")), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substr(F.substring_index(p, "\n", 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))))


def chat_digests(records: DataFrame, key: str = "conv_id", record: str = "record") -> DataFrame:
    """Format all records and describe what can be read back from the result, for comparison with the source."""
    formatted = format_chats(records, record)
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    back = formatted.select(key, "formatted", turns.alias("lines"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "layout")
    return back.select(key, F.size("lines").cast("long").alias("n_turns"), F.sha2(F.concat_ws("", "lines"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "layout")
