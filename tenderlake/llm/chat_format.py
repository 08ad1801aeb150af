"""Chat formatting: records of many layouts into canonical turns, then one training text with a loss mask.

A record is JSON text or a variant; Spark reads no JSON with a string over 20 million characters, so records
with longer texts come as variants. Its fingerprint is a hash of its nested field paths, whatever the values; each known
layout lists sample records, whose fingerprints select the mapping that turns such records into
(role, text) turns. Records of an unknown layout come back with their fingerprint and no turns, so that
a mapping can be added; nothing is guessed.

The text marks turns as ``<|turn|>role<|text|>text<|end|>``. A marker inside a text gets one more
backslash behind its ``<`` and loses it on reading, so every text survives unchanged.

Everything is built-in column functions on single rows. Null roles and texts count as empty; records
without turns give an empty text; repeated records are each formatted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role:string,text:string>>"
SCALARS = r"\b(STRING|VOID|BOOLEAN|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+, ?\d+\)|BINARY|DATE|TIMESTAMP(_NTZ)?)(?=[,>]|$)"


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are: a list of turns, or one field per role."""

    samples: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        if self.fields:
            return F.array(*(F.struct(F.lit(role).alias("role"), F.variant_get(record, f"$.{name}", "string").alias("text")) for role, name in self.fields))
        listed = F.variant_get(record, f"$.{self.turns}", f"array<struct<{self.role}:string,{self.text}:string>>")

        def turn(t: Column) -> Column:
            role = t[self.role]
            for name, canonical in self.roles.items():
                role = F.when(t[self.role] == name, canonical).otherwise(role)
            return F.struct(role.alias("role"), t[self.text].alias("text"))

        return F.transform(listed, turn)


LAYOUTS = (
    Layout(('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'), turns="messages", role="role", text="content"),
    Layout(('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'), turns="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout(('{"prompt": "", "completion": ""}',), fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(('{"instruction": "", "output": ""}',), fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(('{"system": "", "instruction": "", "output": ""}',), fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a parsed record."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALARS, "_"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` (record: JSON text or variant, and any others) with their ``fingerprint`` and ``turns``.

    Both stay null for text that is no JSON. Columns of those names are replaced.
    """
    parsed = F.col("record") if isinstance(records.schema["record"].dataType, VariantType) else F.try_parse_json(F.col("record"))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        known = [fingerprint(F.parse_json(F.lit(sample))) for sample in layout.samples]
        turns = F.when(F.col("fingerprint").isin(known), layout.read(parsed).cast(TURNS)).otherwise(turns)
    return records.withColumn("fingerprint", F.when(parsed.isNotNull(), fingerprint(parsed))).withColumn("turns", turns)


def format_turns(turns: Column) -> Column:
    """The training text in segments (text, loss); only assistant texts are under the loss."""
    empty = F.lit("")

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(F.coalesce(t["role"], empty)), F.lit(TEXT))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(F.coalesce(t["text"], empty)).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    def turn(t: Column) -> Column:
        return F.struct(unescaped(F.substring_index(t, TEXT, 1)).alias("role"), unescaped(F.split_part(F.split_part(t, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != ""), turn)


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``formatted`` and its ``segments``; their texts joined are ``formatted``. Columns of those
    names and ``fingerprint`` are replaced, and one named ``turns`` is dropped."""
    made = canonical_turns(records, layouts).withColumn("segments", format_turns(F.col("turns")))
    return made.withColumn("formatted", formatted_text(F.col("segments"))).drop("turns")


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """What a reader of formatted ``chats`` gets back: turns, text under the loss mask, sizes."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (chats.withColumn("all_turns", turns).withColumn("loss_text", loss)
            .select(key, F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(F.col("all_turns").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
