"""Turn chat records of any known layout into one training format with a loss mask.

A record's layout is recognised by a fingerprint of its nested field names. Each
fingerprint selects a declarative mapping to canonical turns, so a new layout is one
more entry in ``LAYOUTS`` and no new code.

A formatted chat is a run of ``<s>role[INST]text</s>``. Inside roles and texts the
control strings get a backslash before their last part, which is taken off again
when turns are read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import let

OPEN, BODY, CLOSE = "<s>", "[INST]", "</s>"
# Any control string, with or without backslashes that escape it.
CONTROL = r"(</?|\[/?)(\\*)(s>|INST\])"
ESCAPED = r"(</?|\[/?)\\(\\*)(s>|INST\])"
TURN = r"(?s)<s>.*?</s>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names an array with a ``role`` and a ``text`` field per element,
    or ``fields`` lists (role, field) pairs that are one turn each.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> str:
        """The field names of a record with this layout, as ``field_paths`` gives them."""
        if self.turns:
            return f"{{{self.turns}:[{{{','.join(f'{n}:' for n in sorted((self.role, self.text)))}}}]}}"
        return "{" + ",".join(f"{n}:" for n in sorted(n for _, n in self.fields)) + "}"

    def canonical(self, record: Column) -> Column:
        if self.turns:
            return F.try_variant_get(record, f"$.{self.turns}", f"array<struct<{self.role}:string,{self.text}:string>>")
        texts = [F.struct(F.lit(role), F.try_variant_get(record, f"$.{name}", "string")) for role, name in self.fields]
        return F.filter(F.array(*texts), lambda t: (t.col1 != "user") | (F.coalesce(t.col2, F.lit("")) != ""))


LAYOUTS = (
    Layout(turns="turns", role="role", text="text"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Other names for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The nested field names of a VARIANT record, without the types of its values."""
    schema = F.schema_of_variant(record)
    # An empty array, or one whose elements are all null, has no field names.
    bare = F.regexp_replace(schema, r"\b(?:OBJECT|ARRAY)(?=<)", "")
    bare = F.regexp_replace(bare, r": (?:[A-Z_]+(?:\(\d+,\d+\))?)(?=[,>])", ":")
    return F.translate(F.regexp_replace(F.regexp_replace(bare, "<<", "[{"), ">>", "}]"), "<> ", "{}")


def fingerprint(record: Column) -> Column:
    return F.xxhash64(field_paths(record))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Array of (role, text) of a VARIANT record; null when its layout is not known."""
    turn = "array<struct<role:string,text:string>>"
    known = [F.when(F.col("_layout") == F.xxhash64(F.lit(x.paths())), x.canonical(record).cast(turn)) for x in layouts]
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(F.coalesce(*known), lambda t: F.struct(
        F.coalesce(names[t.role], t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(turns: Column) -> Column:
    """The chat as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), escape(t.role), F.lit(BODY), escape(t.text), F.lit(CLOSE))), "")


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted chat: role, text, and where the escaped text lies in it."""

    def parse(turn: Column, start: Column) -> Column:
        body = F.instr(turn, BODY)
        text = F.substring(turn, body + len(BODY), F.length(turn) - body - len(BODY) - len(CLOSE) + 1)
        return F.struct(
            unescape(F.substring(turn, F.lit(len(OPEN) + 1), body - len(OPEN) - 1)).alias("role"),
            unescape(text).alias("text"),
            (start + body + len(BODY) - 1).alias("start"), F.length(text).alias("length"))

    def located(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda acc, p: F.concat(
            acc, F.array(F.element_at(acc, -1) + F.length(p))))
        return let(ends, lambda e: F.transform(parts, lambda p, i: parse(p, F.get(e, i))))

    return let(F.regexp_extract_all(formatted, F.lit(TURN), 0), located)


def format_chats(records: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """Per record its id, ``formatted`` chat and ``loss_mask`` (start and length of each assistant text).

    ``record_col`` is a VARIANT. Nulls in roles and texts count as empty. A record of
    an unknown layout keeps its row with nulls, so that it can be found and mapped.
    Repeated rows give repeated chats; other columns are left out.
    """
    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("_record"))
    chats = rows.withColumn("_layout", fingerprint(F.col("_record"))).select(
        "id", format_turns(canonical_turns(F.col("_record"))).alias("formatted"))
    mask = F.transform(F.filter(read_turns(F.col("formatted")), lambda t: t.role == "assistant"),
                       lambda t: F.struct(t.start.alias("start"), t.length.alias("length")))
    return chats.withColumn("loss_mask", mask)


def chat_records(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One VARIANT ``record`` per conversation from a table with a row per turn.

    Rows are ordered by turn; equal turns by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy(id_col).agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))


def chat_digest(rows: DataFrame) -> DataFrame:
    """Format every conversation and sum up what reads back from the formatted chats."""
    chats = format_chats(chat_records(rows), "conv_id", "record")
    back = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.array_join(F.transform(F.col("loss_mask"), lambda s: unescape(
        F.substring(F.col("formatted"), s.start + 1, s.length))), "")
    return chats.select(
        F.col("id").alias("conv_id"), "formatted", back.alias("_back"), loss.alias("_loss")
    ).select(
        "conv_id", F.size("_back").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_back", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
