r"""Training examples from conversations: every assistant turn with all turns before it.

Each turn reads

    <|im_start|>role
    text<|im_end|>

and each assistant turn becomes an example of its own: all turns before it are its
context, and only the reply is trainable.  A conversation that does not end with a
reply has one more row, without reply, so that no turn is lost.  Examples of one
conversation repeat its beginning; they are written next to each other with a
compression that finds such repeats, and only the last of them has to be read to
get the whole conversation back.

A control string inside a text, such as a turn mark or ``[/INST]``, gets a
backslash after its first character; one that has backslashes there already
gets one more.  Taking one away restores every text exactly.  NULL texts and
roles are empty.  Turns that share a number are ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TAIL = END + "\n"
#: Control strings of common chat templates, without their first character.
_CONTROLS = (r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|\|startoftext\|>|/?s>|unk>|pad>"
             r"|/?INST\]|</?SYS>>")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROLS})", r"$1\\$2$3")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROLS})", "$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_restored(role: Column) -> Column:
    plain = F.transform(F.split(role, r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return restored(F.array_join(plain, "\\"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, text, replies`` from ``turns`` (conv_id, turn, role, text).

    ``replies`` lists the trainable parts of ``text`` as code point positions,
    ``start`` inclusive from 0 and ``end`` exclusive.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    ordered = turns.select("conv_id", "turn", role.alias("role"), text.alias("said")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "said"))).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _role(t["role"]), F.lit("\n")).alias("head"), escaped(t["said"]).alias("body"),
        (t["role"] == trained_role).alias("trained")))
    parts = ordered.select("conv_id", parts.alias("parts"))

    def step(done, part):
        start = done["at"] + F.char_length(part["head"])
        end = start + F.char_length(part["body"])
        return F.struct((end + len(_TAIL)).alias("at"), F.when(part["trained"], F.concat(
            done["replies"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(
            done["replies"]).alias("replies"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("replies"))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(_TAIL))), "")
    return parts.select("conv_id", whole.alias("text"), F.aggregate("parts", begin, step)["replies"].alias("replies"))


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, context, reply, last``, both as formatted text.

    ``example`` counts from 0.  ``last`` marks the row that holds the whole
    conversation; its ``reply`` is NULL if another role has the last word.
    """
    length = F.char_length("text")
    answered = F.exists("replies", lambda r: r["end"] + len(_TAIL) == length)
    rest = F.array(F.struct(length.alias("start"), F.lit(None).cast("int").alias("end")))
    spans = F.when(answered, F.col("replies")).otherwise(F.concat("replies", rest))
    rows = formatted.select("conv_id", "text", F.size(spans).alias("n"), F.posexplode(spans).alias("example", "span"))
    start, end = F.col("span.start"), F.col("span.end")
    return rows.select("conv_id", "example", F.substring("text", F.lit(1), start).alias("context"),
                       F.substring("text", start + 1, end - start).alias("reply"),
                       (F.col("example") == F.col("n") - 1).alias("last"))


def write_examples(turns: DataFrame, path: str) -> None:
    """Write the examples of all conversations of ``turns`` as Parquet to ``path``."""
    examples(format_conversations(turns)).write.option("compression", "zstd").parquet(path)


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    """``conv_id, text, replies`` from written examples: the formatted conversation and what was trainable.

    ``replies`` holds the replies in order, as they were said.
    """
    rows = spark.read.parquet(path)
    whole = F.when(F.col("last"), F.concat("context", F.coalesce(F.concat("reply", F.lit(_TAIL)), F.lit(""))))
    replies = F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply"))))
    return rows.groupBy("conv_id").agg(F.max(whole).alias("text"), replies.alias("replies")).select(
        "conv_id", "text", F.transform("replies", lambda r: restored(r["reply"])).alias("replies"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>", -1), 2, 1 << 30)
    return F.transform(pieces, lambda p: F.struct(
        _role_restored(F.substring_index(p, "\n", 1)).alias("role"),
        restored(F.substring(p, F.char_length(F.substring_index(p, "\n", 1)) + 2,
                             F.char_length(p) - F.char_length(F.substring_index(p, "\n", 1)) - 2 - len(END))).alias("text")))
