"""Chat conversations as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is under the loss mask.  Turns are marked with
control strings; the same strings inside a text are escaped and can be
restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """`text` without control strings: between `<` and `|` goes one more backslash than was there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """`role` on one line, without control strings."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: Column) -> Column:
    """The role that `escaped_role` was given."""
    parts = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, reply (its place from 0), text, loss_start, loss_end.

    `text` holds all turns up to the reply; the loss covers its characters from
    loss_start to loss_end (code points, end exclusive), which are the reply
    alone.  What follows the last assistant turn, or a conversation without
    one, comes as a last row with an empty loss range, so no turn is lost;
    `is_whole` marks the row that holds the whole conversation.

    Turns are ordered by turn, then role and text, so ties and repeated rows
    have a fixed order and stay.  Null roles and texts are empty; rows without
    conv_id form one conversation.  Other columns are not read."""
    turns = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    marked = lambda t: F.concat(F.lit(START), escaped_role(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(END + "\n"))
    whole = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("conv_id", "turns", F.transform("turns", marked).alias("marked")))
    last = F.size("turns") - 1
    replies = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    text = F.array_join(F.slice("marked", F.lit(1), F.col("reply") + 1), "")
    answer = F.when(F.get("turns", F.col("reply"))["role"] == "assistant", F.length(escaped(F.get("turns", F.col("reply"))["text"]))).otherwise(0)
    end = F.length("text") - len(END) - 1
    return (whole.select("conv_id", "turns", "marked", F.explode(replies).alias("reply"))
            .select("conv_id", "reply", text.alias("text"), answer.alias("loss_chars"), (F.col("reply") == last).alias("is_whole"))
            .select("conv_id", "reply", "text", (end - F.col("loss_chars")).alias("loss_start"), end.alias("loss_end"), "is_whole"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say: turns (array of role and text), loss_text, formatted_chars."""
    pattern = F.lit(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n")
    found = F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(1)).alias("role"), F.regexp_extract_all("text", pattern, F.lit(2)).alias("text"))
    turns = F.transform(found, lambda t: F.struct(unescaped_role(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))
    loss = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    parts = examples.select("conv_id", "reply", loss.alias("loss"), F.length("text").alias("chars"), F.when(F.col("is_whole"), turns).alias("turns"))
    return parts.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("reply", "loss"))), lambda x: x["loss"]), "").alias("loss_text"),
        F.sum("chars").alias("formatted_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format `conversations`, read the examples back and digest each conversation."""
    back = read_back(training_examples(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
