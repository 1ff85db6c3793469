"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose spans of whole turns.  Every later window
of a conversation repeats the system turn and some history, and its loss mask
covers only the assistant turns that no earlier window has had as targets.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Turns whose prefix sums are added up in one task before they are put together.
_STRETCH = 256
# Windows are cut one after another within so many budgets of a conversation.
_SEGMENT_BUDGETS = 16


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: one per four characters begun."""
    return F.ceil(F.length(text) / 4)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Windows of whole turns with a loss mask over each assistant turn once.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty
    and turns without a number come first.  Turns with one number are put in order
    by role and text, and repeated rows are turns of their own.  Other columns are
    ignored.

    Returns conv_id, tokens_before (of the conversation, which orders its windows),
    text, repeated (how many turns at its start an earlier window has had), and
    loss (start and length of every target in characters).  A window holds at most
    ``budget`` tokens as ``tokens`` counts them.  Only a turn that is too long by
    itself runs over, and windows that repeat a system turn of over half the budget:
    turns are never cut.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    base = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("size", (tokens(F.col("text")) + tokens(F.col("role")) + 3).cast("long"))
            .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / _STRETCH), F.lit(-2**62)).cast("long")))
    order = ["turn", "role", "text"]

    # Prefix sums in two steps, so that a very long conversation is many small tasks.
    stretches = base.groupBy("conv_id", "stretch").agg(F.sum("size").alias("tokens"), F.count("*").alias("turns"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "conv_id", "stretch",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"))
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (base.join(stretches, ["conv_id", "stretch"])
              .withColumn("end", F.col("tokens_before") + F.sum("size").over(within))
              .withColumn("nth", F.col("turns_before") + F.count("*").over(within) - 1))

    opening = (F.col("nth") == 0) & (F.col("role") == "system")
    system = placed.where(opening).select("conv_id", F.col("text").alias("system_text"), F.col("size").alias("system_size"))
    # A longer system turn leaves as much room as one of half the budget, so that it isn't repeated for every turn.
    room = F.lit(budget - history) - F.least(F.coalesce("system_size", F.lit(0)), F.lit(budget // 2))
    long_stretch = budget * _SEGMENT_BUDGETS
    segments = (placed.withColumn("segment", F.floor((F.col("end") - F.col("size")) / long_stretch))
                .groupBy("conv_id", "segment")
                .agg(F.sort_array(F.collect_list(F.struct("nth", "end", "size", "role", "text"))).alias("turns"))
                .join(system, "conv_id", "left")
                .withColumn("room", F.greatest(room, F.lit(1))))

    # Where windows begin, as tokens before their first turn: a window ends before
    # the first turn whose prefix sum runs out of its room.
    begins = F.aggregate(
        "turns", F.array().cast("array<bigint>"),
        lambda seen, t: F.when(
            (F.size(seen) == 0) | (t["end"] - F.element_at(seen, -1) > F.col("room")),
            F.concat(seen, F.array(t["end"] - t["size"]))).otherwise(seen))
    cut = segments.withColumn("begins", begins)
    own = cut.select(
        "conv_id", "segment", "system_text", F.explode("turns").alias("t"), "begins",
    ).withColumn("begin", F.array_max(F.filter("begins", lambda b: b <= F.col("t.end") - F.col("t.size"))))
    # The next window begins where this one ends, if the conversation goes on.
    next_begin = F.max("t.end").over(Window.partitionBy("conv_id", "begin"))
    own = own.withColumn("next_begin", next_begin)
    is_history = ((F.col("next_begin") - F.col("t.end") + F.col("t.size") <= history)
                  & ~((F.col("t.nth") == 0) & F.col("system_text").isNotNull()))
    copies = F.when(is_history, F.array(F.struct(F.col("begin").alias("begin"), F.lit(False).alias("old")),
                                        F.struct(F.col("next_begin").alias("begin"), F.lit(True).alias("old")))
                    ).otherwise(F.array(F.struct(F.col("begin").alias("begin"), F.lit(False).alias("old"))))
    shown = own.select("conv_id", "system_text", F.explode(copies).alias("at"),
                       F.col("t.nth").alias("nth"), F.col("t.role").alias("role"), F.col("t.text").alias("text"))
    windows = (shown.groupBy("conv_id", F.col("at.begin").alias("begin"))
               .agg(F.sort_array(F.collect_list(F.struct("nth", "at.old", "role", "text"))).alias("turns"),
                    F.min("at.old").alias("only_old"), F.first("system_text").alias("system_text"))
               .where(~F.col("only_old")))
    with_system = F.when(
        (F.col("begin") > 0) & F.col("system_text").isNotNull(),
        F.concat(F.array(F.struct(F.lit(0).cast("long").alias("nth"), F.lit(True).alias("old"),
                                  F.lit("system").alias("role"), F.col("system_text").alias("text"))),
                 F.col("turns"))).otherwise(F.col("turns"))
    return (windows.withColumn("turns", with_system)
            .withColumn("pieces", F.transform("turns", lambda t: F.struct(
                F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("body"),
                ((t["role"] == "assistant") & ~t["old"]).alias("target"))))
            .withColumn("loss", _target_spans(F.col("pieces")))
            .select("conv_id", F.col("begin").alias("tokens_before"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
                    F.size(F.filter("turns", lambda t: t["old"])).alias("repeated"), "loss"))


def _target_spans(pieces: Column) -> Column:
    """Start and length of every target's text within the joined pieces."""
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        size = F.length(p["body"])
        span = F.struct(start.cast("long").alias("start"), size.cast("long").alias("length"))
        return F.struct((start + size + len(END)).cast("long").alias("at"),
                        F.when(p["target"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, begin, add, lambda state: state["spans"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Formatted windows with what they say: ``turns`` not had before, and ``targets``.

    Both are read from the window's text and mask and unescaped.
    """
    parts = F.split("text", F.lit(r"\Q" + END + r"\E"), -1)
    fresh = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def turn(part: Column) -> Column:
        said = F.split(F.substr(part, F.lit(len(TURN) + 1)), F.lit(r"\Q" + TEXT + r"\E"), 2)
        return F.struct(unescape(said[0]).alias("role"), unescape(said[1]).alias("text"))

    return (windows.withColumn("turns", F.transform(fresh, turn))
            .withColumn("targets", F.transform(
                "loss", lambda s: unescape(F.substr("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))))
