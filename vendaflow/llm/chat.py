"""Chat turns to training windows of bounded length, with a loss mask.

Prefix sums of the turns' tokens decide where windows begin, always at a turn.
A window repeats the system turn and a limited stretch of history; repeated
turns carry no loss, so every assistant text is trained on once.  Only built-in
functions are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn reads <|turn|>role<|text|>text<|end|>.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat templates; inside a text they are broken up
# by a mark after their first character.
CONTROL = r"<(?=\||/?s>|/?<?/?SYS>)|\|(?=>)|\[(?=/?INST\])"
TURN_OVERHEAD_TOKENS = 4
BYTES_PER_TOKEN = 4


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` restores the exact text.

    A backslash becomes ``\\s`` and the mark is ``\\b``, so every backslash of
    the result is followed by one of these letters."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\s")), CONTROL, r"$0\\b")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\b"), F.lit("")), F.lit("\\s"), F.lit("\\"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Formatted windows of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, window, n_repeated, tokens, formatted, loss_spans``;
    the spans are (start, length) in characters of ``formatted``.  A
    conversation that fits the budget is one window.  A longer one is cut at
    turns, at multiples of the room that the system turn, the history and the
    longest turn leave.  A window repeats the turns that begin up to ``history``
    tokens before its border and, if it opens with an answer, always the turn
    before.  So one exceeds the budget only where a turn is longer than half
    the room that system turn and history leave; turns are never cut.  A
    leading turn of the role ``system`` is retained in every window.  Turns with equal numbers follow in the order of role and text.
    Null roles and texts count as empty; tokens are estimated from UTF-8 bytes."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    later_turns = whole.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", F.ceil(F.octet_length("text") / BYTES_PER_TOKEN) + TURN_OVERHEAD_TOKENS)
            .withColumn("place", F.row_number().over(order))
            .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("kept", F.first(F.when(F.col("system"), F.col("tokens")).otherwise(F.lit(0))).over(so_far))
            .withColumn("longest", F.max(F.when(~F.col("system"), F.col("tokens")).otherwise(0)).over(whole))
            .withColumn("stride", F.greatest(F.lit(1), F.lit(history), budget - F.col("kept") - F.col("longest")
                                             - F.greatest(F.lit(history), F.col("longest"))))
            .withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens")
                        - F.when(F.col("system"), 0).otherwise(F.col("kept")))
            .withColumn("window", F.when(F.sum("tokens").over(whole) <= budget, F.lit(0).cast("long"))
                        .otherwise(F.floor(F.col("before") / F.col("stride"))))
            .withColumn("opens", F.col("window") != F.lag("window").over(order))
            .withColumn("next", F.last(F.when(F.col("opens"), F.struct("window", "place", "role")), ignorenulls=True)
                        .over(later_turns)))
    recent = F.col("next.window") * F.col("stride") - F.col("before") <= history
    asked = (F.col("next.role") == "assistant") & (F.col("next.place") == F.col("place") + 1)
    copies = F.array(
        F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated")),
        F.struct(F.when(~F.col("system") & (recent | asked), F.col("next.window")).alias("window"),
                 F.lit(True).alias("repeated")))
    message = F.struct("place", "repeated", "role", "text", "tokens").alias("message")
    placed = (rows.withColumn("copy", F.explode(copies)).filter("copy.window is not null")
              .select("conv_id", "copy.window", "copy.repeated", "place", "role", "text", "tokens")
              .select("conv_id", "window", message))
    later = rows.filter("window > 0").select(F.col("conv_id").alias("_conv"), "window").distinct()
    retained = (rows.filter("system").drop("window").withColumn("repeated", F.lit(True))
                .join(later, F.col("conv_id").eqNullSafe(F.col("_conv")))
                .select("conv_id", "window", message))
    windows = (placed.unionByName(retained).groupBy("conv_id", "window")
               .agg(F.array_sort(F.collect_list("message")).alias("m"))
               .filter(F.exists("m", lambda m: ~m["repeated"])))
    head = lambda m: F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))
    parts = F.transform("m", lambda m: F.struct(
        head(m).alias("head"), escape(m["text"]).alias("body"),
        ((m["role"] == "assistant") & ~m["repeated"]).alias("loss")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", start, lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["loss"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    return (windows.withColumn("parts", parts)
            .select("conv_id", "window",
                    F.size(F.filter("m", lambda m: m["repeated"])).alias("n_repeated"),
                    F.aggregate("m", F.lit(0).cast("long"), lambda n, m: n + m["tokens"]).alias("tokens"),
                    F.concat_ws("", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))))
                    .alias("formatted"),
                    spans.alias("loss_spans")))


def read_windows(windows: DataFrame) -> DataFrame:
    """Take windows apart again: ``turns`` holds the (role, text) that the window
    shows for the first time, ``loss_text`` what its loss mask covers."""
    whole = F.filter(F.split("formatted", r"<\|end\|>"), lambda t: t != "")
    turns = F.transform(whole, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.slice(turns, F.col("n_repeated") + 1, F.size(turns)).alias("turns"),
                          F.concat_ws("", masked).alias("loss_text"), F.length("formatted").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained texts, read back from
    the formatted windows.  One conversation has to fit into a row."""
    text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    part = F.struct("window", F.concat_ws("", text).alias("text"), "loss_text")
    joined = lambda name: F.concat_ws("", F.transform("parts", lambda p: p[name]))
    return (read_windows(format_windows(turns))
            .groupBy("conv_id").agg(F.sum(F.size("turns")).alias("n_turns"),
                                    F.sum("formatted_chars").cast("long").alias("formatted_chars"),
                                    F.array_sort(F.collect_list(part)).alias("parts"))
            .select("conv_id", "n_turns", F.sha2(joined("text"), 256).alias("turns_sha256"),
                    F.length(joined("loss_text")).cast("long").alias("loss_chars"),
                    F.sha2(joined("loss_text"), 256).alias("loss_sha256"), "formatted_chars"))
