"""Conversations as training windows of a token budget, in a chat template.

Running token sums cut a conversation into spans of whole turns.  Each span becomes
one window: the system turn, some of the turns before the span, and the span itself.
Only assistant texts of the span are under the loss, so a repeated turn is never
learned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Turn numbers are summed in blocks of so many, so that one huge conversation spreads over many tasks.
BLOCK_TURNS = 256
#: Tokens that the template itself adds to a turn, at most.
TEMPLATE_TOKENS = 8
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string of common chat templates is left; `unescape` restores it."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, r"(<|\[)(?=\||/?s>|/?INST\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: one for four ASCII characters, and one for each Chinese or Japanese character.

    Letters of two bytes, as in Greek or Russian, count five eighths of a token.
    """
    return F.ceil((3 * F.octet_length(text) - F.length(text)) / 8)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of all conversations: conv_id, window, text, loss, repeated, n_tokens.

    turns has conv_id, turn, role and text; other columns are ignored.  Turns are ordered by turn, then role and
    text, and repeated rows stay.  A null role or text is empty; rows without a conv_id form one conversation.

    text is the formatted window.  loss lists the parts under the loss as (start, end) in characters, end
    exclusive.  repeated is the number of turns at the beginning that only give context.  A span takes new turns up
    to half the budget and is closed by the turn that passes it, so a window keeps to `budget` unless that turn is longer than the other half.
    Tokens are estimated, see `estimated_tokens`.
    """
    turns = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", estimated_tokens(F.col("text")) + TEMPLATE_TOKENS).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    # Running sums inside a block, plus the sums of the blocks before it.
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("n"), F.min(F.when(F.col("role") == "system", F.struct("turn", "text", "tokens"))).alias("system"))
    over = Window.partitionBy("conv_id")
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), (F.sum("n").over(over.orderBy("block")) - F.col("n")).alias("before"), F.min("system").over(over).alias("system"))
    placed = (turns.withColumn("upto", F.sum("tokens").over(inside)).withColumn("place", F.row_number().over(inside))
              .join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
              .withColumn("begin", F.col("before") + F.col("upto") - F.col("tokens"))
              .withColumn("room", F.greatest(F.lit(1), F.lit(budget) - F.coalesce("system.tokens", F.lit(0))))
              .withColumn("window", F.floor(F.col("begin") / F.greatest(F.lit(1), F.floor(F.col("room") / 2)))))
    spans = placed.groupBy("conv_id", "window").agg(F.min("begin").alias("begin"), F.sum("tokens").alias("n"), F.first("room").alias("room"))
    after = Window.partitionBy("conv_id").orderBy("window")
    spans = spans.select(F.col("conv_id").alias("sc"), F.col("window").alias("sw"), F.lead("window").over(after).alias("next"),
                         (F.lead("begin").over(after) - F.least(F.lit(history), F.lead("room").over(after) - F.lead("n").over(after))).alias("history_from"))
    is_system = (F.col("role") == "system") & (F.col("turn") == F.col("system.turn")) & (F.col("text") == F.col("system.text"))
    # Each turn is new in its own window; the last ones return as history of the next.
    again = F.col("next").isNotNull() & (F.col("begin") >= F.col("history_from")) & ~F.coalesce(is_system, F.lit(False))
    copies = F.filter(F.array(F.struct(F.col("window").alias("window"), F.lit(2).alias("part")), F.when(again, F.struct(F.col("next").alias("window"), F.lit(1).alias("part")))), lambda x: x.isNotNull())
    shown = placed.join(spans, F.col("conv_id").eqNullSafe(F.col("sc")) & (F.col("window") == F.col("sw"))).select("conv_id", F.explode(copies).alias("copy"), "turn", "block", "place", "role", "text", "tokens")
    shown = shown.select("conv_id", "copy.window", "copy.part", "block", "place", "role", "text", "tokens")
    # The system turn opens every window but the one that it's new in.
    opened = placed.select("conv_id", "window", "system", is_system.alias("own")).groupBy("conv_id", "window").agg(F.first("system").alias("system"), F.max(F.coalesce("own", F.lit(False))).alias("own"))
    system = opened.where("system IS NOT NULL AND NOT own").select(
        "conv_id", "window", F.lit(0).alias("part"), F.lit(0).cast("long").alias("block"), F.lit(0).alias("place"), F.lit("system").alias("role"), "system.text", "system.tokens")
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    rows = shown.union(system).withColumn("head", F.length(head)).withColumn("piece", F.concat(head, escape(F.col("text")), F.lit(TURN_END)))
    upto = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "window").orderBy("part", "block", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("end", upto - len(TURN_END)).withColumn("start", upto - F.length("piece") + F.col("head"))
    learned = (F.col("part") == 2) & (F.col("role") == "assistant")
    return rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("part", "block", "place", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(learned, F.struct("start", "end")))).alias("loss"),
        F.sum((F.col("part") < 2).cast("int")).alias("repeated"), F.sum("tokens").alias("n_tokens"),
    ).select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "loss", "repeated", "n_tokens")


def read_turns(windows: DataFrame) -> DataFrame:
    """Read windows back: their columns with turns, the (role, text) of each new turn, and learned, the texts under the loss."""
    parts = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(parts, F.col("repeated") + 1, F.greatest(F.lit(0), F.size(parts) - 1 - F.col("repeated")))
    turns = F.transform(new, lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substring(piece, F.lit(len(TURN_START) + 1), F.length(piece)), "\n", 1)).alias("role"),
        unescape(F.substring(piece, F.instr(piece, F.lit("\n")) + 1, F.length(piece))).alias("text")))
    return windows.withColumn("turns", turns).withColumn("learned", F.transform("loss", lambda x: unescape(F.substring("text", x["start"].cast("int") + 1, (x["end"] - x["start"]).cast("int")))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its windows, to compare with the source.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars and loss_sha256
    (characters and digest of all texts under the loss, in order), formatted_chars.  A digest needs its
    conversation's whole text in one row, so one conversation must stay below 2 GB.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_turns(windows).select("conv_id", "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("learned", "").alias("learned"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("all"), F.sum("chars").cast("long").alias("formatted_chars"))
    learned = F.array_join("all.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("all.said", "").cast("binary"), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
