"""Chat formatting: conversations as training windows of a limited token budget.

Every turn is trained on once.  Prefix sums of the turns' tokens cut a
conversation, only between turns, into windows: a turn belongs to the stretch
of ``room`` tokens in which it ends, and one that begins before its stretch
gets a window of its own if the stretch would otherwise grow too long.  Each
window repeats the system turn and a limited stretch of the turns before it as
context; what is repeated carries no loss.  A turn is never cut, so one longer
than the budget makes a longer window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Turns of one conversation that are laid out together, so that a conversation of
# any length spreads over many tasks.  The last turns of a block are also sent to
# the next one, as history for its first windows.
BLOCK_TURNS = 1024
# Letters, digits and marks that a subword token usually covers.
TOKEN = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
TURN_TOKENS = 5  # markers and role


def escape(text: Column) -> Column:
    """Text without ``<|``: a backslash goes between the two, behind any that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _turn(piece: Column) -> Column:
    return F.concat(F.lit(OPEN), piece["role"], F.lit("\n"), piece["text"], F.lit(CLOSE + "\n"))


def _spans(pieces: Column, skipped: Column) -> Column:
    """Where the assistant texts behind the first ``skipped`` pieces lie in the joined turns."""
    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["role"]) + F.lit(len(OPEN) + 1)
        end = start + F.length(piece["text"])
        counts = (done["n"] >= skipped) & (piece["role"] == "assistant")
        return F.struct(
            (end + F.lit(len(CLOSE) + 1)).alias("at"), (done["n"] + 1).alias("n"),
            F.when(counts, F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))))
            .otherwise(done["spans"]).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, block, window, n_repeated (leading turns that only give
    context), formatted, and loss_spans (start, end in characters of
    ``formatted``, end exclusive): the assistant texts to learn.

    Turns are taken by number, equal or null numbers by role and text, repeated
    rows as often as they occur.  A null text or role is empty; rows with a null
    conv_id form one conversation.  Repeated history may reach into the block of
    turn numbers before, not further.  The system turn is a conversation's first
    turn numbered 0 with role ``system``; later system turns are ordinary ones.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("raw_role"),
                        F.coalesce("text", F.lit("")).alias("raw_text"))
    rows = rows.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(0)).alias("block"),
        F.struct(_escape_role(F.col("raw_role")).alias("role"), escape(F.col("raw_text")).alias("text")).alias("piece"),
        (F.regexp_count("raw_text", F.lit(TOKEN)) + TURN_TOKENS).cast("bigint").alias("tokens"))
    # No more turns than these fit into the history.
    closing = (F.col("turn") >= 0) & (F.col("turn") % BLOCK_TURNS >= BLOCK_TURNS - history // TURN_TOKENS - 1)
    rows = (rows.withColumn("carried", F.explode(F.when(closing, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
            .withColumn("block", F.col("block") + F.col("carried")))
    ordered = Window.partitionBy("conv_id", "block").orderBy("turn", "piece", "nth")
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "piece")))
    # A block's own turns start at 0, those carried over lie before.
    carried = F.sum(F.col("tokens") * F.col("carried")).over(Window.partitionBy("conv_id", "block"))
    is_system = F.coalesce((F.col("turn") == 0) & (F.col("piece.role") == "system") & (F.col("nth") == 1), F.lit(False))
    first = rows.where(is_system & (F.col("block") == 0)).select(
        F.col("conv_id").alias("of"), F.col("piece").alias("system"), F.col("tokens").alias("system_tokens"))
    # The system turn itself is laid out like any other, so that it too occurs once as new.
    laid = (rows.join(first, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("end", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - carried)
            .withColumn("start", F.col("end") - F.col("tokens"))
            .withColumn("room", F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(1)))
            .withColumn("cell", F.floor((F.col("end") - 1) / F.col("room")))
            .withColumn("over", F.col("start") < F.col("cell") * F.col("room"))
            .withColumn("size", F.sum("tokens").over(Window.partitionBy("conv_id", "block", "cell")))
            .withColumn("window", 2 * F.col("cell") + F.when(F.col("over") & (F.col("size") > F.col("room")), 0).otherwise(1))
            .withColumn("before", F.collect_list(F.struct("start", "piece", is_system.alias("is_system"))).over(
                Window.partitionBy("conv_id", "block").orderBy("start").rangeBetween(-history, -1)))
            .where("carried = 0"))
    windows = laid.groupBy("conv_id", "block", "window").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", is_system.alias("is_system")))).alias("new"),
        F.min(F.struct("start", "before")).getField("before").alias("before"), F.first("system").alias("system"))
    context = F.concat(
        F.when(F.col("system").isNull() | F.col("new")[0]["is_system"], F.slice(F.array("system"), 1, 0))
        .otherwise(F.array("system")),
        F.transform(F.filter("before", lambda x: ~x["is_system"]), lambda x: x["piece"]))
    pieces = (windows.withColumn("context", context)
              .withColumn("n_repeated", F.size("context"))
              .withColumn("pieces", F.concat("context", F.transform("new", lambda x: x["piece"]))))
    return pieces.select("conv_id", "block", "window", "n_repeated",
                         F.array_join(F.transform("pieces", _turn), "").alias("formatted"),
                         _spans(F.col("pieces"), F.col("n_repeated")).alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """What ``format_windows`` wrote, parsed from its text: conv_id, block, window, turns, learned.

    ``turns`` are the window's new turns (role, text) and ``learned`` the texts
    under the loss spans, both as they were before escaping.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - F.lit(len(CLOSE) + 2))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))
    parts = F.split("formatted", r"<\|im_start\|>")
    new = F.slice(parts, F.col("n_repeated") + 2, F.size(parts))
    learned = F.transform("loss_spans", lambda x: unescape(
        F.substring(F.col("formatted"), x["start"] + 1, x["end"] - x["start"])))
    return windows.select("conv_id", "block", "window", F.transform(new, turn).alias("turns"), learned.alias("learned"))
