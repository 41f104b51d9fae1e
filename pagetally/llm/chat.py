r"""Chat transcripts as training windows within a token budget.

A conversation's turns become text like ``<turn user>\nHello</turn>\n``. Running
sums of turn tokens cut it into windows at turn boundaries. Every window starts
with the conversation's system turn and a limited stretch of the turns before
it; only the assistant turns that are new in a window are trained on, so each is
a target once. ``\``, ``<`` and ``>`` inside texts and roles are escaped with a
backslash: no text can imitate a marker, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
#: Tokens counted for a turn's markers.
MARKERS = 4


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column) -> Column:
    """Words, numbers and single marks: an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]++|\p{N}++|[^\s\p{L}\p{M}\p{N}]"))


def placed_turns(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with their number n, first token, and the span that they are new in.

    A span holds turns that lie wholly inside one stretch of ``room`` tokens; a
    turn across the border of two stretches is a span of its own. So no span is
    longer than ``room``, unless a single turn is. ``left`` is what the system
    turn leaves of the budget; ``room`` leaves some of it to history, half at most.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", (token_count(F.col("text")) + MARKERS).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = turns.withColumn("n", F.row_number().over(in_order))
    lead = (F.col("n") == 1) & (F.col("role") == "system")
    upto = F.sum(F.when(lead, 0).otherwise(F.col("tokens"))).over(Window.partitionBy("conv_id").orderBy("n"))
    system = F.first(F.when(lead, F.col("tokens")).otherwise(0)).over(Window.partitionBy("conv_id").orderBy("n"))
    turns = turns.withColumn("lead", lead).withColumn("upto", upto).withColumn("left", F.lit(budget) - system)
    turns = turns.withColumn("room", F.greatest(F.col("left") - history, F.ceil(F.col("left") / 2), F.lit(1)))
    start = F.when(F.col("lead"), 0).otherwise(F.col("upto") - F.col("tokens"))
    stretch = F.floor(start / F.col("room"))
    across = (F.floor((F.col("upto") - 1) / F.col("room")) > stretch).cast("long")
    return turns.select("conv_id", "n", "role", "text", "lead", "left", "room", "tokens", start.alias("start"), F.when(~F.col("lead"), 2 * stretch + across).alias("span"))


def training_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations: conv_id, span, text, turns.

    ``conversations`` has conv_id, turn, role and text; rows are ordered by turn
    (null last), ties by role and text, and repeated rows are turns like others.
    Null roles and texts count as empty. ``turns`` lists, for each turn in the
    window, its number n, where its role and text stand (from 1, in characters),
    whether it is repeated from an earlier window, and whether it is a target of
    training. Windows keep to ``budget`` tokens as ``token_count`` counts them:
    history is shortened first, then the stretch of new turns. Only a turn that
    exceeds the budget, alone or with the system turn, makes a longer window.
    Other columns are ignored.
    """
    turns = placed_turns(conversations, budget, history)
    new, leads = turns.where("not lead"), turns.where("lead")
    spans = new.groupBy("conv_id", "span").agg(F.min("start").alias("begins"), F.first(F.col("left")).alias("free"), F.sum("tokens").alias("new_tokens"))
    # A turn can be history only for spans that begin within ``history`` tokens of it.
    later = F.sequence(F.col("span") + 1, 2 * F.floor((F.col("start") + history) / F.col("room")) + 1)
    earlier = new.where(2 * F.floor((F.col("start") + history) / F.col("room")) + 1 > F.col("span")).withColumn("span", F.explode(later))
    earlier = earlier.join(spans, ["conv_id", "span"]).where(F.col("begins") - F.col("start") <= F.least(F.lit(history), F.col("free") - F.col("new_tokens")))
    # The system turn is new in the first span; alone in its conversation, it is span 0.
    first = spans.groupBy("conv_id").agg(F.min("span").alias("first"))
    opening = leads.drop("span").join(spans, "conv_id", "left").join(first, "conv_id", "left")
    opening = opening.withColumn("span", F.coalesce("span", F.lit(0))).withColumn("repeated", F.coalesce(F.col("span") > F.col("first"), F.lit(False)))

    columns = ["conv_id", "span", "n", "role", "text", "repeated"]
    rows = new.withColumn("repeated", F.lit(False)).select(columns).union(earlier.withColumn("repeated", F.lit(True)).select(columns)).union(opening.select(columns))
    part = F.struct("n", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), "repeated", ((F.col("role") == "assistant") & ~F.col("repeated")).alias("target"))
    windows = rows.groupBy("conv_id", "span").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def written(p: Column) -> Column:
        return F.concat(F.lit("<turn "), p["role"], F.lit(">\n"), p["text"], F.lit("</turn>\n"))

    def marked(p: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0), lambda total, q: total + F.length(written(q)))
        role_at = before + len("<turn ") + 1
        text_at = role_at + F.length(p["role"]) + len(">\n")
        return F.struct(
            p["n"].alias("n"), role_at.alias("role_at"), F.length(p["role"]).alias("role_chars"), text_at.alias("text_at"), F.length(p["text"]).alias("text_chars"), p["repeated"].alias("repeated"), p["target"].alias("target")
        )

    return windows.select("conv_id", "span", F.array_join(F.transform("parts", written), "").alias("text"), F.transform("parts", marked).alias("turns"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows say, one row per conversation, for comparison with the source.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of all target texts in order, unescaped), and
    formatted_chars over all windows. A digest needs a conversation's text in
    one row.
    """
    turns = windows.select("conv_id", "text", F.explode("turns").alias("t")).where("not t.repeated")
    role = unescaped(F.substring("text", F.col("t.role_at"), F.col("t.role_chars")))
    text = unescaped(F.substring("text", F.col("t.text_at"), F.col("t.text_chars")))
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("t.n").alias("n"), role.alias("role"), text.alias("text"), F.col("t.target").alias("target")))).alias("turns"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    digests = said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256")
    )
    return digests.join(windows.groupBy("conv_id").agg(F.sum(F.length("text")).cast("long").alias("formatted_chars")), "conv_id")
