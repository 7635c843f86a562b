"""Rendering logged conversations as training text, without their earlier snapshots.

Chat systems log a conversation anew after every turn, so most logged
conversations are the beginning of a longer one. Running hashes over the turns
identify every beginning; an anti-join drops the conversations that equal a
beginning of another before any text is rendered. Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>"


def _running(hashes: Column, order: Window) -> Column:
    """Combined hash of all turns so far; each turn's hash includes its place."""
    return F.bit_xor(hashes).over(order)


def maximal_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """Ids and numbers of turns of the conversations that no longer conversation begins with.

    Of equal conversations the one with the smallest id stays. Rows that repeat
    a turn exactly count once; different rows with one turn number are all kept,
    ordered by hash. Null roles and texts are values like any other. Rows
    without a conversation id are ignored.
    """
    content = F.struct(F.col(role), F.col(text), F.col(role).isNull(), F.col(text).isNull())
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.xxhash64(content).alias("a"),
        F.xxhash64(F.lit("second"), content).alias("b")).distinct()
    order = Window.partitionBy("id").orderBy("turn", "a", "b")
    placed = rows.withColumn("n", F.row_number().over(order)).withColumn("last", F.lead(F.lit(1)).over(order).isNull())
    begun = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select(
        "id", "n", "last", _running(F.xxhash64("n", "a", "b"), begun).alias("x"), _running(F.xxhash64("b", "n", "a"), begun).alias("y"))
    whole = prefixes.where("last").groupBy("n", "x", "y").agg(F.min("id").alias("id"))
    parts = prefixes.where("NOT last").select("n", "x", "y").distinct()
    return whole.join(parts, ["n", "x", "y"], "left_anti").select(F.col("id").alias(conversation), F.col("n").alias("n_turns"))


def render_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per maximal conversation: its id, n_turns and the rendered text.

    Every turn becomes `<|turn|>role`, a line break, its text and `<|end|>`. A
    `<|` inside a text or role is written `< |`, so that no text can pose as a
    turn. Null roles are `unknown`, null texts empty.
    """
    kept = maximal_conversations(turns, conversation, turn, role, text)

    def safe(column: str, missing: str) -> Column:
        return F.replace(F.coalesce(F.col(column), F.lit(missing)), F.lit("<|"), F.lit("< |"))

    content = F.struct(F.col(role), F.col(text), F.col(role).isNull(), F.col(text).isNull())
    line = F.concat(F.lit(TURN_START), safe(role, "unknown"), F.lit("\n"), safe(text, ""), F.lit(TURN_END + "\n"))
    rows = turns.join(kept, conversation).select(
        F.col(conversation).alias("id"), "n_turns",
        F.struct(F.col(turn).alias("turn"), F.xxhash64(content).alias("a"), F.xxhash64(F.lit("second"), content).alias("b"), line.alias("line")).alias("row"))
    return rows.groupBy("id").agg(F.first("n_turns").alias("n_turns"), F.array_sort(F.collect_set("row")).alias("rows")).select(
        F.col("id").alias(conversation), "n_turns", F.array_join(F.col("rows.line"), "").alias("text"))
