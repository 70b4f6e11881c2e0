"""Logged conversations, reduced to their longest state and written in a chat format.

Chat logs often store a conversation again after each turn, so most logged conversations are
the beginning of a longer one. Every turn gets a hash of itself and its number, and the running
combination of these hashes identifies the conversation up to that turn. A conversation whose
final hash is also the hash of a shorter stretch of another is dropped by an anti-join; of
equal conversations the one with the smallest id stays.

The running hashes are computed in stretches of turns, so a very long conversation is spread
over many tasks. Nothing gathers a whole conversation: the result has a row per message.

Rows without a conversation id belong to none and are left out. A repeated row counts once. A
null turn number comes before all others; messages of the same turn are in order of role and
text. A null role or text is written as an empty one, but does not equal it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.llm.tables import read_table, settled

CONVERSATIONS = "conversations"
STRETCH_TURNS = 256
_HASHES = ["hash_a", "hash_b"]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per conversation and turn: a hash of all its turns so far, and whether it is the last."""
    told = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"})
    hashes = [F.xxhash64(told), F.xxhash64(F.lit("b"), told)]
    each = turns.groupBy("conv_id", "turn").agg(
        *(F.bit_xor(h).alias(name) for h, name in zip(hashes, _HASHES)))
    each = each.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-1)))
    sums = each.groupBy("conv_id", "stretch").agg(
        *(F.bit_xor(name).alias(name) for name in _HASHES), F.max("turn").alias("last_turn"))
    order = Window.partitionBy("conv_id").orderBy("stretch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    sums = sums.select(
        F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"),
        *(F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"_{name}") for name in _HASHES),
        F.max("last_turn").over(whole).alias("_last"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn")
    running = each.select("conv_id", "turn", "stretch",
                          *(F.bit_xor(name).over(inside).alias(name) for name in _HASHES))
    joined = running.join(sums, (F.col("conv_id") == F.col("_conv"))
                          & (F.col("stretch") == F.col("_stretch")))
    return joined.select(
        "conv_id", "turn", *(F.col(n).bitwiseXOR(F.col(f"_{n}")).alias(n) for n in _HASHES),
        F.col("turn").eqNullSafe(F.col("_last")).alias("is_last"))


def longest_states(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that are not the beginning, or a copy, of another."""
    prefixes = settled(prefix_hashes(turns))
    whole = prefixes.where("is_last").groupBy(*_HASHES).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("not is_last").select(*_HASHES).distinct()
    return whole.join(continued, _HASHES, "left_anti").select("conv_id")


def chat_message(role: Column, text: Column) -> Column:
    """One message between its start and end marks."""
    empty = F.lit("")
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, empty), F.lit("\n"),
                    F.coalesce(text, empty), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """The messages of the longest states: ``rendered`` is each one in chat format.

    Joined in order of ``turn``, ``role`` and ``text``, they are the formatted conversation.
    """
    known = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    return known.join(longest_states(known), "conv_id", "left_semi").select(
        "conv_id", "turn", "role", "text", chat_message(F.col("role"), F.col("text"))
        .alias("rendered"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's conversations in chat format, without those that another one continues."""
    return format_conversations(read_table(spark, folder, CONVERSATIONS))
