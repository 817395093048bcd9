"""Chat transcripts for training, without snapshots that a longer log repeats.

Method: cumulative-snapshot collapse. Chat services log a conversation anew after each
turn, so most logged conversations are prefixes of longer ones. Rolling hashes give every
prefix of every conversation a name; a conversation whose whole name is the prefix of a
longer one is left out by an anti-join, and what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.llm.tables import new_run, stored
from tarpit.sources.tables import read_table

#: Turns in one group while turns are numbered.
BLOCK_TURNS = 512


def longest_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    before: str = "<|{role}|>\n",
    after: str = "\n<|end|>\n",
    mark: str = "<|",
    part_turns: int | None = None,
) -> DataFrame:
    """``(conversation, part, n_turns, snapshots, text)`` for each conversation that no other extends.

    Turns are put in order of their number, role and text; a repeated row counts once.
    Of equal conversations the smallest id stays, and ``snapshots`` counts them.
    A conversation is one row, with part 0, unless ``part_turns`` limits the turns in a row.
    ``mark`` begins what sets turns apart. Inside a role or text a space is put after its first
    character, so that no message can pass for several turns.

    A null id is a conversation of its own, a null turn number comes first, and a null
    role or text is rendered as nothing. An empty table gives an empty result.
    """
    folder = new_run(turns, "chat")
    plain = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
        F.struct(F.floor(F.col(turn_col) / BLOCK_TURNS).alias("no")).alias("block"),
        F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
    ).distinct()
    in_block = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text")
    local = stored(plain.withColumn("rank", F.row_number().over(in_block)), folder, "ranked")
    numbered = local.join(_before(local.groupBy("conversation", "block").agg(F.count("*").alias("n")), F.sum("n"), "earlier"), ["conversation", "block"])
    numbered = stored(numbered.withColumn("no", F.col("earlier") + F.col("rank")).drop("rank", "earlier"), folder, "numbered")

    content = [F.col("no"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    named = numbered.select("conversation", "block", "no", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    whole = named.groupBy("conversation").agg(
        F.count("*").alias("n_turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    blocks = named.groupBy("conversation", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = _before(blocks, F.bit_xor("a"), "before_a").join(_before(blocks, F.bit_xor("b"), "before_b"), ["conversation", "block"])
    so_far = Window.partitionBy("conversation", "block").orderBy("no")
    prefixes = (
        named.join(earlier, ["conversation", "block"])
        .join(whole.select("conversation", "n_turns"), "conversation")
        .select(
            "no",
            "n_turns",
            F.col("before_a").bitwiseXOR(F.bit_xor("a").over(so_far)).alias("a"),
            F.col("before_b").bitwiseXOR(F.bit_xor("b").over(so_far)).alias("b"),
        )
        .where("no < n_turns")
        .select(F.col("no").alias("n_turns"), "a", "b")
        .distinct()
    )
    distinct = whole.groupBy("n_turns", "a", "b").agg(F.min("conversation").alias("conversation"), F.count("*").alias("snapshots"))
    kept = stored(distinct.join(prefixes, ["n_turns", "a", "b"], "left_anti").select("conversation", "n_turns", "snapshots"), folder, "kept")

    part = F.floor((F.col("no") - 1) / part_turns).cast("int") if part_turns else F.lit(0)
    return (
        numbered.join(kept, "conversation")
        .groupBy("conversation", "n_turns", "snapshots", part.alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("no", _rendered(before, after, mark).alias("text")))).alias("turns"))
        .select(F.col("conversation.id").alias("conversation"), "part", "n_turns", "snapshots", F.array_join("turns.text", "").alias("text"))
    )


def _before(blocks: DataFrame, total: Column, name: str) -> DataFrame:
    """A running total over the earlier blocks of each conversation."""
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("conversation", "block", F.coalesce(total.over(earlier), F.lit(0)).alias(name))


def _rendered(before: str, after: str, mark: str) -> Column:
    def plain(name: str) -> Column:
        value = F.coalesce(name, F.lit(""))
        return F.replace(value, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}")) if mark else value

    head, _, tail = before.partition("{role}")
    return F.concat(F.lit(head), plain("role"), F.lit(tail), plain("text"), F.lit(after))


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The logged conversations as training text, each in its longest form only."""
    return longest_conversations(read_table(spark, sf_dir, "conversations")).withColumnRenamed("conversation", "conv_id")
