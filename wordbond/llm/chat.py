"""Chat formatting: one marked-up text for each conversation, with a loss mask, and its way back.

Template, for each run of turns by one role::

    <s>ROLE[INST]TEXT[/INST]TEXT</s>

``[/INST]`` stands between adjacent turns of the same role, which share one block. A
control string inside a role or text gets a tilde after its first character (and one more
where it has some already), so the markers are always the template's own and taking one
tilde away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.columns import table

BLOCK, HEADER_END, NEXT_TURN, BLOCK_END = "<s>", "[INST]", "[/INST]", "</s>"
_REST = r"(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]~*){_REST}", "$1~$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]~*)~{_REST}", "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``segments`` (structs of ``text`` and ``loss``) and ``formatted``, the segments' texts joined.

    Turns are ordered by ``turn``, then role and text, so ties and repeated rows have a
    fixed place; a null ``turn`` comes first. Null roles and texts count as empty. Segments
    under the loss mask hold the texts of ``trained_role`` and nothing else. Rows with a
    null ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    same = lambda i: F.get("turns", i)["role"] == F.get("turns", i - 1)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | ~same(i))
    blocks = F.transform("starts", lambda at, k: F.slice("turns", at + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - at))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def segments(block: Column) -> Column:
        role = F.get(block, 0)["role"]
        texts = F.transform(block, lambda t, i: F.array(plain(F.when(i > 0, F.lit(NEXT_TURN)).otherwise(F.lit(""))), F.struct(escape(t["text"]).alias("text"), (role == trained_role).alias("loss"))))
        return F.concat(F.array(plain(F.concat(F.lit(BLOCK), escape(role), F.lit(HEADER_END)))), F.flatten(texts), F.array(plain(F.lit(BLOCK_END))))

    merged = sorted_turns.withColumn("starts", starts).withColumn("blocks", blocks)
    made = merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
    return made.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of ``role`` and ``text``."""
    blocks = F.array_remove(F.split(formatted, BLOCK, -1), "")  # only what precedes the first block is empty

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, HEADER_END, 1))
        texts = F.split(F.replace(F.substring_index(block, HEADER_END, -1), F.lit(BLOCK_END), F.lit("")), r"\[/INST\]", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text and loss mask."""
    made = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learnt"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
