"""Format conversations as prefix-target examples: one per assistant turn, with the loss applied only to that reply.

A turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside roles and texts are escaped
with a backslash after their first character. Those that already have backslashes there get one more, so escaping is
losslessly reversible and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.rows import text_or_empty
from clicktrail.partitioning import repartition_for_fanout
from clicktrail.sources.scratch import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

# This template's delimiters, plus those of other common templates that a tokenizer may treat as special tokens.
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

# Approximate number of examples per task when expanding a conversation.
_EXAMPLES_PER_TASK = 32


def _escape_pattern(backslash: str) -> str:
    """Build a regex that matches the first character of a control string, whether escaped or not."""
    return "|".join(
        rf"\Q{token[0]}\E(?={backslash}\\*+\Q{token[1:]}\E)"
        for token in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Escape every control string in ``text``."""
    return F.regexp_replace(text, _escape_pattern(""), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return F.regexp_replace(text, "(" + _escape_pattern(r"\\") + r")\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(ROLE_END), F.lit(part)) for part in (1, 2)
        )
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
        ),
        parse_turn,
    )


def loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            F.col("text"),
            F.col("loss_start") + 1,
            F.col("loss_end") - F.col("loss_start"),
        )
    )


def _format_turns_with_offsets(turns: DataFrame, target_role: str) -> DataFrame:
    """Return each turn as ``formatted`` text, with its sequence number and end offset within the conversation."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    turns = turns.withColumn("body", escape(F.col("text"))).withColumn(
        "formatted",
        F.concat(
            F.lit(TURN_START),
            escape(F.col("role")),
            F.lit(ROLE_END),
            "body",
            F.lit(TURN_END),
        ),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "formatted",
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("formatted")).over(cumulative_window).alias("end"),
        F.when(F.col("role") == target_role, F.length("body")).alias("reply_chars"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )


def build_prefix_target_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` is the conversation up to and including that reply, ``n_turns`` turns in total. The loss mask
    is the zero-based character range ``[loss_start, loss_end)``, which covers the reply without its delimiters.
    ``is_last`` flags an example that contains the whole conversation. With ``keep_unanswered``, a conversation that
    does not end with a reply also produces such an example, with an empty mask and ``has_target`` set to false.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and
    empty input produces empty output. A conversation must fit in a single row, as its last example does; the
    examples of a long conversation are generated across multiple tasks.
    """
    formatted_turns = materialize(
        _format_turns_with_offsets(turns, target_role), bucket_by="conv_id"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    transcripts = formatted_turns.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript")
    )

    has_target = F.col("reply_chars").isNotNull()
    example_offsets = (
        formatted_turns.filter(has_target | (F.col("is_last") & keep_unanswered))
        .groupBy(
            "conv_id",
            F.floor(F.col("n_turns") / (2 * _EXAMPLES_PER_TASK)).alias("part"),
        )
        .agg(
            F.collect_list(F.struct("n_turns", "end", "reply_chars", "is_last")).alias(
                "cuts"
            )
        )
    )
    loss_end = F.col("end") - len(TURN_END)
    return (
        repartition_for_fanout(
            transcripts.join(example_offsets, "conv_id"), "conv_id", "part"
        )
        .select("conv_id", "transcript", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", F.col("end").cast("int")).alias("text"),
            (loss_end - F.coalesce("reply_chars", F.lit(0))).alias("loss_start"),
            loss_end.alias("loss_end"),
            has_target.alias("has_target"),
            "is_last",
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation audit checksums by parsing examples built with ``keep_unanswered``.

    ``turns_sha256`` hashes role, newline, text, newline for all ``n_turns`` turns. ``loss_sha256`` and ``loss_chars``
    cover the text within the loss masks in turn order, and ``formatted_chars`` is the total length of all examples.

    A conversation with no reply gets the digest of the empty string, and texts are never truncated. Duplicate examples
    affect everything except the turn count and hash. Other columns are ignored, and empty input produces empty output.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    parsed = examples.select(
        "conv_id",
        "n_turns",
        turns.alias("turns"),
        loss_text().alias("reply"),
        F.length("text").alias("chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.array_join(
        F.sort_array(F.collect_list(F.struct("n_turns", "reply")))["reply"], ""
    )
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
