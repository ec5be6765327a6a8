"""Format chosen and rejected conversations as a shared prompt and two loss-masked completions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role`, role, `after_role`, text and `after_text`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = transform(
            turns,
            lambda turn: concat(self._header(turn), turn["text"], lit(self.after_text)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the spans of `trained_role` text in the rendered string, including end markers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.after_text)
            span = struct(start.alias("start"), end.alias("end"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(end.alias("end"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("end"), empty_spans.alias("spans"))
        return aggregate(turns, initial, accumulate_spans)["spans"]


def explode_turns(pairs: DataFrame) -> DataFrame:
    """Explode each `pair_id`'s `chosen` and `rejected` (role, text) arrays to one row per turn."""
    return (
        pairs.select("pair_id", *SIDES)
        .unpivot("pair_id", list(SIDES), "side", "messages")
        .select("pair_id", "side", posexplode("messages").alias("turn", "message"))
        .select("pair_id", "side", "turn", "message.role", "message.text")
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect both sides' sorted turns per chunk and compute the length of their common prefix."""
    turn_number = coalesce(col("turn").cast("bigint"), lit(-(2**63)))
    turn = struct(
        turn_number.alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    # Keep this join key non-nullable. Otherwise a later join would add a null filter to only one
    # branch of the plan, preventing exchange reuse and shuffling the chunks twice.
    part = expr(f"coalesce(greatest(turn, 0) DIV {turns_per_part:d}, 0)").alias("part")
    matches = zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    return (
        turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES))
        .groupBy("pair_id", part)
        .agg(
            *(
                sort_array(collect_set(when(turns.side == s, turn))).alias(s)
                for s in SIDES
            )
        )
        .withColumn(
            "common",
            array_position(array_append(matches, False), False).cast("int") - 1,
        )
    )


def _compute_chunk_metadata(chunks: DataFrame) -> DataFrame:
    """Return each chunk's prompt turn count and pair status, without any text columns."""
    pair_window = Window.partitionBy("pair_id")
    first_divergent_part = expr(
        "min(if(common < greatest(n_chosen, n_rejected), part, NULL))"
    ).over(pair_window)
    n_prompt, n_chosen, n_rejected = (
        F.sum(name).over(pair_window)
        for name in ("n_prompt_turns", "n_chosen", "n_rejected")
    )
    status = (
        when(greatest(n_chosen, n_rejected) == n_prompt, "identical")
        .when(least(n_chosen, n_rejected) == n_prompt, "empty_completion")
        .when(n_prompt == 0, "empty_prompt")
        .otherwise("ok")
    )
    return (
        chunks.select(
            "pair_id", "part", "common", *(size(s).alias(f"n_{s}") for s in SIDES)
        )
        .withColumn("fork", first_divergent_part)
        .withColumn("n_prompt_turns", expr("if(part > fork, 0, common)"))
        .select("pair_id", "part", "n_prompt_turns", status.alias("status"))
    )


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Render each pair's common prefix of turns as `prompt`, and the rest as completions.

    `turns` has `pair_id`, `side` (chosen or rejected), `turn`, `role` and `text`; other columns are
    ignored. Turns are compared by number, role and text. `prompt` followed by `chosen` is the full
    chosen conversation, and `chosen_mask` lists the spans of `chosen` that contribute to the loss,
    as zero-based, end-exclusive character offsets; likewise for `rejected`. `status` is `ok`,
    `identical`, `empty_completion` (one side is a prefix of the other) or `empty_prompt`.

    Each pair has one row per `part`, a chunk of `turns_per_part` turn numbers, so most have only
    part 0. Concatenate a longer pair's parts in order to get its texts; no task holds them all.

    Rows are deduplicated, and turns with the same number are ordered by role and text. Null turn
    numbers sort first, null roles become `unknown` and null texts become empty. Rows with a null
    `pair_id` or invalid `side` are dropped. Runs entirely in Spark SQL and shuffles the text once.
    """
    chunks = _chunk_turns(
        turns.select("pair_id", "side", "turn", "role", "text"), turns_per_part
    )
    n_prompt_turns = col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt_turns + 1, size(side)) for side in SIDES
    }
    return chunks.join(_compute_chunk_metadata(chunks), ["pair_id", "part"]).select(
        "pair_id",
        "part",
        "status",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )
