"""Render dialogues as ChatML from each participant's perspective, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    ifnull,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from hushgate.operators.joins import skew_aware_join
from hushgate.sources.workspace import IterationTable, materialize

# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Appending copies the array, so the spans of a long dialogue are accumulated in blocks of this many turns.
_TURNS_PER_BLOCK = 256


def render_dialogue_perspectives(
    turns_df: DataFrame,
    speaker: str = "speaker",
    system_speaker: str = "system",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each full dialogue (`conv_id`, `turn`, the `speaker` column, `text`) once per participant.

    That participant's turns get the role `assistant`; other turns get the role `user` with the speaker's name.
    Turns by `system_speaker`, who does not count as a participant, get the role `system`. The output columns are:

    - `conv_id`, `perspective` (the participant), `part` and `n_turns`;
    - `text`: the turns in ChatML. `<|` in a text or name is escaped as `< |` to prevent special token injection;
    - `loss_mask`: the characters to train on, as zero-based, half-open spans from `start` to `end`. They cover the
      participant's texts, including the end tokens.

    By default, a dialogue of any length is a single part, numbered 0. For dialogues too long for one row,
    `turns_per_part` splits each rendering into parts of that many turns. Every participant gets every part, including
    those in which they have no turns, so joining their parts with newlines reproduces the full text.

    Turns are ordered by turn number, speaker and text, nulls first, and deduplicated on all four columns. A null text
    is treated as empty. A null speaker is rendered as a user named `unknown` and is not a participant. A dialogue
    without participants produces no rows. A null `conv_id` is treated like any other id. Other columns are ignored.
    """
    turn_struct = struct(
        "turn",
        col(speaker).cast("string").alias("speaker"),
        ifnull("text", lit("")).alias("text"),
    )
    perspectives_df = _explode_perspectives(
        turns_df.select("conv_id", turn_struct.alias("spoken")),
        system_speaker,
        turns_per_part,
    )
    rendered_df = perspectives_df.withColumn(
        "turns", transform("turns", lambda turn: _render_turn(turn, system_speaker))
    )
    return rendered_df.select(
        "conv_id",
        "perspective",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: concat(turn.header, turn.body)), "\n"
        ).alias("text"),
        _loss_mask(col("turns")).alias("loss_mask"),
    )


def _explode_perspectives(
    turns_df: DataFrame, system_speaker: str, turns_per_part: int | None
) -> DataFrame:
    """Collect the sorted `turns` of each `part`, with one row per dialogue participant (`perspective`)."""
    sorted_turns = sort_array(collect_set("spoken")).alias("turns")
    if turns_per_part is None:
        dialogues_df = (
            turns_df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumn("part", lit(0).cast("long"))
        )
        participants = array_remove(
            array_compact(array_distinct(col("turns").speaker)), system_speaker
        )
        return dialogues_df.withColumn("perspective", explode(participants))
    parts_df = (
        _with_part_number(turns_df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    speakers_df = turns_df.select(
        struct("conv_id").alias("dialogue"), col("spoken.speaker").alias("perspective")
    )
    participants = speakers_df.filter(col("perspective") != system_speaker).distinct()
    return skew_aware_join(
        parts_df.withColumn("dialogue", struct("conv_id")),
        participants,
        ["dialogue"],
        "inner",
    )


def _with_part_number(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part` number. Only dialogues longer than `turns_per_part` need to be ranked."""
    turn_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = IterationTable(
        turn_counts_df.filter(col("count") > turns_per_part).select("long_id"),
        count=count("*"),
    )
    first_part = lit(0).cast("long")
    if not long_ids.totals["count"]:
        return turns_df.withColumn("part", first_part)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    ranked_df = _with_turn_rank(
        turns_df.join(long_ids.rows, is_long, "left_semi").distinct()
    )
    split_df = ranked_df.select(
        "conv_id", "spoken", floor(col("rank") / turns_per_part).alias("part")
    )
    return (
        turns_df.join(long_ids.rows, is_long, "left_anti")
        .withColumn("part", first_part)
        .unionByName(split_df)
    )


def _with_turn_rank(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based `rank` in its dialogue: its rank in a range partition plus that partition's offset."""
    partitioned_df = materialize(
        turns_df.repartitionByRange("conv_id", "spoken").withColumn(
            "range", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("stretch", struct("conv_id", "range"))
    running_total = F.sum("count").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch.range")
    )
    offsets_df = (
        partitioned_df.groupBy("stretch")
        .count()
        .select("stretch", (running_total - col("count")).alias("earlier"))
    )
    local_rank = row_number().over(Window.partitionBy("stretch").orderBy("spoken")) - 1
    return partitioned_df.join(offsets_df, "stretch").withColumn(
        "rank", col("earlier") + local_rank
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def _render_turn(turn: Column, system_speaker: str) -> Column:
    """Render a turn for the row's `perspective` as a struct of header, body and a flag for assistant turns."""
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    name = regexp_replace(
        _escape_special_tokens(ifnull(turn.speaker, lit(UNKNOWN_SPEAKER))), r"\R", " "
    )
    role = when(is_assistant, "assistant").when(
        turn.speaker == system_speaker, "system"
    )
    header = concat(
        lit(TURN_START), role.otherwise(concat(lit("user name="), name)), lit("\n")
    )
    body = concat(_escape_special_tokens(turn.text), lit(TURN_END))
    return struct(header.alias("header"), body.alias("body"), is_assistant.alias("own"))


def _loss_mask(turns: Column) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc.position + length(turn.header)
        end = start + length(turn.body)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("position"),
            when(turn.own, extended_spans).otherwise(acc.spans).alias("spans"),
        )

    def initial_state(position: Column) -> Column:
        empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
        return struct(position.alias("position"), empty_spans.alias("spans"))

    def accumulate_block(acc: Column, block_start: Column) -> Column:
        def merge_block(block: Column) -> Column:
            return struct(
                block.position.alias("position"),
                concat(acc.spans, block.spans).alias("spans"),
            )

        return aggregate(
            F.slice(turns, block_start, _TURNS_PER_BLOCK),
            initial_state(acc.position),
            accumulate_turn,
            merge_block,
        )

    block_starts = sequence(lit(1), size(turns), lit(_TURNS_PER_BLOCK))
    return aggregate(
        block_starts,
        initial_state(lit(0).cast("long")),
        accumulate_block,
        lambda acc: acc.spans,
    )
