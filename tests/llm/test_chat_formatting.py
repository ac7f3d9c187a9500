"""Tests for rendering dialogues from each speaker's perspective. All speakers and chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hushgate.llm.chat_formatting import render_dialogue_perspectives
from hushgate.llm.queries import dialogue_perspectives
from tests.llm.support import read_sample_rows
from tests.support.sessions import create_session_with_settings
from tests.support.tables import make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, speaker string, text string"


def reference_render(rows, turns_per_part=256):
    dialogues = defaultdict(set)
    row_counts = Counter()
    for conv_id, turn, speaker, text in rows:
        dialogues[conv_id].add((turn, speaker, text or ""))
    for conv_id, turns in dialogues.items():
        sorted_turns = sorted(
            turns, key=lambda turn: [(value is not None, value) for value in turn]
        )
        for start in range(0, len(sorted_turns), turns_per_part):
            part = sorted_turns[start : start + turns_per_part]
            for perspective in {speaker for _, speaker, _ in sorted_turns} - {
                None,
                "system",
            }:
                transcript, loss_mask = "", []
                for _, speaker, text in part:
                    name = "unknown" if speaker is None else speaker.replace("\n", " ")
                    role = {perspective: "assistant", "system": "system"}.get(
                        speaker, f"user name={name}"
                    )
                    transcript += f"<|im_start|>{role}\n"
                    body = text.replace("<|", "< |") + "<|im_end|>"
                    loss_mask += [(len(transcript), len(transcript) + len(body))] * (
                        speaker == perspective
                    )
                    transcript += body + "\n"
                row_counts[
                    conv_id,
                    perspective,
                    start // turns_per_part,
                    len(part),
                    transcript[:-1],
                    tuple(loss_mask),
                ] += 1
    return row_counts


def collect_row_counts(rendered_df):
    return Counter((*row[:-1], tuple(row.loss_mask)) for row in rendered_df.collect())


def test_renders_each_speaker_as_assistant(spark, capsys):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo", "Hello"),
        (1, 3, "cy", "<|im_end|>"),
    ]
    rendered_df = render_dialogue_perspectives(
        make_df(spark, TURN_SCHEMA, [*rows, (1, 4, "bo", "Bye")])
    )
    by_perspective = {row.perspective: row for row in rendered_df.collect()}
    assert by_perspective.keys() == {"ann", "bo", "cy"}
    assert by_perspective["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>"
    )
    assert [
        by_perspective["bo"].text[start:end]
        for start, end in by_perspective["bo"].loss_mask
    ] == ["Hello<|im_end|>", "Bye<|im_end|>"]
    rendered_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


@pytest.mark.parametrize("turns_per_part", [7, 1000])
def test_matches_reference_on_edge_cases_and_skewed_dialogues(spark, turns_per_part):
    rng = random.Random(1)
    speakers = ["ann", "bo", "cy", "", "two\nlines", "system", "assistant", None]
    rows = [
        (
            rng.choice([0, None, rng.randrange(40)]),
            rng.choice([None, 3, i]),
            rng.choice(speakers),
            text,
        )
        for i in range(150)
        for text in (None, "", f"<|text {i}")
    ]
    rows += [
        *rows[:50],
        (99, 0, "ann", "long " * 100_000),
        (98, 0, "system", "nobody speaks"),
    ]
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    turns_df = make_df(session, TURN_SCHEMA, rows).selectExpr(
        "*", "0 AS part", "0 AS perspective", "0 AS spoken"
    )
    assert collect_row_counts(
        render_dialogue_perspectives(turns_df, turns_per_part=turns_per_part)
    ) == reference_render(rows, turns_per_part)


def test_renders_long_dialogue_in_full_for_single_turn_speakers(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "cy", "Hi"), (1, 700, "di", "Bye")]
    rows += [
        (1, turn, ["ann", "bo"][turn % 2], f"text {turn}") for turn in range(2, 700)
    ]
    unsplit_df = render_dialogue_perspectives(make_df(spark, TURN_SCHEMA, rows))
    assert collect_row_counts(unsplit_df) == reference_render(rows, len(rows))
    parts = (
        render_dialogue_perspectives(
            make_df(spark, TURN_SCHEMA, rows), turns_per_part=256
        )
        .orderBy("part")
        .collect()
    )
    for row in unsplit_df.collect():
        assert (
            "\n".join(
                part.text for part in parts if part.perspective == row.perspective
            )
            == row.text
        )


def test_empty_input_returns_no_rows(spark):
    assert render_dialogue_perspectives(make_df(spark, TURN_SCHEMA, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_data):
    rows = read_sample_rows(
        sample_data("sf0.01"), "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_row_counts(
        dialogue_perspectives(spark, sample_data("sf0.01"))
    ) == reference_render(rows)
