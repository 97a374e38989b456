"""Test chat layout parsing and lossless template round trips. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col, expr, length

from tallychain.llm.__main__ import main
from tallychain.llm.chat_layouts import (
    LAYOUTS,
    FieldMapping,
    Layout,
    normalize_turns,
    turns_from_rows,
)
from tallychain.llm.chat_template import ChatTemplate, format_chats
from tests.llm.support import generate_text, table
from tests.support import get_physical_plan, collect_sorted_rows

RECORD_SCHEMA = "conv_id long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role string, text string>>"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]
CONTENT_PARTS = [{"type": "text", "text": "q"}, {"type": "image"}, {"text": "?"}]


def test_detects_layouts_from_json_paths(spark):
    cases = [
        ({"messages": MESSAGES}, "messages", SAMPLE_TURNS),
        (
            {"id": 7, "meta": {"prompt": [1]}, "messages": MESSAGES},
            "messages",
            SAMPLE_TURNS,
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {
                "system": "s",
                "messages": [{"role": "user", "content": CONTENT_PARTS}, MESSAGES[1]],
            },
            "message_parts",
            [("system", "s"), ("user", "q?"), ("assistant", "a")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", SAMPLE_TURNS),
        (
            {"instruction": "q", "input": "i", "output": None},
            "instruction",
            [("user", "q\n\ni"), ("assistant", "")],
        ),
        ({"system": None, "prompt": "q", "completion": "a"}, "prompt", SAMPLE_TURNS),
        ({"prompt": "q"}, None, None),
        ({"messages": []}, None, None),
        ([1, 2], None, None),
    ]
    records = [json.dumps(record) for record, _, _ in cases] + [
        '{"prompt": "cut',
        "",
        None,
    ]
    chats_df = normalize_turns(table(spark, enumerate(records), RECORD_SCHEMA))
    actual = chats_df.orderBy("conv_id").collect()
    assert [(row.layout, row.turns) for row in actual] == [c[1:] for c in cases] + [
        (None, None)
    ] * 3
    assert actual[0].fingerprint == actual[1].fingerprint != actual[3].fingerprint
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(format_chats(chats_df))
    )


def test_long_text_is_parsed_without_truncation_or_flagged(spark):
    sizes_df = table(spark, [(1_000_001,), (20_000_001,)], "conv_id int")
    record_expr = (
        "to_json(named_struct('prompt', repeat('x', conv_id), 'completion', ''))"
    )
    records_df = sizes_df.withColumn("record", expr(record_expr))
    actual_df = normalize_turns(records_df).select(
        "layout", length(col("turns")[0]["text"])
    )
    assert collect_sorted_rows(actual_df) == [(None, None), ("prompt", 1_000_001)]


def test_supports_custom_layouts_and_rejects_overlapping_ones(spark):
    mappings = [
        FieldMapping("user", ["qa.ask"]),
        FieldMapping("assistant", ["qa.reply.body"]),
    ]
    nested_layout = Layout("nested", ["qa.ask", "qa.reply.body"], [], mappings)
    records_df = table(
        spark,
        [(None, '{"qa": {"ask": "q", "reply": {"body": "a"}}}')] * 2,
        RECORD_SCHEMA,
    )
    actual_df = normalize_turns(records_df, [*LAYOUTS, nested_layout])
    assert (
        collect_sorted_rows(actual_df, "conv_id", "turns") == [(None, SAMPLE_TURNS)] * 2
    )
    with pytest.raises(ValueError, match="overlap"):
        normalize_turns(
            records_df,
            [nested_layout, Layout("twin", nested_layout.required, [], mappings)],
        )


def test_turns_from_rows_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", "x"),
        (1, 2, "b", "x"),
        (1, 2, None, None),
    ]
    chats_df = turns_from_rows(
        table(spark, [*rows, (1, 0, "z", "first"), (None, 0, "u", "t")], TURN_SCHEMA)
    )
    assert collect_sorted_rows(chats_df) == [
        (None, [("u", "t")]),
        (1, [("z", "first"), ("", ""), ("b", "x"), ("b", "x"), ("a", "last")]),
    ]
    assert format_chats(turns_from_rows(table(spark, [], TURN_SCHEMA))).collect() == []


def test_format_chats_returns_expected_text_and_loss_mask(spark):
    chats_df = table(
        spark,
        [(1, [("user", "😀\\"), ("assistant", "</s>")]), (2, []), (3, None)],
        CHAT_SCHEMA,
    )
    assert collect_sorted_rows(
        format_chats(chats_df), "conv_id", "formatted", "loss_mask"
    ) == [
        (1, "<|user|>\n😀\\\\</s><|assistant|>\n<\\/s></s>", [(30, 5)]),
        (2, "", []),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "<end>", reserved=["$1"])],
)
def test_adversarial_text_round_trips_losslessly(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"<|>/\\\n [$1😀", "/s>", "INST]", "assistant", ""]

    def generate_adversarial_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text(3)]),
                generate_adversarial_text(9),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ] + [[("assistant", generate_text(0, 100_000))], SAMPLE_TURNS * 500]
    formatted_col = col("formatted")
    formatted_df = format_chats(
        table(spark, enumerate(chats), CHAT_SCHEMA), template
    ).orderBy("conv_id")
    parsed_df = formatted_df.select(
        formatted_col,
        template.read_turns(formatted_col),
        template.read_learned(formatted_col, col("loss_mask")),
    )
    for turns, (text, parsed_turns, target_text) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert parsed_turns == turns
        assert target_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert text.count(template.turn_end) == len(turns)
        assert not any(token in text for token in template.reserved)


def test_cli_writes_formatted_chats(spark, sample, tmp_path):
    main(["formatted_chats", str(sample), "--output", f"{tmp_path}/chats"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/chats")
    assert (
        output_df.columns == ["conv_id", "formatted", "loss_mask"]
        and output_df.count() == 100
    )
