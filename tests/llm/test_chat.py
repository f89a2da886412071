"""Tests for layout detection and the chat template. All turns are synthetic."""

import hashlib
import json
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from promptmill.llm import jobs
from promptmill.llm.chat.formatting import audit_conversations, format_conversations
from promptmill.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    MessageTurns,
    to_json_record,
    normalize_turns,
)
from promptmill.llm.chat.template import ChatTemplate
from tests.llm.support import with_conflicting_columns
from tests.support.helpers import (
    assert_rows_equal,
    get_executed_plan,
    records,
    collect_rows,
)

EXCHANGE = [("user", "Q"), ("assistant", "A")]
SHAREGPT_TURNS = [
    {"from": "human", "value": "Q"},
    {"value": "A", "from": "gpt", "weight": 1},
]
RECORDS = [
    ({"text": None, "role": "tool"}, "message", [("tool", "")]),
    (
        {"completion": "A", "meta": {"role": "x"}, "prompt": "Q"},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "text": "Q A"},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "more", "output": 7},
        "instruction",
        [("user", "Q\n\nmore"), ("assistant", "7")],
    ),
    (
        {"system": "S", "question": "Q", "answer": "A"},
        "question_answer",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "message_list",
        EXCHANGE,
    ),
    ({"conversations": SHAREGPT_TURNS, "system": None}, "speaker_list", EXCHANGE),
    ({"messages": SHAREGPT_TURNS}, None, []),
    ({"prompt": "Q"}, None, []),
    (["prompt"], None, []),
]


def expected_audit(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def make_records_df(spark, rows: list[tuple]):
    messages_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(
        messages_df.withColumn("record", to_json_record("role", "text"))
    )


def read(spark, json_records: list, layouts=LAYOUTS) -> list[tuple]:
    df = with_conflicting_columns(
        spark.createDataFrame([(record,) for record in json_records], "record string")
    )
    return [
        (row.layout, list(map(tuple, row.turns)))
        for row in normalize_turns(df, layouts=layouts).collect()
    ]


def test_detects_layouts_by_json_paths(spark):
    json_records = [
        *(json.dumps(record) for record, *_ in RECORDS),
        None,
        "",
        '{"prompt": ',
    ]
    assert (
        read(spark, json_records)
        == [(layout, turns) for _, layout, turns in RECORDS] + [(None, [])] * 3
    )


def test_supports_nested_layouts_and_rejects_ambiguous_layouts(spark):
    nested_layout = Layout(
        "deep", [MessageTurns("author.role", "body", each="thread.posts")]
    )
    record = json.dumps(
        {"thread": {"posts": [{"author": {"role": "user"}, "body": "Q"}]}}
    )
    assert read(spark, [record], [nested_layout]) == [("deep", [("user", "Q")])]
    with pytest.raises(ValueError, match="both claim"):
        read(
            spark, [record], [*LAYOUTS, Layout("again", [MessageTurns("role", "text")])]
        )


def test_job_round_trips_input_without_python_udfs(spark, sample_dir):
    rows = sorted(tuple(row.values()) for row in records(sample_dir, "conversations"))
    expected = [
        (conv_id, *expected_audit([row[2:] for row in turns]))
        for conv_id, turns in groupby(rows, lambda row: row[0])
    ]
    audit_df = audit_conversations(jobs.formatted_conversations(spark, sample_dir))
    assert not re.search("Python|InArrow", get_executed_plan(audit_df))
    assert_rows_equal(audit_df.drop("formatted_chars"), expected)


def test_template_escapes_control_strings_and_marks_loss_spans(spark):
    rows = [(1, 0, "user", "a\\<|>"), (1, 1, "assistant", "😀</s>[INST]")]
    unreadable_df = spark.createDataFrame(
        [(1, 2, "{}")], "conv_id long, turn long, record string"
    )
    (part,) = format_conversations(
        make_records_df(spark, rows).unionByName(
            unreadable_df, allowMissingColumns=True
        )
    ).collect()
    assert (
        part.formatted
        == "<|user|>\na\\\\<\\|\\></s>\n<|assistant|>\n😀<\\/s>[\\INST]</s>\n"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "😀<\\/s>[\\INST]"
    ]
    assert part.n_unreadable == 1


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_split_conversations_preserve_adversarial_text_ties_and_nulls(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "<",
        "|",
        ">",
        "/s",
        "\n",
        "$1",
        "é😀",
        "\0",
        '"',
        *template.control_strings,
        template.closing,
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    long_conversation = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    edge_cases = [
        (-1, None, None),
        (0, "assistant", "x" * 300_000),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "user", ""),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)] + [
        (None, *row) for row in edge_cases
    ]
    parts_df = format_conversations(
        make_records_df(spark, rng.sample(rows, len(rows))),
        template=template,
        turns_per_part=7,
    )
    expected = [
        (1, *expected_audit(long_conversation)),
        (None, *expected_audit([row[1:] for row in edge_cases])),
    ]
    assert_rows_equal(
        audit_conversations(parts_df, template).drop("formatted_chars"), expected
    )
    assert collect_rows(
        parts_df.agg(F.max(F.size(template.parse(F.col("formatted")))))
    ) == [(7,)]


def test_audit_matches_for_whole_and_split_conversations_and_parses_json_once(spark):
    turns_by_conv = {1: [0, 1], 2: [0, 900], 3: [700, 701], 4: [5, None], None: [0, 1]}
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in turns_by_conv.items()
        for turn, message in zip(turns, EXCHANGE)
    ]
    parts_df = format_conversations(make_records_df(spark, rows))
    assert_rows_equal(
        parts_df.select("conv_id", "n_parts").distinct(),
        [(1, 1), (2, 2), (3, 1), (4, 2), (None, 1)],
    )
    audit_df = audit_conversations(parts_df).drop("formatted_chars")
    assert get_executed_plan(audit_df).count("parseJson") == 1
    assert_rows_equal(
        audit_df, [(conv_id, *expected_audit(EXCHANGE)) for conv_id in turns_by_conv]
    )
