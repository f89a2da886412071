"""Tests for prompt templates and chat requests."""

import json

import pytest
from pyspark.sql import functions as F

from promptmill.functions.templates import get_placeholders
from promptmill.operators.generation.prompts import build_requests, render_prompts
from promptmill.plans import prompting
from tests.support.helpers import assert_rows_equal, records


def test_values_are_substituted_verbatim_and_nulls_propagate(spark):
    texts = spark.createDataFrame(
        [("hi",), ("{style} 100% \\1",), ("",), (None,)], ["text"]
    )
    prompts = render_prompts(
        texts, "As {style}: {Text} {{ok}} {n}", {"style": "{text}", "n": 3}
    ).select("prompt")
    assert_rows_equal(
        prompts,
        [
            ("As {text}: hi {ok} 3",),
            ("As {text}: {style} 100% \\1 {ok} 3",),
            ("As {text}:  {ok} 3",),
            (None,),
        ],
    )


def test_placeholders_are_deduplicated_in_order():
    assert get_placeholders("{b} {{c}} {a} {b}") == ["b", "a"]


@pytest.mark.parametrize(
    "template",
    ["{missing}", "{}", "{0}", "{id:>5}", "{id!r}", "{id.real}", "open {", '{"a": 1}'],
)
def test_invalid_templates_raise_before_execution(spark, template):
    with pytest.raises(ValueError):
        render_prompts(spark.range(1), template)


def test_build_requests_applies_custom_transform(spark):
    prompts = spark.createDataFrame([("hi",), (None,)], ["prompt"])
    requests = build_requests(
        prompts,
        "prompt",
        9,
        0.5,
        lambda request: request.withField("model", F.lit("m")),
    )
    expected = '{"messages":[{"role":"user","content":"hi"}],"max_tokens":9,"temperature":0.5,"model":"m"}'
    assert_rows_equal(requests, [("hi", expected), (None, None)])


def test_questions_round_trip_through_request_files(spark, awkward_dir, tmp_path):
    prompting.build_chat_requests(spark, awkward_dir, str(tmp_path))
    lines = [
        json.loads(line)
        for path in tmp_path.rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    questions = [
        row
        for row in records(awkward_dir, "tutor_questions")
        if row["question"] is not None
    ]
    assert_rows_equal(
        [
            (line["question_id"], line["request"]["messages"][0]["content"])
            for line in lines
        ],
        [(row["question_id"], row["question"]) for row in questions],
    )
