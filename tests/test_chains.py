"""Tests for linear and named chains."""

import pytest

from promptmill.models.offline import DIGEST_MODEL
from promptmill.operators.generation.chains import (
    Step,
    run_linear_chain,
    run_named_chain,
)
from promptmill.plans import chains
from tests.support.helpers import assert_rows_equal, make_recording_model


@pytest.fixture
def reviews(spark):
    return spark.createDataFrame([(1, "x"), (2, None)], "id int, review string")


def make_branching_steps(model, translation_template="T {review}"):
    return [
        Step(translation_template, model, "english"),
        Step("S {English}", model, "summary", temperature=0.9),
        Step("L {review}", model, "language"),
        Step("F {summary} {language}", model, "followup"),
    ]


def test_linear_chain_passes_each_output_to_next_step(spark, reviews):
    model, requests = make_recording_model(spark)
    steps = [
        Step("N {product}", model, "name"),
        Step("{verb} {company}", model, "text", constants={"verb": "D"}),
    ]
    result_df = run_linear_chain(reviews, "review", steps).drop("call_error")
    assert_rows_equal(result_df, [(1, "x", "[D [N x]]"), (2, None, None)])
    assert len(requests.value) == 2


def test_named_chain_branches_and_merges(spark, reviews):
    model, requests = make_recording_model(spark)
    result_df = run_named_chain(
        reviews, make_branching_steps(model), ["review"], ["followup"]
    ).drop("call_error")
    assert_rows_equal(result_df, [(1, "x", "[F [S [T x]] [L x]]"), (2, None, None)])
    assert sorted(request["temperature"] for request in requests.value) == [
        0.1,
        0.1,
        0.1,
        0.9,
    ]


def test_step_failure_skips_only_dependent_steps(spark, reviews):
    model, requests = make_recording_model(spark)
    result_df = run_named_chain(
        reviews,
        make_branching_steps(model, "FAIL {review}"),
        ["review"],
        [],
        keep_intermediate=True,
    )
    outputs_df = result_df.select(
        "english_prompt", "summary", "language", "followup", "call_error"
    )
    assert_rows_equal(
        outputs_df,
        [("FAIL x", None, "[L x]", None, "english: OSError: refused"), (None,) * 5],
    )
    assert len(requests.value) == 2


@pytest.mark.parametrize(
    ("wiring", "inputs", "outputs", "complaint"),
    [
        ([("{review}", "a")], ["nope"], [], "Unknown columns"),
        ([("{id}", "a")], ["review"], [], "reads"),
        ([("{b}", "a"), ("{review}", "b")], ["review"], [], "reads"),
        ([("{review}", "Review")], ["review"], [], "named twice"),
        ([("{review}", "a"), ("{a}", "A")], ["review"], [], "named twice"),
        ([("{review}", "a")], ["review"], ["b"], "No step gives"),
    ],
)
def test_rejects_invalid_chain_definitions(reviews, wiring, inputs, outputs, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_named_chain(
            reviews,
            [Step(template, DIGEST_MODEL, output) for template, output in wiring],
            inputs,
            outputs,
        )


@pytest.mark.parametrize("template", ["no slot", "{one} {two}"])
def test_linear_steps_require_exactly_one_placeholder(reviews, template):
    with pytest.raises(ValueError, match="exactly one slot"):
        run_linear_chain(reviews, "review", [Step(template, DIGEST_MODEL, "out")])


def test_random_review_followup_calls_model_for_only_one_review(spark, sample_dir):
    model, requests = make_recording_model(spark)
    assert (
        chains.random_review_followup(spark, sample_dir, model=model).count()
        == len(requests.value)
        == 5
    )


def test_long_ticket_is_processed_untruncated_in_three_calls(spark, tmp_path):
    columns = [
        "1L AS ticket_id",
        "id AS message_id",
        "timestamp_seconds(id div 2 * 60) AS sent_at",
    ]
    messages_df = spark.range(20_000).selectExpr(
        *columns, "string(null) AS wanted_language", "string(id) AS text"
    )
    messages_df.union(messages_df).write.parquet(f"{tmp_path}/support_messages.parquet")
    model, requests = make_recording_model(spark, lambda prompt: prompt[:3])
    chains.ticket_followups(spark, str(tmp_path), model=model)
    thread = "\n\n".join(map(str, range(20_000)))
    assert sorted(request["prompt"] for request in requests.value) == [
        f"Name the language: {thread}",
        f"Sum up in one sentence: {thread}",
        "Write a follow-up.\nSummary: Sum\nLanguage: Nam",
    ]
