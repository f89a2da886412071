"""Tests for live routing, using stubbed router replies."""

import pytest

from promptmill.operators.generation import routing
from promptmill.operators.generation.routing import (
    Routes,
    build_route_catalog,
    route_and_answer,
)
from tests.support.helpers import assert_rows_equal, make_recording_model

SUBJECTS = [
    ("physics", "Forces", "P {input}"),
    ("History", "The past", "H {{{input}}}"),
]
ROUTER_REPLY_BY_QUESTION = {
    "q1": '{"destination": "physics", "next_inputs": "better"}',
    "q2": '```json\n{"destination": " History ", "next_inputs": null}\n```',
    "q3": '{"destination": "DEFAULT", "next_inputs": "better"}',
    "q4": '{"destination": "history", "next_inputs": "better"}',
    "q5": "no idea",
}


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_every_question_is_routed_and_answered_once(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(routing, "_MAX_BROADCAST_BYTES", broadcast_limit)
    router, router_requests = make_recording_model(
        spark, lambda prompt: ROUTER_REPLY_BY_QUESTION[prompt.split()[-1]]
    )
    model, answer_requests = make_recording_model(spark)
    questions = spark.createDataFrame(
        [(text,) for text in [*ROUTER_REPLY_BY_QUESTION, "unanswered", None]],
        ["question"],
    )
    routed = route_and_answer(
        questions,
        "question",
        Routes.from_list(spark, SUBJECTS),
        model,
        router,
        "D {input}",
    )
    assert_rows_equal(
        routed.select("question", "route_status", "route", "answer", "call_error"),
        [
            ("q1", "matched", "physics", "[P better]", None),
            ("q2", "matched", "History", "[H {q2}]", None),
            ("q3", "default", "DEFAULT", "[D better]", None),
            ("q4", "unknown", "DEFAULT", "[D q4]", None),
            ("q5", "invalid", "DEFAULT", "[D q5]", None),
            (
                "unanswered",
                "invalid",
                "DEFAULT",
                "[D unanswered]",
                "router_reply: KeyError: 'unanswered'",
            ),
            (None, "invalid", "DEFAULT", None, None),
        ],
    )
    assert [
        request["temperature"]
        for request in router_requests.value + answer_requests.value
    ] == [0.0] * 12


def test_route_catalog_preserves_list_order(spark):
    assert_rows_equal(
        build_route_catalog(Routes.from_list(spark, SUBJECTS)),
        [("physics: Forces\nHistory: The past",)],
    )
    assert_rows_equal(build_route_catalog(Routes.from_list(spark, [])), [("",)])


def test_duplicate_route_names_are_rejected(spark):
    with pytest.raises(ValueError, match="unique"):
        Routes.from_list(spark, [*SUBJECTS, ("physics", "Again", "{input}")])
