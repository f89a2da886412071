"""Tests for conversation memory with non-default settings. All chat turns are synthetic."""

import pytest

from promptmill.operators.conversations import transcripts
from promptmill.operators.conversations.chat import run_conversations
from promptmill.operators.conversations.memory import (
    history_at_turn,
    summary_memory,
    token_memory,
    window_memory,
)
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.plans import memory, memory_sql
from promptmill.sources.stored import JobOutput
from tests.support.helpers import (
    assert_rows_equal,
    bracket,
    make_recording_model,
    records,
    collect_rows,
    run_sql,
)

TEXTS = ["one two three", "a", "four five six", "b", "seven eight nine", "c"]
LINES = [f"{'AI' if turn % 2 else 'Human'}: {text}" for turn, text in enumerate(TEXTS)]


def lines(start: int, end: int = 6) -> str:
    return "\n".join(LINES[start:end])


@pytest.fixture
def messages(spark):
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(TEXTS)
    ]
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_window_size_is_measured_in_exchanges(messages):
    assert_rows_equal(
        window_memory(messages, 0, 1, 9),
        [(1, 0, 0, ""), (1, 1, 1, lines(4)), (1, 9, 3, lines(0))],
    )


@pytest.mark.parametrize(("budget", "first_kept"), [(1, 6), (8, 3), (11, 3)])
def test_token_budget_does_not_truncate_entries(messages, budget, first_kept):
    assert_rows_equal(
        token_memory(messages, budget).select("history", "n_evicted"),
        [(lines(first_kept), first_kept)],
    )


def test_zero_window_gives_empty_history_and_negative_window_raises(messages):
    assert_rows_equal(
        history_at_turn(messages, MemoryPolicy.window(0)),
        [(1, turn, "", 0) for turn in (0, 2, 4)],
    )
    with pytest.raises(ValueError, match="negative"):
        MemoryPolicy.window(-1)


@pytest.mark.parametrize(
    ("mode", "budget", "prompts"),
    [
        ("once", 8, [f"Summary: \nNew: {lines(0, 3)}"]),
        (
            "incremental",
            8,
            [f"Summary: \nNew: {lines(0, 1)}", f"Summary: gist\nNew: {lines(1, 3)}"],
        ),
        ("once", 18, []),
        ("incremental", 18, []),
    ],
)
def test_summaries_are_generated_only_on_eviction(
    spark, messages, mode, budget, prompts
):
    model, requests = make_recording_model(spark, lambda _prompt: "gist")
    memories = summary_memory(messages, budget, model, mode=mode).select("history")
    assert_rows_equal(
        memories, [(f"System: gist\n{lines(3)}" if prompts else lines(0),)]
    )
    assert [request["prompt"] for request in requests.value] == prompts


def test_multi_segment_conversation_is_summarized_in_one_call(spark):
    model, requests = make_recording_model(spark, lambda _prompt: "gist")
    columns = [
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    ]
    memories = summary_memory(
        spark.range(5000).selectExpr(*columns), 2, model, mode="once"
    )
    assert_rows_equal(memories.select("history"), [("System: gist\nAI: 4999",)])
    evicted = "\n".join(
        f"{'AI' if turn % 2 else 'Human'}: {turn}" for turn in range(4999)
    )
    assert [request["prompt"] for request in requests.value] == [
        f"Summary: \nNew: {evicted}"
    ]


def test_failed_summary_does_not_drop_entries(spark, messages):
    model, _ = make_recording_model(
        spark, lambda prompt: bracket(prompt if "AI: a" in prompt else "FAIL")
    )
    memories = summary_memory(messages, 8, model).select(
        "summary", "n_calls", "call_error"
    )
    assert_rows_equal(
        memories, [(f"[Summary: \nNew: {lines(0, 3)}]", 1, "summary: OSError: refused")]
    )


@pytest.mark.parametrize("concurrency", [1, 3])
def test_conversations_start_empty_and_continue_after_failed_reply(spark, concurrency):
    model, requests = make_recording_model(
        spark, lambda prompt: bracket(prompt)[:1], concurrency=concurrency
    )
    rows = [
        (conv_id, seq, text)
        for conv_id in "xyz"
        for seq, text in enumerate([conv_id, "FAIL", None, "again"])
    ]
    replies = run_conversations(
        spark.createDataFrame(rows * 2, ["conv_id", "seq", "input"]),
        model,
        MemoryPolicy.buffer(),
    )
    expected = [
        ("[", None),
        (None, "reply: OSError: refused"),
        (None, None),
        ("[", None),
    ]
    assert_rows_equal(replies, [(*row, *expected[row[1]]) for row in rows])
    assert len(requests.value) == 9
    assert "Human: y\nAI: [\nHuman: again\nAI:" in [
        request["prompt"] for request in requests.value
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (memory.buffer_memory, memory_sql.FULL_TRANSCRIPTS),
        (memory.window_memory, memory_sql.LAST_EXCHANGES),
        (memory.token_memory, memory_sql.TOKEN_LIMITED_HISTORIES),
        (memory.summary_memory_once, memory_sql.ONE_CALL_SUMMARIES),
        (memory.history_at_turn_buffer, memory_sql.TRANSCRIPT_BEFORE_TURN),
        (memory.history_at_turn_window, memory_sql.WINDOW_BEFORE_TURN),
        (memory.history_at_turn_tokens, memory_sql.TOKENS_BEFORE_TURN),
        (memory.memory_policy_cost, memory_sql.POLICY_COSTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_segment_boundaries_do_not_affect_results(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(transcripts, "SEGMENT_TURNS", 3)
    assert_rows_equal(job(spark, awkward_dir), run_sql(awkward_dir, sql)[1])


def test_valid_and_invalid_conversations_are_written_to_separate_tables(
    spark, awkward_dir, tmp_path
):
    results = memory.validate_conversations(spark, awkward_dir, str(tmp_path))
    output = JobOutput(spark, str(tmp_path))
    valid_counts = output.table("valid").read().groupBy("conv_id").count()
    invalid_counts = output.table("broken").read().groupBy("conv_id", "problem").count()
    assert_rows_equal(
        valid_counts,
        collect_rows(results.filter("problem is null").select("conv_id", "n_messages")),
    )
    assert_rows_equal(
        invalid_counts,
        collect_rows(results.dropna().select("conv_id", "problem", "n_messages")),
    )
