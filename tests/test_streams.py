"""Streaming jobs must match their batch results regardless of micro-batch boundaries, ordering, restarts or replays."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.hot_keys import first_per_key
from promptmill.plans import streams, streams_sql
from promptmill.sources import stored as storage
from promptmill.sources.stored import JobOutput
from promptmill.sources.tables import BATCH_BYTES_CONF_KEY, read_table, stream_table
from promptmill.streaming.conversations import stream_memory
from tests.support import plain
from tests.support.helpers import (
    assert_rows_equal,
    make_recording_model,
    records,
    collect_rows,
    run_sql,
)


def make_sql_reference(sql: str):
    return lambda data_dir: run_sql(data_dir, sql)[1]


def prepare_stream_input_dir(
    source_dir: str, streaming_tables: list[str], input_dir: Path
) -> Path:
    """Symlink the static tables from ``source_dir`` and create an empty directory for each streaming table."""
    input_dir.mkdir()
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in streaming_tables:
            (input_dir / path.name).mkdir()
        else:
            (input_dir / path.name).symlink_to(path)
    return input_dir


def run_incrementally_with_restart(
    spark, job, source_dir: str, streaming_tables: list[str], work_dir: Path
):
    """Process a third of the rows, clear the commit log to force a replay, then process the rest file by file."""
    input_dir = prepare_stream_input_dir(
        source_dir, streaming_tables, work_dir / "data"
    )
    output_dir = work_dir / "output"

    def write_input_part(part: int) -> None:
        for name in streaming_tables:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            pq.write_table(
                table[part::3], input_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )

    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1")
    write_input_part(0)
    job(session, str(input_dir), str(output_dir))
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_input_part(1)
    write_input_part(2)
    result = job(session, str(input_dir), str(output_dir))
    assert (output_dir / "progress" / "commits" / "2").exists()
    return result


def test_latest_streamed_buffer_memory_matches_full_transcript(spark, sample_dir):
    messages_df = stream_table(
        spark, sample_dir, "chat_messages", "conv_id", "turn", "role", "text"
    )
    emitted_df = stream_memory(messages_df, MemoryPolicy.buffer(), JobOutput(spark))
    latest_df = first_per_key(emitted_df, ["conv_id"], [emitted_df.turn.desc()]).select(
        "conv_id", "turn", "history"
    )
    assert_rows_equal(
        latest_df, run_sql(sample_dir, streams_sql.CURRENT_TRANSCRIPTS)[1]
    )


def test_replay_does_not_repeat_model_calls_for_persisted_drafts(
    spark, awkward_dir, tmp_path
):
    model, requests = make_recording_model(spark, plain.md5)
    run_incrementally_with_restart(
        spark,
        partial(streams.stream_review_followups, model=model),
        awkward_dir,
        ["reviews"],
        tmp_path,
    )
    assert len(requests.value) == 4 * sum(
        row["review"] is not None for row in records(awkward_dir, "reviews")
    )


def test_streaming_question_answering_uses_approximate_top_k_reviews(
    spark, data_dir, tmp_path
):
    job = streams.stream_question_answering
    answers = collect_rows(
        run_incrementally_with_restart(
            spark, job, data_dir, ["shopper_searches"], tmp_path
        )
    )
    searches = {row["search_id"]: row for row in records(data_dir, "shopper_searches")}
    review_texts = {
        row["review_id"]: row["review"]
        for row in records(data_dir, "reviews")
        if row["review"] is not None
    }
    vectors = {
        row["review_id"]: row["embedding"]
        for row in records(data_dir, "review_vectors")
    }
    candidates = {
        review_id: vector
        for review_id, vector in vectors.items()
        if review_id in review_texts
    }
    exact_neighbors = plain.brute_force_knn(
        {search_id: row["embedding"] for search_id, row in searches.items()},
        candidates,
        64,
        k=None,
    )

    assert sorted(row[0] for row in answers) == sorted(searches)
    top_k_hits = []
    for search_id, n_sources, sources, answer in answers:
        scores, question = (
            dict(exact_neighbors[search_id]),
            searches[search_id]["question"],
        )
        assert n_sources == len(sources) == min(4, len(scores))
        assert sources == [review_id for review_id in scores if review_id in sources]
        context = "\n\n".join(review_texts[review_id] for review_id in sources)
        prompt = (
            None
            if question is None
            else f"Answer from these passages:\n{context}\nQuestion: {question}"
        )
        assert answer == plain.md5(prompt)
        top_k_hits += [
            scores[review_id] >= exact_neighbors[search_id][3][1] - 1e-6
            for review_id in sources
        ]
    assert sum(top_k_hits) >= 0.9 * len(top_k_hits)


def test_rows_after_missing_turn_are_buffered_in_table_and_evicted_once_processed(
    spark, tmp_path, monkeypatch
):
    def append_turns_and_run(turns_df) -> list[tuple]:
        columns = [
            "1L AS conv_id",
            "id AS turn",
            "if(id % 2 = 0, 'user', 'assistant') AS role",
            "string(id) AS text",
        ]
        turns_df.selectExpr(*columns).write.parquet(
            f"{tmp_path}/chat_messages.parquet", mode="append"
        )
        return sorted(
            collect_rows(
                streams.stream_window_memory(
                    spark, str(tmp_path), f"{tmp_path}/out", k=1
                )
            )
        )

    monkeypatch.setattr(storage, "_MIN_CHANGES_TO_COMPACT", 2)
    monkeypatch.setattr(storage, "_MAX_CHANGES", 2)
    output = JobOutput(spark, f"{tmp_path}/out")
    expected_rows = [
        (1, turn, f"Human: {turn - 1}\nAI: {turn}") for turn in range(1, 10_002, 2)
    ]
    assert (
        append_turns_and_run(spark.range(10_000).filter("id != 4")) == expected_rows[:2]
    )
    assert_rows_equal(
        output.table("cursors").read().select("conv_id", "next_position", "saved"),
        [(1, 4, None)],
    )
    assert append_turns_and_run(spark.range(4, 5)) == expected_rows[:-1]
    assert append_turns_and_run(spark.range(10_000, 10_002)) == expected_rows
    assert output.table("received").read().count() == 5
