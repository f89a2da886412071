"""Tests for the physical plan properties and partitioning that jobs need at scale."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from promptmill.models.offline import DIGEST_MODEL, HASHING_EMBEDDER
from promptmill.operators import hot_keys
from promptmill.operators.conversations.chat import run_conversations
from promptmill.operators.conversations.memory import history_at_turn
from promptmill.operators.conversations.retention import MemoryPolicy
from promptmill.operators.corpus.chunking import chunk_documents
from promptmill.operators.generation.chains import run_named_chain
from promptmill.operators.generation.text_tasks import build_followup_steps
from promptmill.operators.hot_keys import (
    salted_join,
    assign_range_blocks,
    add_prefix_sums,
)
from promptmill.operators.retrieval.embedding import embed_texts
from promptmill.plans import chains, corpus, memory, prompting, routing, text_search
from promptmill.sources.tables import read_table, repartition_small_scan
from tests.support.helpers import get_executed_plan, make_recording_model

HOT_KEY_ROW_COUNT = 40_000


@pytest.fixture
def cluster_like(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def max_partition_fraction(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize(
    "job",
    [
        prompting.render_prompts,
        prompting.build_chat_requests,
        routing.router_prompts,
        routing.route_traffic_report,
        memory.buffer_memory,
        memory.token_memory,
        memory.history_at_turn_window,
        memory.memory_policy_cost,
    ],
)
def test_jobs_without_a_model_avoid_python_udfs_and_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_executed_plan(job(spark, sample_dir))
    )


def test_indexing_chunks_and_embeds_once_without_shuffle(spark, sample_dir):
    chunks = chunk_documents(corpus.read_review_texts(spark, sample_dir))
    plan = get_executed_plan(
        embed_texts(chunks, "page_content", HASHING_EMBEDDER).filter("norm > 0")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 2
    assert "ReadSchema: struct<review_id:bigint,review:string>" in plan


def test_scan_with_enough_files_is_not_repartitioned(spark, tmp_path):
    n_files = spark.sparkContext.defaultParallelism - 1
    spark.range(90, numPartitions=n_files).write.parquet(f"{tmp_path}/rows.parquet")
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(read_table(spark, str(tmp_path), "rows"))
    )


def test_single_file_scan_is_repartitioned_once_for_reuse(spark, tmp_path):
    spark.range(400, numPartitions=1).write.parquet(f"{tmp_path}/rows.parquet")
    df = repartition_small_scan(read_table(spark, str(tmp_path), "rows"), reread=True)
    assert (
        "Exchange" not in get_executed_plan(df)
        and df.count() == 400
        and max_partition_fraction(df) < 0.35
    )


def test_chain_does_not_shuffle(spark, sample_dir):
    reviews = read_table(spark, sample_dir, "reviews")
    plan = get_executed_plan(
        run_named_chain(
            reviews,
            build_followup_steps("review", DIGEST_MODEL),
            ["review"],
            ["followup_message"],
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 4


@pytest.mark.parametrize("job", [corpus.limit_reviews, corpus.sample_reviews])
def test_limit_and_sample_avoid_global_sort(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [text_search.chunk_size_recall])
def test_searches_avoid_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("policy", [MemoryPolicy.window(2), MemoryPolicy.tokens(50)])
def test_long_conversation_is_distributed_across_partitions(cluster_like, policy):
    columns = [
        "1L as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
        "'word' as text",
    ]
    messages = cluster_like.range(HOT_KEY_ROW_COUNT).selectExpr(*columns).checkpoint()
    assert max_partition_fraction(history_at_turn(messages, policy)) < 0.2


def test_prefix_sums_and_salted_join_distribute_hot_key(cluster_like):
    skewed = cluster_like.range(HOT_KEY_ROW_COUNT).selectExpr(
        "0L as key", "id", "id * id * id as at"
    )
    blocks = assign_range_blocks(skewed, ["key", "at"], "block")
    numbered = add_prefix_sums(blocks, ["key"], "block", ["at"], position=F.lit(1))
    assert numbered.filter("position != id").isEmpty()
    assert max_partition_fraction(numbered) < 0.35
    lookup = cluster_like.range(1).selectExpr("id as key", "'fact' as fact")
    assert (
        max_partition_fraction(salted_join(blocks, lookup, ["key"], F.col("id") % 64))
        < 0.2
    )


def test_skew_safe_join_distributes_hot_key_above_broadcast_limit(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", 0)
    skewed = cluster_like.range(HOT_KEY_ROW_COUNT).selectExpr("id", "0L AS key")
    joined = hot_keys.skew_safe_join(
        skewed,
        cluster_like.range(1).selectExpr("id AS key", "7 AS fact"),
        ["key"],
        ["id"],
    )
    assert joined.filter("fact = 7").count() == HOT_KEY_ROW_COUNT
    assert (
        "Broadcast" not in get_executed_plan(joined)
        and max_partition_fraction(joined) < 0.35
    )


@pytest.mark.parametrize(
    "job",
    [
        prompting.restyle_support_messages,
        prompting.translate_agent_messages,
        chains.company_name_suggestions,
        chains.company_profile_chain,
        chains.ticket_followups,
        memory.summary_memory_once,
    ],
)
def test_model_calls_are_distributed_across_partitions_after_small_shuffle(
    spark, sample_dir, job
):
    def record_call(_prompt: str) -> str:
        calls_by_partition[TaskContext.get().partitionId()].add(1)
        return "noted"

    calls_by_partition = [
        spark.sparkContext.accumulator(0)
        for _ in range(spark.sparkContext.defaultParallelism)
    ]
    job(spark, sample_dir, model=make_recording_model(spark, record_call)[0])
    assert all(count.value for count in calls_by_partition)


def test_buffer_history_collects_only_segment_ids_per_conversation(spark, sample_dir):
    plan = get_executed_plan(memory.history_at_turn_buffer(spark, sample_dir))
    collected_cols = re.findall(
        r"collect_list\((\w+)#[^()]*\) windowspecdefinition\(conv_id#\w+, segment#\w+ ASC",
        plan,
    )
    assert collected_cols == ["segment"]


def test_stored_history_is_pruned_before_grouping_by_conversation(
    cluster_like, sample_dir
):
    inputs, messages = (
        read_table(cluster_like, sample_dir, name)
        for name in ("chat_exchanges", "chat_messages")
    )
    plan = get_executed_plan(
        run_conversations(inputs, DIGEST_MODEL, MemoryPolicy.window(2), messages)
    )
    window_subplan = plan[plan.index("Window ") :]
    shuffle_keys = re.findall(
        r"(\w+)#", re.search(r"Exchange hashpartitioning\((.*?)\)", window_subplan)[1]
    )
    assert len(shuffle_keys) == 2 and shuffle_keys[0] == "conv_id"
