"""Validate that conversations are complete and that roles alternate correctly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.operators.conversations.transcripts import SEGMENT_TURNS
from promptmill.operators.hot_keys import salted_join

_VALID_ROLES = ["user", "assistant", "system"]
_USER, _ASSISTANT, _SYSTEM = 1, 2, 3


def check_conversations(messages: DataFrame) -> DataFrame:
    """Return each conversation's ``n_messages`` and first validation error (``bad_turn`` and ``problem``), if any.

    Turns must be consecutive from 0 (else ``gap``), have a known role (``bad_role``), alternate starting with
    the user after an optional initial system message (``out_of_order``), and have non-null text (``null_text``).

    Up to the first gap, the turn number determines the expected role. Two aggregations are therefore
    enough, and no conversation is ever sorted or collected.
    """
    turn = F.col("turn")
    role_no = F.zeroifnull(F.array_position(F.lit(_VALID_ROLES), F.col("role")))
    message_attrs = messages.select(
        "conv_id",
        turn,
        role_no.alias("role_no"),
        F.col("text").isNull().alias("no_text"),
    )
    # Each message also emits a marker row for the next turn, to record that that turn has a predecessor.
    with_markers = message_attrs.select("*", F.explode(F.lit([0, 1])).alias("ahead"))
    is_message = F.col("ahead") == 0
    turns = with_markers.groupBy("conv_id", (turn + F.col("ahead")).alias("turn")).agg(
        F.max(F.when(is_message, F.col("role_no"))).alias("role_no"),
        F.bool_or(is_message & F.col("no_text")).alias("no_text"),
        F.bool_or(~is_message).alias("follows_on"),
    )
    starts_with_system = F.bool_or((turn == 0) & (F.col("role_no") == _SYSTEM))
    role_with_system = (
        F.when(turn == 0, _SYSTEM).when(turn % 2 == 1, _USER).otherwise(_ASSISTANT)
    )
    role_without_system = F.when(turn % 2 == 0, _USER).otherwise(_ASSISTANT)
    first_error = F.when(
        starts_with_system, F.min(_build_validation_error(role_with_system))
    ).otherwise(F.min(_build_validation_error(role_without_system)))
    existing_turns = turns.filter(F.col("role_no").isNotNull())
    results = existing_turns.groupBy("conv_id").agg(
        F.count("*").alias("n_messages"), first_error.alias("fault")
    )
    return results.select("conv_id", "n_messages", "fault.*")


def label_messages(messages: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Deduplicate messages and add the ``bad_turn`` and ``problem`` of their conversation."""
    errors = validation_results.filter(F.col("problem").isNotNull()).select(
        "conv_id", "bad_turn", "problem"
    )
    return salted_join(
        messages.distinct(), errors, ["conv_id"], F.floor(F.col("turn") / SEGMENT_TURNS)
    )


def _build_validation_error(expected_role: Column) -> Column:
    problem = (
        F.when((F.col("turn") != 0) & ~F.col("follows_on"), "gap")
        .when(F.col("role_no") == 0, "bad_role")
        .when(F.col("role_no") != expected_role, "out_of_order")
        .when(F.col("no_text"), "null_text")
    )
    return F.when(
        problem.isNotNull(),
        F.struct(F.col("turn").alias("bad_turn"), problem.alias("problem")),
    )
