"""DuckDB SQL for the final results of the jobs in ``streams``."""

from promptmill.plans.memory_sql import DISTINCT_MESSAGES, MEMORIES, SUMMARIES

_CONTIGUOUS_TURNS = f"""
messages AS (
    SELECT * FROM {DISTINCT_MESSAGES} WHERE turn >= 0
    QUALIFY turn = row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1
),
{MEMORIES}
"""

CURRENT_TRANSCRIPTS = f"""
WITH {_CONTIGUOUS_TURNS}
SELECT conv_id, turn, everything AS history
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY conv_id)
"""

WINDOW_AFTER_EXCHANGE = f"""
WITH {_CONTIGUOUS_TURNS}
SELECT conv_id, turn, last_two AS history FROM states
"""

TOKENS_AFTER_EXCHANGE = f"""
WITH {_CONTIGUOUS_TURNS}
SELECT conv_id, turn, coalesce(within_50, '') AS history, coalesce(within_50_tokens, 0)::INT AS n_tokens
FROM states
"""

SUMMARY_AFTER_EXCHANGE = f"""
WITH RECURSIVE {_CONTIGUOUS_TURNS}, {SUMMARIES}
SELECT conv_id, turn, summary, history FROM summaries WHERE exchange_no > 0
"""

WINDOW_WITH_IDLE_RESET = f"""
WITH {_CONTIGUOUS_TURNS},
pauses AS (
    SELECT conv_id, turn,
           epoch_us(asked_at) - epoch_us(lag(replied_at) OVER (PARTITION BY conv_id ORDER BY turn)) AS microseconds
    FROM exchanges
)
SELECT conv_id, turn, coalesce(microseconds > 30 * 60 * 1000000, false) AS was_reset,
       if(was_reset, last_one, last_two) AS history
FROM states JOIN pauses USING (conv_id, turn)
"""

REVIEW_FOLLOWUPS = """
SELECT review_id, md5('Put into English: ' || review) AS english_review,
       md5('Sum up in one sentence: ' || english_review) AS summary,
       md5('Write a follow-up.' || chr(10) || 'Summary: ' || summary
           || chr(10) || 'Language: ' || md5('Name the language: ' || review)) AS followup_message
FROM reviews
"""
