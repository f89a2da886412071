"""DuckDB SQL for the jobs in ``chat``."""

from promptmill.plans.memory_sql import CONVERSATIONS

PENDING_REPLIES = f"""
WITH {CONVERSATIONS}
SELECT conv_id, m.turn + 1 AS turn,
       md5(coalesce(everything, '') || chr(10) || 'Human: ' || text || chr(10) || 'AI:') AS reply
FROM last_messages m LEFT JOIN final_states USING (conv_id)
WHERE role = 'user' AND text IS NOT NULL
"""

EXTENDED_MESSAGES = f"""
WITH {CONVERSATIONS},
accepted AS (
    SELECT conv_id, input, output,
           coalesce(turn, -1) + 2 * row_number() OVER (PARTITION BY conv_id ORDER BY seq) AS reply_turn
    FROM (SELECT DISTINCT conv_id, seq, input, output FROM chat_exchanges) LEFT JOIN last_messages USING (conv_id)
    WHERE role IS DISTINCT FROM 'user' AND input IS NOT NULL AND output IS NOT NULL
)
SELECT conv_id, turn, role, text, false AS appended FROM messages
UNION ALL
SELECT conv_id, unnest([reply_turn - 1, reply_turn]), unnest(['user', 'assistant']), unnest([input, output]), true
FROM accepted
"""
