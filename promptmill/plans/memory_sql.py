"""DuckDB SQL for the jobs in ``memory``."""

DISTINCT_MESSAGES = (
    "(SELECT DISTINCT conv_id, turn, role, text, sent_at FROM chat_messages)"
)

# Shared CTEs derived from ``messages``. ``states`` holds each policy's memory after each exchange.
MEMORIES = r"""
chats AS (SELECT DISTINCT conv_id FROM messages),
last_messages AS (SELECT * FROM messages QUALIFY turn = max(turn) OVER (PARTITION BY conv_id)),
exchanges AS (
    SELECT u.conv_id, a.turn, row_number() OVER (PARTITION BY u.conv_id ORDER BY a.turn) AS exchange_no,
           ['Human: ' || u.text, 'AI: ' || a.text] AS pair, u.sent_at AS asked_at, a.sent_at AS replied_at
    FROM messages u JOIN messages a ON a.conv_id = u.conv_id AND a.turn = u.turn + 1
    WHERE u.role = 'user' AND a.role = 'assistant' AND u.text IS NOT NULL AND a.text IS NOT NULL
),
entries AS (
    SELECT *, len(regexp_extract_all(entry, '[^ \t\r\n]+')) AS size
    FROM (SELECT conv_id, exchange_no, unnest([turn - 1, turn]) AS turn, unnest(pair) AS entry FROM exchanges)
),
visible AS (
    SELECT x.conv_id, x.exchange_no, e.turn, e.entry, e.size, x.exchange_no - e.exchange_no AS age,
           sum(e.size) OVER (PARTITION BY x.conv_id, x.exchange_no ORDER BY e.turn DESC) AS depth
    FROM exchanges x JOIN entries e ON e.conv_id = x.conv_id AND e.exchange_no <= x.exchange_no
),
states AS (
    SELECT conv_id, exchange_no, max(turn) AS turn,
           string_agg(entry, chr(10) ORDER BY turn) AS everything, sum(size) AS all_tokens,
           string_agg(entry, chr(10) ORDER BY turn) FILTER (age < 1) AS last_one,
           string_agg(entry, chr(10) ORDER BY turn) FILTER (age < 2) AS last_two,
           sum(size) FILTER (age < 2) AS last_two_tokens,
           string_agg(entry, chr(10) ORDER BY turn) FILTER (depth <= 50) AS within_50,
           count(*) FILTER (depth <= 50) AS within_50_entries, sum(size) FILTER (depth <= 50) AS within_50_tokens,
           string_agg(entry, chr(10) ORDER BY turn) FILTER (depth <= 25) AS within_25,
           list(entry ORDER BY turn) FILTER (depth > 25) AS beyond_25
    FROM visible
    GROUP BY conv_id, exchange_no
),
final_states AS (SELECT * FROM states QUALIFY exchange_no = max(exchange_no) OVER (PARTITION BY conv_id)),
user_turns AS (
    SELECT m.conv_id, m.turn AS user_turn, coalesce(x.exchange_no, 0) AS exchange_no
    FROM messages m ASOF LEFT JOIN exchanges x ON x.conv_id = m.conv_id AND m.turn > x.turn
    WHERE m.role = 'user'
)
"""

CONVERSATIONS = f"messages AS {DISTINCT_MESSAGES}, {MEMORIES}"

# CTEs for the running summary after each exchange, and the history prefixed with that summary.
SUMMARIES = """
evictions AS (
    SELECT conv_id, exchange_no,
           beyond_25[1 + coalesce(lag(len(beyond_25)) OVER (PARTITION BY conv_id ORDER BY exchange_no), 0):] AS evicted
    FROM states
),
folded(conv_id, exchange_no, summary, n_calls) AS (
    SELECT conv_id, 0::BIGINT, NULL::VARCHAR, 0::BIGINT FROM chats
    UNION ALL
    SELECT e.conv_id, e.exchange_no,
           if(len(evicted) > 0,
              md5('Summary: ' || coalesce(summary, '') || chr(10) || 'New: ' || array_to_string(evicted, chr(10))),
              summary),
           n_calls + if(len(evicted) > 0, 1, 0)
    FROM folded f JOIN evictions e ON e.conv_id = f.conv_id AND e.exchange_no = f.exchange_no + 1
),
summaries AS (
    SELECT conv_id, exchange_no, turn, summary, n_calls,
           concat_ws(chr(10), 'System: ' || summary, within_25) AS history
    FROM folded LEFT JOIN states USING (conv_id, exchange_no)
)
"""

FULL_TRANSCRIPTS = f"""
WITH {CONVERSATIONS},
system_texts AS (
    SELECT conv_id, first(text ORDER BY turn) AS system_text FROM messages WHERE role = 'system' GROUP BY conv_id
)
SELECT conv_id, coalesce(exchange_no, 0) AS n_exchanges, coalesce(everything, '') AS history, system_text,
       if(role = 'user', text, NULL) AS pending_input
FROM last_messages LEFT JOIN final_states USING (conv_id) LEFT JOIN system_texts USING (conv_id)
"""

TRANSCRIPT_PAGES = f"""
WITH {CONVERSATIONS}
SELECT conv_id, min(turn) - 1 AS first_turn, count(*) AS n_exchanges,
       string_agg(array_to_string(pair, chr(10)), chr(10) ORDER BY turn) AS history
FROM exchanges
GROUP BY conv_id, floor((turn - 1) / 1024)
"""

LAST_EXCHANGES = f"""
WITH {CONVERSATIONS}
SELECT conv_id, k, least(k, coalesce(exchange_no, 0))::INT AS n_exchanges,
       coalesce(if(k = 1, last_one, last_two), '') AS history
FROM (SELECT conv_id, unnest([1, 2]) AS k FROM chats) LEFT JOIN final_states USING (conv_id)
"""

TOKEN_LIMITED_HISTORIES = f"""
WITH {CONVERSATIONS}
SELECT conv_id, coalesce(within_50, '') AS history, coalesce(within_50_entries, 0)::INT AS n_kept,
       coalesce(within_50_tokens, 0)::INT AS n_tokens, 2 * coalesce(exchange_no, 0) - n_kept AS n_evicted
FROM chats LEFT JOIN final_states USING (conv_id)
"""

RUNNING_SUMMARIES = f"""
WITH RECURSIVE {CONVERSATIONS}, {SUMMARIES}
SELECT conv_id, summary, history, n_calls
FROM summaries
QUALIFY exchange_no = max(exchange_no) OVER (PARTITION BY conv_id)
"""

ONE_CALL_SUMMARIES = f"""
WITH {CONVERSATIONS}
SELECT conv_id, md5('Summary: ' || chr(10) || 'New: ' || array_to_string(beyond_25, chr(10))) AS summary,
       concat_ws(chr(10), 'System: ' || summary, within_25) AS history
FROM chats LEFT JOIN final_states USING (conv_id)
"""

TRANSCRIPT_BEFORE_TURN = f"""
WITH {CONVERSATIONS}
SELECT conv_id, user_turn AS turn, exchange_no AS n_exchanges, coalesce(everything, '') AS history
FROM user_turns LEFT JOIN states USING (conv_id, exchange_no)
"""

WINDOW_BEFORE_TURN = f"""
WITH {CONVERSATIONS}
SELECT conv_id, user_turn AS turn, coalesce(last_two, '') AS history
FROM user_turns LEFT JOIN states USING (conv_id, exchange_no)
"""

TOKENS_BEFORE_TURN = f"""
WITH {CONVERSATIONS}
SELECT conv_id, user_turn AS turn, coalesce(within_50, '') AS history, coalesce(within_50_tokens, 0)::INT AS n_tokens
FROM user_turns LEFT JOIN states USING (conv_id, exchange_no)
"""

SUMMARY_BEFORE_TURN = f"""
WITH RECURSIVE {CONVERSATIONS}, {SUMMARIES}
SELECT conv_id, user_turn AS turn, summary, history
FROM user_turns JOIN summaries USING (conv_id, exchange_no)
"""

POLICY_COSTS = f"""
WITH {CONVERSATIONS},
costs AS (
    SELECT unnest(['buffer', 'window', 'tokens']) AS policy, x.exchange_no,
           unnest([all_tokens, last_two_tokens, within_50_tokens]) AS cost
    FROM exchanges x LEFT JOIN states s ON s.conv_id = x.conv_id AND s.exchange_no = x.exchange_no - 1
)
SELECT policy, exchange_no, count(*) AS n_conversations, coalesce(sum(cost), 0)::BIGINT AS total_tokens,
       coalesce(max(cost), 0)::BIGINT AS max_tokens
FROM costs
GROUP BY policy, exchange_no
"""

CONVERSATION_ERRORS = """
WITH placed AS (
    SELECT *, row_number() OVER walk - 1 AS place,
           if(first_value(role) OVER walk = 'system', 1, 0) AS n_opening
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM chat_messages)
    WINDOW walk AS (PARTITION BY conv_id ORDER BY turn)
),
judged AS (
    SELECT conv_id, turn,
           CASE WHEN turn <> place THEN 'gap'
                WHEN role IS NULL OR role NOT IN ('system', 'user', 'assistant') THEN 'bad_role'
                WHEN place >= n_opening AND role <> if((place - n_opening) % 2 = 0, 'user', 'assistant')
                    THEN 'out_of_order'
                WHEN text IS NULL THEN 'null_text' END AS fault
    FROM placed
)
SELECT conv_id, count(*) AS n_messages, min(turn) FILTER (fault IS NOT NULL) AS bad_turn,
       arg_min(fault, turn) FILTER (fault IS NOT NULL) AS problem
FROM judged
GROUP BY conv_id
"""
