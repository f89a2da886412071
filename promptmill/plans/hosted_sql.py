"""DuckDB SQL for the jobs in ``hosted``."""

TASK_REPLIES = """
WITH prompts(task, item_id, prompt) AS (
    SELECT 'summarize', review_id, 'Sum up in one sentence: ' || review FROM reviews
    UNION
    SELECT 'restyle', message_id, 'Rewrite in calm, respectful American English: ```' || text || '```'
    FROM support_messages WHERE sender = 'customer'
    UNION
    SELECT 'translate', message_id, 'Put into ' || wanted_language || ': ```' || text || '```'
    FROM support_messages WHERE sender = 'agent'
    UNION
    SELECT 'answer', question_id, question FROM tutor_questions
)
SELECT task, item_id, md5(prompt) AS reply, NULL::VARCHAR AS call_error FROM prompts WHERE prompt IS NOT NULL
"""
