"""DuckDB SQL for the jobs in ``prompting``."""

THANK_YOU_PROMPTS = """
SELECT review_id,
       'In a warm tone, thank the buyer of ' || title || ' for ' || rating || ' stars as {"reply": "..."}.'
           || chr(10) || 'Review of ' || title || ': ' || review AS prompt
FROM reviews
"""

CHAT_REQUESTS = """
SELECT question_id,
       '{"messages":[{"role":"user","content":' || to_json(question)::VARCHAR || '}],"max_tokens":128}' AS request
FROM tutor_questions
"""

RESTYLED_MESSAGES = """
SELECT message_id,
       CASE sender WHEN 'customer' THEN 'calm, respectful American English'
                   WHEN 'agent' THEN 'polite pirate English' END AS style,
       md5('Rewrite in ' || style || ': ```' || text || '```') AS restyled
FROM (SELECT DISTINCT message_id, sender, text FROM support_messages)
"""

TRANSLATED_AGENT_MESSAGES = """
SELECT DISTINCT message_id, wanted_language AS language,
       md5('Put into ' || wanted_language || ': ```' || text || '```') AS translation
FROM support_messages
WHERE sender = 'agent'
"""

REVIEW_LANGUAGES = """
SELECT review_id, coalesce(declared_language, md5('Name the language: ' || review)) AS language,
       declared_language IS NOT NULL AS was_declared
FROM reviews
"""
