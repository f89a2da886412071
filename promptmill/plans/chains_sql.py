"""DuckDB SQL for the jobs in ``chains``."""

_PRODUCTS = "(SELECT DISTINCT title AS product FROM reviews WHERE title IS NOT NULL)"
_FOLLOWUP_PROMPT = "'Write a follow-up.' || chr(10) || 'Summary: ' || summary || chr(10) || 'Language: ' || language"
_CHAIN_REPLIES = """(
    SELECT review_id, review,
           md5('Put into Spanish: ```' || review || '```') AS translated_review,
           md5('Put into English: ' || translated_review) AS english_review,
           md5('Sum up in one sentence: ' || english_review) AS summary,
           md5('Name the language: ' || translated_review) AS language
    FROM reviews
)"""

COMPANY_NAMES = f"""
SELECT product, 'Suggest one name, and nothing else, for a company that makes ' || product AS prompt,
       md5(prompt) AS company_name
FROM {_PRODUCTS}
"""

COMPANY_PROFILES = f"""
SELECT product, md5('Name a company that makes ' || product) AS company_name,
       md5('Describe this company in 20 words: ' || company_name) AS description
FROM {_PRODUCTS}
"""

TRANSLATED_REVIEW_FOLLOWUPS = f"""
SELECT review_id, translated_review, english_review, summary, md5({_FOLLOWUP_PROMPT}) AS followup_message
FROM {_CHAIN_REPLIES}
"""

FOLLOWUP_TRACE = f"""
WITH drawn AS (SELECT * FROM {_CHAIN_REPLIES} ORDER BY md5('42:' || review_id), review_id LIMIT 1),
steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_no, review_id,
           unnest(['translated_review', 'english_review', 'summary', 'language', 'followup_message']) AS output_name,
           unnest(['Put into Spanish: ```' || review || '```',
                   'Put into English: ' || translated_review,
                   'Sum up in one sentence: ' || english_review,
                   'Name the language: ' || translated_review,
                   {_FOLLOWUP_PROMPT}]) AS prompt
    FROM drawn
)
SELECT *, md5(prompt) AS reply FROM steps
"""

TICKET_FOLLOWUPS = f"""
WITH tickets AS (
    SELECT ticket_id,
           string_agg(text, chr(10) || chr(10) ORDER BY sent_at, message_id) AS thread,
           last(wanted_language ORDER BY sent_at, message_id) FILTER (wanted_language IS NOT NULL) AS recorded
    FROM (SELECT DISTINCT * FROM support_messages)
    GROUP BY ticket_id
)
SELECT ticket_id, md5('Sum up in one sentence: ' || thread) AS summary,
       coalesce(recorded, md5('Name the language: ' || thread)) AS language,
       md5({_FOLLOWUP_PROMPT}) AS followup_message
FROM tickets
"""
