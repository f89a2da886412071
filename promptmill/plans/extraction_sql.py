"""DuckDB SQL for the jobs in ``extraction``."""

UNPARSED_FACTS = """
SELECT review_id,
       md5('Give only JSON with the keys gift (false if unknown), delivery_days (-1 if unknown) '
           || 'and price_value (sentences on price or value).' || chr(10) || 'text: ' || review) AS raw_reply
FROM reviews
"""

EXTRACTION_PROMPTS = """
SELECT review_id,
       'text: ' || review || chr(10) || chr(10) || 'Reply only with a ```json block holding:'
           || chr(10) || '"gift" (boolean): bought for someone else; false if unknown'
           || chr(10) || '"delivery_days" (integer): days until arrival; -1 if unknown'
           || chr(10) || '"price_value" (list): sentences on price or value' AS prompt
FROM reviews
"""

RESUMED_REPLIES = """
WITH logged AS (
    SELECT review_id, max(attempt) AS last_attempt,
           max(attempt) FILTER (reply IS NOT NULL) AS answered_attempt,
           arg_max(reply, attempt) FILTER (reply IS NOT NULL) AS kept
    FROM extraction_replies
    GROUP BY review_id
)
SELECT review_id, coalesce(answered_attempt, last_attempt + 1, 1) AS attempt,
       coalesce(kept, md5('Extract gift, delivery_days and price_value: ' || review)) AS reply,
       kept IS NULL AS resumed
FROM reviews LEFT JOIN logged USING (review_id)
WHERE review IS NOT NULL
"""
