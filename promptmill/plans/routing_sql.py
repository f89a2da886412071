"""DuckDB SQL for the jobs in ``routing``."""

ROUTER_PROMPTS = """
SELECT question_id,
       'Pick a route or DEFAULT. Reply with a ```json block holding destination and next_inputs; '
           || 'you may reword the input.' || chr(10) || 'Routes:' || chr(10)
           || (SELECT coalesce(string_agg(name || ': ' || description, chr(10) ORDER BY route_no, name), '')
               FROM routes)
           || chr(10) || 'Input: ' || question AS prompt
FROM tutor_questions
"""
