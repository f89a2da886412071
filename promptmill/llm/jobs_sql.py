"""DuckDB reference SQL that defines a corpus job's expected output independently of the Spark code."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM numbered WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS n_texts,
        CASE WHEN len(normal) >= 5 OR length(array_to_string(normal, ' ')) >= 40 THEN 10
            ELSE greatest(10, 0.001 * count(DISTINCT content) OVER (PARTITION BY source)) END AS max_texts,
        sum(len(normal)) OVER (PARTITION BY doc_id) AS n_in_text
    FROM lines
), stripped AS (
    SELECT *, sum(if(n_texts > max_texts, 0, len(normal))) OVER (PARTITION BY doc_id)
        < greatest(20, 0.2 * n_in_text) AS is_depleted
    FROM counted
), recounted AS (
    SELECT *, count(DISTINCT if(is_depleted, '', content)) OVER (PARTITION BY source, normal) > max_texts AS is_common
    FROM stripped
), candidates AS (
    SELECT *, is_depleted AND n_in_text >= 50 AND 100 * coalesce(n_repeat_words, 0) <= 50 * n_in_text
        AND sum(if(is_common, 0, len(normal))) OVER (PARTITION BY doc_id) >= greatest(20, 0.2 * n_in_text) AS may_keep
    FROM recounted LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, is_common OR n_texts > max_texts AND content IS DISTINCT FROM
        arg_min(content, doc_id) FILTER (may_keep) OVER (PARTITION BY source, normal) AS is_boilerplate
    FROM candidates
), line_facts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count_if(is_boilerplate) AS n_removed_lines,
        sum(len(normal)) FILTER (is_boilerplate) AS n_removed_words
    FROM judged WHERE len(normal) > 0 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0)::BIGINT AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_facts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(20, 0.2 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""
