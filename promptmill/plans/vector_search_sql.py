"""DuckDB SQL for the jobs in ``vector_search``. Uses brute-force search, so it is only suitable for test data."""

_VALID_EMBEDDING_FILTER = """len(embedding) = 64
      AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""

_VECTORS = f"""
stored AS (SELECT review_id, embedding::DOUBLE[] AS v FROM review_vectors WHERE {_VALID_EMBEDDING_FILTER}),
questions AS (SELECT query_id, embedding::DOUBLE[] AS q FROM review_questions WHERE {_VALID_EMBEDDING_FILTER}),
searches AS (SELECT search_id, brand, embedding::DOUBLE[] AS q FROM shopper_searches WHERE {_VALID_EMBEDDING_FILTER}),
question_scores AS (SELECT query_id, review_id, list_cosine_similarity(q, v) AS score FROM questions, stored)
"""

_RANK_SEARCHES = """
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, review_id))::INT AS rank,
       review_id, score
FROM search_scores
QUALIFY rank <= 4
"""

NEAREST_TO_QUESTIONS = f"""
WITH {_VECTORS}
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, review_id))::INT AS rank,
       review_id, score
FROM question_scores
QUALIFY rank <= 4
"""

NEAREST_TO_SEARCHES = f"""
WITH {_VECTORS},
search_scores AS (SELECT search_id, review_id, list_cosine_similarity(q, v) AS score FROM searches, stored)
{_RANK_SEARCHES}
"""

NEAREST_WITHIN_BRAND = f"""
WITH {_VECTORS},
search_scores AS (
    SELECT search_id, review_id, list_cosine_similarity(q, v) AS score
    FROM stored JOIN reviews USING (review_id) JOIN searches USING (brand)
)
{_RANK_SEARCHES}
"""

QUESTION_CONTEXTS = rf"""
WITH kept AS (
    SELECT query_id, rank, review_id, review,
           sum(len(regexp_extract_all(review, '[^ \t\r\n]+'))) OVER (PARTITION BY query_id ORDER BY rank) AS so_far
    FROM ({NEAREST_TO_QUESTIONS}) JOIN reviews USING (review_id)
    WHERE review IS NOT NULL
    QUALIFY so_far <= 200
)
SELECT query_id,
       coalesce(list(review_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS source_review_ids,
       coalesce(string_agg(review, chr(10) || chr(10) ORDER BY rank), '') AS context,
       coalesce(max(so_far), 0)::INT AS n_tokens
FROM review_questions LEFT JOIN kept USING (query_id)
GROUP BY query_id
"""

MATCHING_PRODUCTS = f"""
WITH {_VECTORS},
counts AS (
    SELECT query_id, product_id, count(*) AS n_matches, max(score) AS best_score
    FROM question_scores JOIN reviews USING (review_id)
    WHERE round(score, 6) >= 0.7
    GROUP BY query_id, product_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY n_matches DESC, product_id))::INT AS rank,
       product_id, n_matches, best_score
FROM counts
QUALIFY rank <= 10
"""
