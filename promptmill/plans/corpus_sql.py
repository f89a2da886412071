"""DuckDB SQL for the jobs in ``corpus``."""

REVIEW_DOCUMENTS = """
SELECT review_id AS doc_id, review AS page_content,
       struct_pack(product_id, title, brand, rating, declared_language, posted_at) AS metadata
FROM reviews
"""

PROJECTED_REVIEWS = "SELECT review_id, title AS product, brand, review FROM reviews"

FIRST_REVIEWS = f"{PROJECTED_REVIEWS} ORDER BY review_id LIMIT 1000"

SAMPLED_REVIEWS = """
SELECT (row_number() OVER (ORDER BY md5('42:' || review_id), review_id))::INT AS draw_no,
       review_id, title AS product, review
FROM reviews
QUALIFY draw_no <= 100
"""
