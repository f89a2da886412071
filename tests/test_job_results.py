"""Compare each batch job that has an exact result with its SQL or brute-force reference."""

import pytest

from promptmill.plans import (
    chains,
    chains_sql,
    corpus,
    corpus_sql,
    hosted,
    memory,
    memory_sql,
    prompting,
    prompting_sql,
    routing,
    routing_sql,
    text_search,
)
from tests.support.helpers import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    running_ahead,
)

SQL_BY_JOB = {
    corpus.load_review_documents: corpus_sql.REVIEW_DOCUMENTS,
    corpus.project_reviews: corpus_sql.PROJECTED_REVIEWS,
    corpus.limit_reviews: corpus_sql.FIRST_REVIEWS,
    corpus.sample_reviews: corpus_sql.SAMPLED_REVIEWS,
    prompting.render_prompts: prompting_sql.THANK_YOU_PROMPTS,
    prompting.build_chat_requests: prompting_sql.CHAT_REQUESTS,
    prompting.restyle_support_messages: prompting_sql.RESTYLED_MESSAGES,
    prompting.translate_agent_messages: prompting_sql.TRANSLATED_AGENT_MESSAGES,
    prompting.detect_review_languages: prompting_sql.REVIEW_LANGUAGES,
    chains.company_name_suggestions: chains_sql.COMPANY_NAMES,
    chains.company_profile_chain: chains_sql.COMPANY_PROFILES,
    chains.review_followup_chain: chains_sql.TRANSLATED_REVIEW_FOLLOWUPS,
    chains.random_review_followup: chains_sql.FOLLOWUP_TRACE,
    chains.ticket_followups: chains_sql.TICKET_FOLLOWUPS,
    routing.router_prompts: routing_sql.ROUTER_PROMPTS,
    memory.buffer_memory: memory_sql.FULL_TRANSCRIPTS,
    memory.transcript_pages: memory_sql.TRANSCRIPT_PAGES,
    memory.window_memory: memory_sql.LAST_EXCHANGES,
    memory.token_memory: memory_sql.TOKEN_LIMITED_HISTORIES,
    memory.summary_memory: memory_sql.RUNNING_SUMMARIES,
    memory.summary_memory_once: memory_sql.ONE_CALL_SUMMARIES,
    memory.history_at_turn_buffer: memory_sql.TRANSCRIPT_BEFORE_TURN,
    memory.history_at_turn_window: memory_sql.WINDOW_BEFORE_TURN,
    memory.history_at_turn_tokens: memory_sql.TOKENS_BEFORE_TURN,
    memory.history_at_turn_summary: memory_sql.SUMMARY_BEFORE_TURN,
    memory.memory_policy_cost: memory_sql.POLICY_COSTS,
    memory.validate_conversations: memory_sql.CONVERSATION_ERRORS,
}

BRUTE_FORCE_JOBS = [
    corpus.load_and_chunk_reviews,
    corpus.chunk_with_overlap,
    corpus.corpus_counts,
    corpus.count_tokens,
    chains.summarize_reviews,
    chains.product_review_digest,
    routing.parse_router_replies,
    routing.routed_question_answering,
    routing.live_routed_question_answering,
    routing.route_traffic_report,
    routing.router_confusion,
    text_search.review_index_build,
    text_search.review_index_refresh,
    text_search.index_several_tables,
    text_search.embed_searches,
    text_search.review_similarity_search,
    text_search.review_question_answering,
    text_search.passage_search,
    text_search.chunk_size_recall,
    memory.token_memory_subwords,
    hosted.answer_through_request_hook,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    def run_job(job) -> tuple[list[str], list[tuple]]:
        result = job(spark, data_dir)
        return result.columns, collect_rows(result)

    with running_ahead(run_job, [*SQL_BY_JOB, *BRUTE_FORCE_JOBS]) as get_result:
        yield get_result


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(result_of, data_dir, job):
    columns, rows = result_of(job)
    sql_columns, sql_rows = run_sql(data_dir, SQL_BY_JOB[job])
    assert rows and columns == sql_columns
    assert_rows_equal(rows, sql_rows)
