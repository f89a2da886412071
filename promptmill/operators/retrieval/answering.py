"""Question answering over retrieved text (retrieval-augmented generation; Lewis et al., 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmill.models.chat import ChatModel
from promptmill.models.embedders import Embedder
from promptmill.models.tokenizers import WORD_TOKENIZER, Tokenizer
from promptmill.operators.generation.inference import generate_from_template
from promptmill.operators.retrieval.embedding import (
    Vectors,
    embed_queries,
    require_embedder,
)
from promptmill.operators.retrieval.search import DEFAULT_K, similarity_join

ANSWER_TEMPLATE = "Answer from these passages:\n{context}\nQuestion: {question}"
ANSWER_MAX_TOKENS = 128


def assemble_context(
    questions: DataFrame,
    hits: DataFrame,
    keys: Sequence[str],
    source_cols: Sequence[str],
    separator: str = "\n\n",
    max_tokens: int | None = None,
    tokenizer: Tokenizer = WORD_TOKENIZER,
) -> DataFrame:
    """Concatenate the ``page_content`` of each question's hits, in ``rank`` order, into a ``context`` column.

    ``sources`` lists the hits' ``source_cols`` in the same order. If ``max_tokens`` is set, only the
    longest prefix of whole hits that fits is kept, and ``n_tokens`` is its total token count. Hits with
    null text are dropped; a question with no remaining hits gets an empty context.
    """
    hits = hits.filter(F.col("page_content").isNotNull())
    token_aggs = []
    defaults = {"sources": F.array(), "context": F.lit("")}
    if max_tokens is not None:
        running_total = F.sum(tokenizer.count(F.col("page_content"))).over(
            Window.partitionBy(*keys).orderBy("rank")
        )
        hits = hits.withColumn("n_tokens", running_total).filter(
            F.col("n_tokens") <= max_tokens
        )
        token_aggs = [F.max("n_tokens").cast("int").alias("n_tokens")]
        defaults = {**defaults, "n_tokens": F.lit(0)}
    ranked = F.sort_array(
        F.collect_list(
            F.struct("rank", F.struct(*source_cols).alias("source"), "page_content")
        )
    )
    contexts = hits.groupBy(*keys).agg(
        ranked["source"].alias("sources"),
        F.array_join(ranked["page_content"], separator).alias("context"),
        *token_aggs
    )
    coalesced_cols = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return questions.join(contexts, list(keys), "left").withColumns(coalesced_cols)


def retrieve_context(
    questions: DataFrame,
    keys: Sequence[str],
    text_col: str,
    index: Vectors,
    embedder: Embedder,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Embed each question once, and add the ``sources`` and ``context`` of its ``k`` nearest chunks."""
    require_embedder(index, embedder.name, embedder.dimension)
    queries = embed_queries(questions, keys, text_col, embedder)
    hits = similarity_join(queries, index, k, ["page_content"])
    return assemble_context(
        queries.frame.drop("embedding", "norm"), hits, keys, index.keys
    )


def answer_from_context(
    contexts: DataFrame, model: ChatModel, template: str = ANSWER_TEMPLATE
) -> DataFrame:
    """Generate an ``answer`` for each ``question`` from its ``context``."""
    return generate_from_template(
        contexts, template, model, "answer", max_tokens=ANSWER_MAX_TOKENS
    )


def retrieval_qa(
    questions: DataFrame,
    keys: Sequence[str],
    index: Vectors,
    embedder: Embedder,
    model: ChatModel,
    k: int = DEFAULT_K,
    template: str = ANSWER_TEMPLATE,
) -> DataFrame:
    """Add ``sources``, ``context`` and ``answer`` to each ``question``. Questions with no hits are still answered."""
    return answer_from_context(
        retrieve_context(questions, keys, "question", index, embedder, k),
        model,
        template,
    )
