"""Memory retention policies and the per-conversation memory state used within a Spark task."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from promptmill.models.chat import ChatModel, ChatSession
from promptmill.models.tokenizers import WORD_TOKENIZER, TokenCounter, Tokenizer

# A history has one entry per line: a message or the summary, prefixed with its label.
HUMAN_LABEL = "Human: "
AI_LABEL = "AI: "
SUMMARY_LABEL = "System: "

CHAT_PROMPT = "{history}\nHuman: {input}\nAI:"
UPDATE_SUMMARY_PROMPT = "Summary: {summary}\nNew: {evicted}"


@dataclass(frozen=True)
class MemoryPolicy:
    """Retain the latest consecutive entries that fit in ``budget``. Create with one of the four factory methods.

    Attributes:
        budget: Size limit, in tokens if ``counts_tokens`` and otherwise in entries. None means unlimited.
        summarizer: Model that summarizes evicted entries. The summary does not count toward the budget.
    """

    budget: int | None
    counts_tokens: bool = False
    tokenizer: Tokenizer = WORD_TOKENIZER
    summarizer: ChatModel | None = None

    def __post_init__(self):
        if self.budget is not None and self.budget < 0:
            raise ValueError("A memory's size cannot be negative")

    @classmethod
    def buffer(cls, tokenizer: Tokenizer = WORD_TOKENIZER) -> Self:
        """Create a policy that retains the full history."""
        return cls(None, tokenizer=tokenizer)

    @classmethod
    def window(cls, k: int, tokenizer: Tokenizer = WORD_TOKENIZER) -> Self:
        """Create a policy that retains the last ``k`` exchanges."""
        return cls(2 * k, tokenizer=tokenizer)

    @classmethod
    def tokens(cls, max_tokens: int, tokenizer: Tokenizer = WORD_TOKENIZER) -> Self:
        """Create a policy that retains the latest whole entries that fit in ``max_tokens``, including labels."""
        return cls(max_tokens, True, tokenizer)

    @classmethod
    def summary(
        cls, max_tokens: int, model: ChatModel, tokenizer: Tokenizer = WORD_TOKENIZER
    ) -> Self:
        """Like ``tokens``, plus a summary that ``model`` updates after each exchange that causes an eviction."""
        return cls(max_tokens, True, tokenizer, model)


class MemoryTransition(NamedTuple):
    """Memory state before and after answering an input. A null input leaves the state unchanged."""

    input: str | None
    history: str
    summary: str | None
    reply: str | None
    prompt_tokens: int | None
    history_after: str
    summary_after: str | None
    n_summary_calls: int
    renewed: bool
    call_error: str | None
    kept: list[str] | None = None


class Memory:
    """Memory state of one conversation, for sequential jobs where each step depends on the previous reply."""

    def __init__(
        self,
        policy: MemoryPolicy,
        count_tokens: TokenCounter,
        reply_session: ChatSession | None,
        summary_session: ChatSession | None,
    ):
        self._policy = policy
        self._count_tokens = count_tokens
        self._answerer = reply_session
        self._summarizer = summary_session
        self.n_summary_calls = 0
        self._error: str | None = None
        self.restore([], None)

    def restore(self, entries: Sequence[str], summary: str | None) -> None:
        """Restore the memory from previously stored entries and summary."""
        self.entries = deque(entries)
        self._sizes = deque(self._count_tokens(entries))
        self.summary = summary
        self.n_tokens = sum(self._sizes)
        self._history: str | None = None

    @property
    def history(self) -> str:
        """The summary and the entries, one per line. Cached, and only rebuilt after an eviction."""
        if self._history is None:
            self._history = "\n".join([*self._heading(), *self.entries])
        return self._history

    def remember(self, user_text: str, reply: str) -> None:
        """Add an exchange and evict the entries that no longer fit in the budget."""
        new_entries = [HUMAN_LABEL + user_text, AI_LABEL + reply]
        token_counts = self._count_tokens(new_entries)
        self.entries.extend(new_entries)
        self._sizes.extend(token_counts)
        self.n_tokens += sum(token_counts)
        self._history = (
            "\n".join([self._history, *new_entries]) if self._history else None
        )
        n_evicted = self._surplus()
        # If summarization fails, keep the entries verbatim and retry on the next exchange.
        if n_evicted and self._summarize(n_evicted):
            self._history = None
            for _ in range(n_evicted):
                self.entries.popleft()
                self.n_tokens -= self._sizes.popleft()

    def answer(self, user_text: str | None) -> MemoryTransition:
        """Generate a reply and record the exchange. A null input or a failed call leaves memory unchanged."""
        history = self.history
        summary = self.summary
        n_calls_before = self.n_summary_calls
        reply = None
        prompt_tokens = None
        if user_text is not None:
            uncounted_parts = [
                *self._heading(),
                CHAT_PROMPT.format(history="", input=user_text),
            ]
            prompt_tokens = self.n_tokens + sum(self._count_tokens(uncounted_parts))
            reply, _, error = self._answerer.ask(
                CHAT_PROMPT.format(history=history, input=user_text)
            )
            if error:
                self._error = f"reply: {error}"
            else:
                self.remember(user_text, reply)
        state_after = (
            self.history,
            self.summary,
            self.n_summary_calls,
            self.n_summary_calls > n_calls_before,
        )
        return MemoryTransition(
            user_text,
            history,
            summary,
            reply,
            prompt_tokens,
            *state_after,
            self.take_error(),
        )

    def take_error(self) -> str | None:
        """Return and clear the most recent error."""
        error, self._error = self._error, None
        return error

    def _heading(self) -> list[str]:
        return [] if self.summary is None else [SUMMARY_LABEL + self.summary]

    def _surplus(self) -> int:
        if self._policy.budget is None:
            return 0
        if not self._policy.counts_tokens:
            return max(0, len(self.entries) - self._policy.budget)
        n_evicted = 0
        excess_tokens = self.n_tokens - self._policy.budget
        while excess_tokens > 0:
            excess_tokens -= self._sizes[n_evicted]
            n_evicted += 1
        return n_evicted

    def _summarize(self, n_evicted: int) -> bool:
        if self._summarizer is None:
            return True
        evicted = "\n".join(islice(self.entries, n_evicted))
        summary, _, error = self._summarizer.ask(
            UPDATE_SUMMARY_PROMPT.format(summary=self.summary or "", evicted=evicted)
        )
        if error:
            self._error = f"summary: {error}"
            return False
        self.summary = summary
        self.n_summary_calls += 1
        return True


class ChatTaskContext:
    """Per-task resources for running conversations. Connections open lazily and are reused for the whole task."""

    def __init__(
        self, spark: SparkSession, policy: MemoryPolicy, model: ChatModel | None = None
    ):
        models = {
            purpose: llm
            for purpose, llm in {
                "answer": model,
                "summarize": policy.summarizer,
            }.items()
            if llm
        }
        n_sessions_per_model = 2 if model == policy.summarizer else 1
        self._policy = policy
        self._models = {
            purpose: llm.shared_by(n_sessions_per_model).per_task(spark)
            for purpose, llm in models.items()
        }
        self.concurrency = min(
            (llm.limits.concurrency for llm in models.values()), default=1
        )

    def new_memory(self) -> Memory:
        return Memory(self._policy, *self._connections)

    @cached_property
    def _connections(
        self,
    ) -> tuple[TokenCounter, ChatSession | None, ChatSession | None]:
        sessions = {
            purpose: ChatSession(model) for purpose, model in self._models.items()
        }
        return (
            self._policy.tokenizer.connect(),
            sessions.get("answer"),
            sessions.get("summarize"),
        )
