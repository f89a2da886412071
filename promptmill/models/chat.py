"""Serializable chat model configurations and the per-task sessions created from them on executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from promptmill.models.calls import (
    CallLimits,
    ServiceCaller,
    CallResult,
    map_concurrently,
)

DEFAULT_TEMPERATURE = 0.1


class ChatRequest(NamedTuple):
    """A single request attempt for a prompt."""

    prompt: str
    temperature: float
    max_tokens: int | None
    attempt: int

    def body(self) -> dict:
        """Build the chat API request body, with the prompt as the only user message."""
        body = {
            "messages": [{"role": "user", "content": self.prompt}],
            "temperature": self.temperature,
        }
        return (
            body if self.max_tokens is None else {**body, "max_tokens": self.max_tokens}
        )


ChatClient = Callable[[ChatRequest], str]


@dataclass(frozen=True)
class ChatModel:
    """Configuration for a chat model.

    Attributes:
        connect: Client factory, called once per task. The client maps a request to its response text
            and raises an exception on failure.
        limits: Retry, concurrency and rate limits.
        stop_on_failure: Fail the job when a request fails permanently, instead of recording the error.
        name: Stored with checkpointed responses so that a resumed run does not reuse another model's output.
    """

    connect: Callable[[], ChatClient]
    limits: CallLimits = CallLimits()
    stop_on_failure: bool = False
    name: str = "unnamed"

    def shared_by(self, n_steps: int) -> Self:
        """Return a copy with the rate limit split across ``n_steps`` concurrent steps in the same task."""
        return replace(self, limits=self.limits.shared_by(n_steps))

    def per_task(self, spark: SparkSession) -> Self:
        """Return a copy with a single task's share of the rate limit."""
        return replace(self, limits=self.limits.per_task(spark))


class ChatSession:
    """A per-task connection to a chat model.

    Attempt numbers start at ``attempt_offset + 1`` to account for earlier requests for the same prompt.
    """

    def __init__(
        self,
        model: ChatModel,
        temperature: float = DEFAULT_TEMPERATURE,
        max_tokens: int | None = None,
        attempt_offset: int = 0,
    ):
        self._model = model
        self._temperature = temperature
        self._max_tokens = max_tokens
        self._n_earlier_asks = attempt_offset
        self._client = model.connect()
        self._caller = ServiceCaller(model.limits)

    def ask(self, prompt: str | None) -> CallResult:
        """Send a prompt and return the result. Null prompts are skipped."""
        if prompt is None:
            return CallResult(None, 0, None)
        result = self._caller.call(lambda attempt: self._send(prompt, attempt))
        if result.error and self._model.stop_on_failure:
            raise RuntimeError(
                f"A model call failed after {result.attempts} attempts: {result.error}"
            )
        return result

    def ask_all(self, prompts: Sequence[str | None]) -> list[CallResult]:
        """Send independent prompts and return the results in input order."""
        return map_concurrently(self.ask, prompts, self._model.limits.concurrency)

    def _send(self, prompt: str, attempt: int) -> str:
        reply = self._client(
            ChatRequest(
                prompt,
                self._temperature,
                self._max_tokens,
                self._n_earlier_asks + attempt,
            )
        )
        if not isinstance(reply, str):
            raise TypeError(
                f"the client returned {type(reply).__name__} instead of text"
            )
        # A reply truncated inside a surrogate pair cannot be encoded as UTF-8 and would fail the whole batch.
        return reply if reply.isascii() else reply.encode(errors="replace").decode()
