"""Clients for hosted services with OpenAI-compatible chat and embedding APIs."""

import json
import logging
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from promptmill.models.calls import CallLimits, ServiceError
from promptmill.models.chat import ChatModel, ChatRequest
from promptmill.models.embedders import Embedder
from promptmill.models.offline import DIGEST_MODEL, HASHING_EMBEDDER

log = logging.getLogger(__name__)

Transport = Callable[[dict], dict]
RequestHook = Callable[[dict], dict]

# Retryable 4xx status codes: Request Timeout and Too Many Requests.
_TRANSIENT_STATUSES = (408, 429)


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts a JSON body and returns the parsed JSON response.

    ``key_variable`` names the environment variable that holds the API key on the executors,
    so the key itself never appears in query plans, Spark config or logs.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0

    def __call__(self, body: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        if self.key_variable:
            request.add_unredirected_header("Authorization", f"Bearer {self._key()}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            retry_after = error.headers.get("Retry-After", "")
            raise ServiceError(
                f"HTTP {error.code} {error.reason}",
                retryable=error.code in _TRANSIENT_STATUSES or error.code >= 500,
                retry_after=float(retry_after) if retry_after.isdigit() else 0.0,
            ) from error

    def _key(self) -> str:
        if self.key_variable not in os.environ:
            raise ServiceError(
                f"{self.key_variable} is not set on the executors", retryable=False
            )
        return os.environ[self.key_variable]


def create_hosted_chat_model(
    transport: Transport,
    name: str,
    limits: CallLimits = CallLimits(),
    request_hook: RequestHook | None = None,
) -> ChatModel:
    """Create a chat model that calls ``transport``. ``request_hook`` adapts request bodies for non-standard APIs."""

    def send(request: ChatRequest) -> str:
        body = {"model": name, **request.body()}
        return transport(request_hook(body) if request_hook else body)["choices"][0][
            "message"
        ]["content"]

    return ChatModel(lambda: send, limits, name=name)


def create_hosted_embedder(
    transport: Transport,
    name: str,
    dimension: int,
    batch_size: int = 64,
    limits: CallLimits = CallLimits(),
) -> Embedder:
    """Create an embedder that calls ``transport`` with up to ``batch_size`` texts per request."""

    def send(texts: Sequence[str]) -> list[list[float]]:
        items = transport({"model": name, "input": list(texts)})["data"]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]

    return Embedder(name, dimension, lambda: send, batch_size, limits)


def is_configured(spark: SparkSession, service: str) -> bool:
    """Return whether the Spark config sets a URL for ``service`` (``chat`` or ``embedding``)."""
    return bool(_ServiceSettings(spark, service).get("url"))


def configured_chat_model(
    spark: SparkSession,
    request_hook: RequestHook | None = None,
    fallback: Transport | None = None,
) -> ChatModel:
    """The service named by the ``spark.promptmill.chat.*`` settings, with ``reshape`` applied to every request.

    Without a URL it is a dry run: against ``stand_in``, which replaces only the endpoint, or else with digests.
    """
    settings = _ServiceSettings(spark, "chat")
    if settings.get("url"):
        return create_hosted_chat_model(
            settings.endpoint(),
            settings.require("model"),
            settings.limits(),
            request_hook,
        )
    log.warning(
        "%s is not set; this is a dry run that answers with digests",
        settings.key("url"),
    )
    return (
        create_hosted_chat_model(fallback, "stand-in", settings.limits(), request_hook)
        if fallback
        else DIGEST_MODEL
    )


def get_configured_embedder(spark: SparkSession) -> Embedder:
    """The service named by the ``spark.promptmill.embedding.*`` settings; without a URL, a dry run."""
    settings = _ServiceSettings(spark, "embedding")
    if not settings.get("url"):
        log.warning(
            "%s is not set; this is a dry run that embeds by hashing",
            settings.key("url"),
        )
        return HASHING_EMBEDDER
    dimension = int(settings.require("dimension"))
    batch_size = int(settings.get("batchSize", "64"))
    return create_hosted_embedder(
        settings.endpoint(),
        settings.require("model"),
        dimension,
        batch_size,
        settings.limits(),
    )


@dataclass(frozen=True)
class _ServiceSettings:
    spark: SparkSession
    service: str

    def key(self, name: str) -> str:
        return f"spark.promptmill.{self.service}.{name}"

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.spark.conf.get(self.key(name), default)

    def require(self, name: str) -> str:
        value = self.get(name)
        if not value:
            raise ValueError(f"Set {self.key(name)}")
        return value

    def endpoint(self) -> HttpEndpoint:
        return HttpEndpoint(
            self.require("url"),
            self.get("keyVariable"),
            float(self.get("timeoutSeconds", "60")),
        )

    def limits(self) -> CallLimits:
        rate_limit = self.get("requestsPerSecond")
        task_slots = self.get("taskSlots")
        return CallLimits(
            max_attempts=int(self.get("maxAttempts", "5")),
            concurrency=int(self.get("concurrency", "8")),
            requests_per_second=float(rate_limit) if rate_limit else None,
            task_slots=int(task_slots) if task_slots else None,
        )
