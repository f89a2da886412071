"""Retries, rate limiting and concurrency for model service calls within a Spark task."""

import random
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import SparkSession


class ServiceError(Exception):
    """Raised by a client to indicate whether a failed request can be retried, and after how many seconds."""

    def __init__(self, message: str, retryable: bool = True, retry_after: float = 0.0):
        super().__init__(message)
        self.retryable = retryable
        self.retry_after = retry_after


@dataclass(frozen=True)
class CallLimits:
    """Retry, concurrency and rate limits for a job's calls to a service.

    Attributes:
        max_attempts: Maximum number of attempts per request.
        backoff_seconds: Maximum backoff before the first retry. Doubles with each subsequent retry.
        concurrency: Maximum in-flight requests per task. Values above 1 require a thread-safe client.
        requests_per_second: Job-wide rate limit, including retries.
        task_slots: Number of tasks that can run concurrently, each with an equal share of the rate limit.
            Defaults to the session's default parallelism; set it explicitly if the cluster autoscales.
    """

    max_attempts: int = 3
    backoff_seconds: float = 1.0
    concurrency: int = 1
    requests_per_second: float | None = None
    task_slots: int | None = None

    def __post_init__(self):
        for name in (
            "max_attempts",
            "concurrency",
            "requests_per_second",
            "task_slots",
        ):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    def shared_by(self, n_callers: int) -> Self:
        """Return limits with the request rate split evenly across ``n_callers`` concurrent callers."""
        if self.requests_per_second is None:
            return self
        return replace(self, requests_per_second=self.requests_per_second / n_callers)

    def per_task(self, spark: SparkSession) -> Self:
        """Return the limits for a single task in this Spark session."""
        return replace(
            self.shared_by(self.task_slots or spark.sparkContext.defaultParallelism),
            task_slots=1,
        )


class CallResult(NamedTuple):
    """The result of a request: ``content`` on success, or the last attempt's ``error`` on failure."""

    content: Any
    attempts: int
    error: str | None


class ServiceCaller:
    """Executes a task's service calls with retries and rate limiting."""

    def __init__(self, limits: CallLimits):
        self._limits = limits
        self._lock = threading.Lock()
        self._last_start = time.monotonic()

    def call(self, send: Callable[[int], Any]) -> CallResult:
        """Call ``send(attempt)``, retrying with exponential backoff. Attempt numbers start at 1."""
        attempt = 1
        while True:
            self._wait_for_turn()
            try:
                return CallResult(send(attempt), attempt, None)
            except Exception as error:
                if attempt == self._limits.max_attempts or not getattr(
                    error, "retryable", True
                ):
                    return CallResult(None, attempt, f"{type(error).__name__}: {error}")
                backoff = (
                    self._limits.backoff_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1)
                )
                _pause(max(backoff, getattr(error, "retry_after", 0.0)))
            attempt += 1

    def _wait_for_turn(self) -> None:
        if self._limits.requests_per_second is None:
            return
        with self._lock:
            now = time.monotonic()
            start = self._last_start = max(
                now, self._last_start + 1 / self._limits.requests_per_second
            )
        _pause(start - now)


def map_concurrently(func: Callable, items: Sequence, concurrency: int) -> list:
    """Apply ``func`` to each item using up to ``concurrency`` threads and return results in input order."""
    if concurrency == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(concurrency) as pool:
        return list(pool.map(func, items))


def _pause(seconds: float) -> None:
    if seconds > 0:
        time.sleep(seconds)
