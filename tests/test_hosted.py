"""Tests for hosted model services. The HTTP layer is mocked, and the URLs and API key are fake."""

import io
import json
import time
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from promptmill.models import calls
from promptmill.models.calls import CallLimits
from promptmill.models.chat import ChatSession
from promptmill.models.embedders import EmbeddingSession
from promptmill.models.hosted import (
    HttpEndpoint,
    configured_chat_model,
    get_configured_embedder,
    create_hosted_chat_model,
)
from promptmill.operators.generation.chains import Step, run_named_chain
from promptmill.plans import hosted, hosted_sql
from tests.support import plain
from tests.support.helpers import (
    assert_rows_equal,
    make_recording_model,
    collect_rows,
    run_sql,
)

URL = "https://models.invalid/v1"


def completion(text: str) -> dict:
    return {"choices": [{"message": {"content": text}}]}


def make_http_error(status: int, **headers) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(URL, status, "refused", headers, None)


@pytest.fixture
def service(monkeypatch):
    """Mock an HTTP service that replays ``answers`` and records ``requests`` and the ``pauses`` between them."""
    mock_service = SimpleNamespace(answers=[], requests=[], pauses=[])

    def fake_urlopen(request, timeout):
        mock_service.requests.append(request)
        response = mock_service.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(calls, "_pause", mock_service.pauses.append)
    return mock_service


def test_chat_request_includes_prompt_options_and_api_key(service, monkeypatch):
    monkeypatch.setenv("CHAT_KEY", "made-up-key")
    settings = {"url": URL, "model": "small", "keyVariable": "CHAT_KEY"}
    session = SimpleNamespace(
        conf={
            f"spark.promptmill.chat.{name}": value for name, value in settings.items()
        }
    )
    service.answers = [completion("hello")]
    assert ChatSession(configured_chat_model(session), 0.3, 128).ask("hi") == (
        "hello",
        1,
        None,
    )
    (request,) = service.requests
    assert (request.full_url, request.get_header("Authorization")) == (
        URL,
        "Bearer made-up-key",
    )
    message = {"role": "user", "content": "hi"}
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [message],
        "temperature": 0.3,
        "max_tokens": 128,
    }


def test_retries_transient_errors_with_backoff_but_not_bad_requests(service):
    session = ChatSession(create_hosted_chat_model(HttpEndpoint(URL), "small"))
    service.answers = [
        make_http_error(429, **{"Retry-After": "7"}),
        make_http_error(503),
        completion("ok"),
        make_http_error(400),
    ]
    assert session.ask("hi") == ("ok", 3, None)
    assert session.ask("hi") == (None, 1, "ServiceError: HTTP 400 refused")
    assert service.pauses == [7, pytest.approx(1.5, abs=0.5)]


def test_embeddings_are_batched_and_returned_in_input_order(service):
    settings = {
        "url": URL,
        "model": "tiny",
        "dimension": "1",
        "batchSize": "2",
        "concurrency": "1",
    }
    session = SimpleNamespace(
        conf={
            f"spark.promptmill.embedding.{name}": value
            for name, value in settings.items()
        }
    )
    batches = [[(1, [2]), (0, [1])], [(0, [3])], [(0, [4, 4])]]
    service.answers = [
        {"data": [{"index": i, "embedding": vector} for i, vector in batch]}
        for batch in batches
    ]
    embedding_session = EmbeddingSession(get_configured_embedder(session))
    assert embedding_session.embed(["a", "b", "c"]).tolist() == [[1], [2], [3]]
    assert [json.loads(request.data)["input"] for request in service.requests] == [
        ["a", "b"],
        ["c"],
    ]
    with pytest.raises(ValueError, match="shape"):
        embedding_session.embed(["d"])


@pytest.mark.parametrize(
    "limit", ["max_attempts", "concurrency", "requests_per_second", "task_slots"]
)
def test_limits_must_be_positive(limit):
    with pytest.raises(ValueError, match=limit):
        CallLimits(**{limit: 0})


def test_rate_limit_applies_across_tasks_threads_and_chain_steps(spark):
    model, _ = make_recording_model(
        spark, lambda _prompt: str(time.time()), requests_per_second=60, concurrency=4
    )
    steps = [Step("{id}", model, "first"), Step("{first}", model, "second")]
    result_df = run_named_chain(
        spark.range(60, numPartitions=3), steps, ["id"], ["first", "second"]
    )
    timestamps = sorted(
        float(ts)
        for row in collect_rows(result_df.select("first", "second"))
        for ts in row
    )
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[60:]))
        > 0.9
    )


def test_hosted_generation_matches_reference_sql(spark, awkward_dir):
    model = create_hosted_chat_model(
        lambda body: completion(plain.md5(body["messages"][0]["content"])), "small"
    )
    replies_df = hosted.hosted_model_generation(spark, awkward_dir, model=model)
    assert_rows_equal(replies_df, run_sql(awkward_dir, hosted_sql.TASK_REPLIES)[1])
