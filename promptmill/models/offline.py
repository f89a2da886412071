"""Offline models for dry runs and lexical search."""

import hashlib
import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promptmill.models.calls import CallLimits, ServiceError
from promptmill.models.chat import ChatModel, ChatRequest
from promptmill.models.embedders import Embedder

_WORD_SEPARATOR_PATTERN = re.compile(r"[^\w\n]")


def _digest(request: ChatRequest) -> str:
    return hashlib.md5(request.prompt.encode()).hexdigest()


def _unreliable_digest(request: ChatRequest) -> str:
    digest = _digest(request)
    if digest[0] == "0" or (digest[0] in "12" and request.attempt == 1):
        raise ServiceError(f"the endpoint did not answer attempt {request.attempt}")
    return digest


# Returns the prompt's MD5, so a dry run can verify the exact prompt for each row at no API cost.
DIGEST_MODEL = ChatModel(lambda: _digest, name="digest")

# Like DIGEST_MODEL, but simulates an outage: 1 in 16 prompts always fails and 2 in 16 fail on the first attempt.
UNRELIABLE_DIGEST_MODEL = ChatModel(
    lambda: _unreliable_digest, CallLimits(backoff_seconds=0), name="digest"
)


def _digest_facts(request: ChatRequest) -> str:
    digest = _digest(request._replace(prompt=f"{request.attempt}:{request.prompt}"))
    facts = {
        "Gift" if digest[0] == "1" else "gift": digest[1] < "4",
        "delivery_days": 2.5 if digest[0] == "2" else int(digest[2], 16) - 1,
        "price_value": [digest],
    }
    return digest if digest[0] == "0" else _to_fenced_json(facts)


# Derives review facts from the MD5 of the attempt and prompt. 3 in 16 responses are invalid, to exercise retries.
DIGEST_FACTS_MODEL = ChatModel(lambda: _digest_facts, name="digest-facts")


def digest_router(destinations: Sequence[str]) -> ChatModel:
    """Create a dry-run router that selects a destination from the prompt's MD5.

    On average, 4 in 16 responses rewrite the input and 2 in 16 are invalid.
    """

    def route(request: ChatRequest) -> str:
        digest = _digest(request)
        decision = {
            "destination": (
                digest
                if digest[-1] == "1"
                else destinations[int(digest[:8], 16) % len(destinations)]
            ),
            "next_inputs": f"Reworded: {digest}" if digest[-1] in "2345" else None,
        }
        return digest if digest[-1] == "0" else _to_fenced_json(decision)

    return ChatModel(lambda: route, name="digest-router")


def echo_endpoint(body: dict) -> dict:
    """Return a dry-run chat response that echoes the request's keys, token limit and message MD5."""
    digest = hashlib.md5(body["messages"][0]["content"].encode()).hexdigest()
    return {
        "choices": [
            {
                "message": {
                    "content": f"{','.join(sorted(body))}|{body.get('max_tokens')}|{digest}"
                }
            }
        ]
    }


def _to_fenced_json(payload: dict) -> str:
    return f"```json\n{json.dumps(payload, separators=(',', ':'))}\n```"


def find_word_occurrences(
    texts: Sequence[str],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tokenize a batch of texts into lowercase alphanumeric words.

    Returns the vocabulary, plus the text index and vocabulary index of each occurrence.
    Arrow splits on whitespace and deduplicates first, so Python processes each distinct token only once.
    """
    tokens_by_text = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    tokens = tokens_by_text.flatten().dictionary_encode()
    lines = _WORD_SEPARATOR_PATTERN.sub(
        " ", "\n".join(tokens.dictionary.to_pylist()).lower().replace("_", " ")
    )
    words_by_token = pc.split_pattern(pa.array(lines.split("\n")), " ")
    words = words_by_token.flatten().dictionary_encode()
    occurrences = pa.ListArray.from_arrays(words_by_token.offsets, words.indices).take(
        tokens.indices
    )
    text_indices = (
        pc.list_parent_indices(tokens_by_text)
        .take(pc.list_parent_indices(occurrences))
        .to_numpy()
    )
    word_indices = occurrences.flatten().to_numpy()
    non_empty_mask = word_indices != words.dictionary.index("").as_py()
    return (
        words.dictionary.to_pylist(),
        text_indices[non_empty_mask],
        word_indices[non_empty_mask],
    )


def create_hashing_embedder(dimension: int = 256) -> Embedder:
    """Create a signed feature hashing embedder (Weinberger et al., 2009) for lexical, not semantic, matching.

    The first 32 bits of a word's MD5 determine its bucket, and the most significant bit determines its sign.
    Vectors hold unnormalised sums, so their dot products are exact.
    """

    def embed(texts: Sequence[str]) -> np.ndarray:
        vocabulary, text_indices, word_indices = find_word_occurrences(texts)
        hashes = np.frombuffer(
            b"".join([hashlib.md5(word.encode()).digest()[:4] for word in vocabulary]),
            ">u4",
        )
        buckets = hashes % dimension
        signs = np.where(hashes < 2**31, 1.0, -1.0)
        sums = np.bincount(
            text_indices * dimension + buckets[word_indices],
            signs[word_indices],
            len(texts) * dimension,
        )
        return sums.reshape(len(texts), dimension)

    return Embedder(
        f"hash{dimension}", dimension, lambda: embed, 10_000, CallLimits(max_attempts=1)
    )


HASHING_EMBEDDER = create_hashing_embedder()
