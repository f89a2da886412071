"""Simple row-at-a-time reference implementations of chunking, embedding, search, parsing and chat memory."""

import hashlib
import json
import re
import unicodedata
from itertools import groupby

import numpy as np

WHITESPACE = " \t\r\n"


def md5(text: str | None) -> str | None:
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def n_words(text: str) -> int:
    return sum(
        not is_whitespace for is_whitespace, _ in groupby(text, WHITESPACE.__contains__)
    )


def chunks(text: str | None, size: int = 3000, overlap: int = 0) -> list[str]:
    def split_recursively(span: str, separators: list[str]) -> list[str]:
        while separators and separators[0] not in span:
            separators = separators[1:]
        pieces = list(span)
        if separators:
            first, *rest = span.split(separators[0])
            pieces = [
                piece
                for piece in [first, *(separators[0] + part for part in rest)]
                if piece
            ]
        completed, current, length = [], [], 0
        for piece in pieces:
            if length + len(piece) > size:
                completed.append("".join(current))
                while current and (length > overlap or length + len(piece) > size):
                    length -= len(current.pop(0))
            if len(piece) > size:
                completed += split_recursively(piece, separators[1:])
            else:
                current.append(piece)
                length += len(piece)
        return [*completed, "".join(current)]

    return [
        chunk.strip(WHITESPACE)
        for chunk in split_recursively(text or "", ["\n\n", "\n", " "])
        if chunk.strip(WHITESPACE)
    ]


def embedding(text: str | None) -> list[float] | None:
    if text is None:
        return None
    vector = [0.0] * 256
    for is_word, characters in groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    ):
        if is_word:
            token_hash = int(md5("".join(characters))[:8], 16)
            vector[token_hash % 256] += 1 if token_hash < 2**31 else -1
    return vector


def norm(vector: list[float] | None) -> float | None:
    return None if vector is None else float(np.linalg.norm(vector))


def is_valid_vector(vector: list | None, dimension: int) -> bool:
    is_complete = vector is not None and len(vector) == dimension and None not in vector
    return is_complete and bool(np.isfinite(vector).all()) and any(vector)


def brute_force_knn(
    queries: dict, corpus: dict, dimension: int, k: int | None = 4
) -> dict:
    """Return the top ``k`` ``(corpus key, cosine similarity)`` pairs per query key, or all pairs if ``k`` is None."""
    keys = sorted(
        key for key, vector in corpus.items() if is_valid_vector(vector, dimension)
    )
    matrix = np.array([corpus[key] for key in keys], float).reshape(
        len(keys), dimension
    )
    norms, hits = np.linalg.norm(matrix, axis=1), {}
    for query_key, vector in queries.items():
        scores = (
            matrix @ vector / (norms * norm(vector))
            if is_valid_vector(vector, dimension)
            else np.empty(0)
        )
        hits[query_key] = [
            (keys[row], float(scores[row]))
            for row in np.argsort(-scores.round(6), kind="stable")[:k]
        ]
    return hits


def parse_json_object(reply: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    parts = reply.split("```")
    try:
        text = parts[1].removeprefix("json") if len(parts) > 2 else reply
        value = json.loads(text, strict=False, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def facts(reply: str | None) -> tuple:
    """Parse a reply into ``(gift, delivery_days, price_value, parse_error)``."""
    parsed = None if reply is None else parse_json_object(reply)
    if parsed is None:
        return None, None, None, "no_reply" if reply is None else "invalid_json"
    if not parsed.keys() >= {"gift", "delivery_days", "price_value"}:
        return None, None, None, "missing_key"
    gift, days, prices = parsed["gift"], parsed["delivery_days"], parsed["price_value"]
    gift = gift == "true" if gift in ("true", "false") else gift
    days = (
        int(days) if isinstance(days, str) and re.fullmatch("-?[0-9]+", days) else days
    )
    prices = [prices] if isinstance(prices, str) else prices
    type_checks = [
        gift is None or isinstance(gift, bool),
        days is None or (type(days) is int and -(2**31) <= days < 2**31),
        prices is None
        or (isinstance(prices, list) and all(isinstance(item, str) for item in prices)),
    ]
    return (
        (gift, days, prices, None)
        if all(type_checks)
        else (None, None, None, "bad_type")
    )


def parse_route_decision(reply: str | None, question: str | None, route_names) -> tuple:
    """Parse a router reply into ``(route_status, route, input_used)``."""
    parsed = parse_json_object(reply or "") or {}
    if not isinstance(parsed.get("destination"), str) or not isinstance(
        parsed.get("next_inputs", 0), str | None
    ):
        return "invalid", "DEFAULT", question
    route = parsed["destination"].strip(WHITESPACE)
    input_used = question if parsed["next_inputs"] is None else parsed["next_inputs"]
    if route == "DEFAULT":
        return "default", route, input_used
    return (
        ("matched", route, input_used)
        if route in route_names
        else ("unknown", "DEFAULT", question)
    )


def exchanges(messages: list[dict]) -> dict[int, list[tuple[str, str]]]:
    by_turn = {(message["conv_id"], message["turn"]): message for message in messages}
    exchanges_by_conv = {conv_id: [] for conv_id, _ in by_turn}
    for (conv_id, turn), request in sorted(by_turn.items()):
        reply = by_turn.get((conv_id, turn + 1), {"role": None})
        if (request["role"], reply["role"]) == ("user", "assistant") and None not in (
            request["text"],
            reply["text"],
        ):
            exchanges_by_conv[conv_id].append((request["text"], reply["text"]))
    return exchanges_by_conv


class ReferenceMemory:
    """Chat memory for one conversation. ``size`` computes each entry's cost against ``budget``."""

    def __init__(
        self, initial_exchanges=(), budget=float("inf"), size=n_words, summarizes=False
    ):
        self.budget = budget
        self.size = size
        self.summarizes = summarizes
        self.entries = []
        self.total = 0
        self.summary = None
        for user_text, assistant_text in initial_exchanges:
            self.save(user_text, assistant_text)

    def save(self, user_text: str, assistant_text: str) -> None:
        self.entries += [f"Human: {user_text}", f"AI: {assistant_text}"]
        self.total += sum(map(self.size, self.entries[-2:]))
        evicted = []
        while self.total > self.budget:
            evicted.append(self.entries.pop(0))
            self.total -= self.size(evicted[-1])
        if evicted and self.summarizes:
            self.summary = md5(
                f"Summary: {self.summary or ''}\nNew: " + "\n".join(evicted)
            )

    def history(self) -> str:
        return "\n".join(
            ([f"System: {self.summary}"] if self.summary else []) + self.entries
        )
