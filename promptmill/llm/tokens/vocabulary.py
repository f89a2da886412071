"""A byte-level BPE vocabulary stored as NumPy arrays and loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from promptmill.llm.batches import lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for byte-level BPE encoding and decoding.

    The bytes of token ``i`` are ``spellings[spelling_bounds[i]:spelling_bounds[i + 1]]``. Merges are indexed by rank.
    ``adjacent[a, b]`` is true if byte ``b`` follows byte ``a`` in any token. The tables take about 2 MB
    for 50,000 tokens, regardless of corpus size.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    adjacent: np.ndarray
    spellings: np.ndarray
    spelling_bounds: np.ndarray
    special_ids: dict[str, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``NO_MERGE``, using binary search over the sorted pair keys."""
        keys = _encode_pair_keys(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )

    @property
    def byte_pair_ranks(self) -> np.ndarray:
        """Merge ranks of all 256 x 256 byte pairs. Building this table takes fewer lookups than ranking a batch."""
        return self.ranks(self.byte_ids[:, None], self.byte_ids)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE).read_text(
            encoding="utf-8"
        )
    )
    _require_plain_byte_level(config)
    ids = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    byte_chars = _bytes_to_unicode()
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
    bytes_by_id = {
        ids[token]: token.translate(unicode_to_byte).encode("latin-1")
        for token in ids.keys() - special_ids.keys()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    flat_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
    lengths = list(map(len, token_bytes))
    within_token = np.diff(np.repeat(np.arange(len(token_bytes)), lengths)) == 0
    adjacent = np.zeros((256, 256), bool)
    adjacent[flat_bytes[:-1][within_token], flat_bytes[1:][within_token]] = True

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        .reshape(-1, 3)
        .T
    )
    # Append a sentinel larger than every key so that binary search always returns a valid index.
    keys = np.append(_encode_pair_keys(left, right), np.iinfo(np.int64).max)
    ranks = np.argsort(keys).astype(np.int32)
    byte_ids = np.array([ids[char] for char in byte_chars], np.int32)
    return Vocabulary(
        byte_ids,
        keys[ranks],
        ranks,
        merged.copy(),
        adjacent,
        flat_bytes,
        lengths_to_offsets(lengths),
        special_ids,
    )


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer file characters: visible Latin-1 maps to itself, and the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks"
        )
