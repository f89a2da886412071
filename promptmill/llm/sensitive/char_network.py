"""A character-level CNN that scores a text span in context (based on Kim, EMNLP 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from promptmill.llm.batches import chunk_by_weight
from promptmill.llm.fitting import Adam, sigmoid
from promptmill.llm.sensitive.detection import Candidate, Span

# Window layout in characters: left context, span content and right context.
_BEFORE, _INSIDE, _AFTER = 32, 44, 12
_ALPHABET = 128
_EMBEDDING = 16
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
# Pooling regions: far left context, near left context, span prefix, rest of the span and right context.
_POOLING_REGIONS = (
    slice(0, 14),
    slice(14, 29),
    slice(29, 35),
    slice(35, 74),
    slice(74, 84),
)
_BATCH_SIZE = 64


@dataclass(frozen=True)
class CharNetwork:
    """A CNN with an embedding, a convolution, max and mean pooling per region, one hidden layer and a logit output.

    All matrix products are batches of small matrices, so BLAS stays single-threaded and does not compete with Spark.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharNetwork":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, np.prod(shape[:-1] or shape) ** -0.5, shape).astype(
                np.float32
            )

        return cls(
            rng.normal(0, 0.3, (_ALPHABET, _EMBEDDING)).astype(np.float32),
            init_weights(_WIDTH * _EMBEDDING, _FILTERS),
            np.zeros(_FILTERS, np.float32),
            init_weights(2 * len(_POOLING_REGIONS), _FILTERS, _HIDDEN),
            np.zeros(_HIDDEN, np.float32),
            init_weights(_HIDDEN),
        )

    @classmethod
    def fit(
        cls, candidates: Sequence[Candidate], labels: np.ndarray, n_steps: int = 900
    ) -> "CharNetwork":
        """Minimise the log loss on random mini-batches of windows. Each window inherits its candidate's label."""
        indices, windows = zip(
            *(
                (i, window)
                for i, candidate in enumerate(candidates)
                for window in _extract_windows(*candidate)
            )
        )
        char_ids = _encode_windows(windows)
        labels = labels[list(indices)].astype(np.float32)
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        for learning_rate, step_fraction in ((0.006, 0.8), (0.001, 0.2)):
            optimiser = Adam(list(vars(network).values()), learning_rate)
            for batch in rng.integers(
                len(char_ids), size=(round(step_fraction * n_steps), _BATCH_SIZE)
            ):
                optimiser.step(network.gradients(char_ids[batch], labels[batch]))
        return network

    def __call__(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return each candidate's logit. A long span is covered by several windows and gets their maximum logit."""
        scores = np.full(len(candidates), -np.inf)
        windows = (
            (i, window)
            for i, candidate in enumerate(candidates)
            for window in _extract_windows(*candidate)
        )
        for batch in chunk_by_weight(windows, lambda _: 1, _BATCH_SIZE):
            indices, texts = zip(*batch)
            np.maximum.at(
                scores, list(indices), self.layers(_encode_windows(texts))[-1]
            )
        return scores

    def layers(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass on a batch of windows and return each layer's output, ending with the logits."""
        embedded = self.embedding[char_ids].reshape(len(char_ids), -1)
        patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ].transpose(1, 0, 2)
        conv_out = np.maximum(patches @ self.filters + self.filter_bias, 0)
        pooled = np.stack(
            [
                pool(conv_out[region], axis=0)
                for region in _POOLING_REGIONS
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum((pooled @ self.hidden).sum(axis=0) + self.hidden_bias, 0)
        return patches, conv_out, pooled, hidden, hidden @ self.output

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each parameter, in field order."""
        patches, conv_out, pooled, hidden, logits = self.layers(char_ids)
        d_logits = (sigmoid(logits) - labels) / len(char_ids)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden.mT).reshape(
            len(_POOLING_REGIONS), 2, len(char_ids), _FILTERS
        )
        d_conv_out = np.empty_like(conv_out)
        for region, (d_max, d_mean) in zip(_POOLING_REGIONS, d_pooled):
            is_max = conv_out[region] == conv_out[region].max(axis=0)
            d_conv_out[region] = is_max * (
                d_max / is_max.sum(axis=0, dtype=d_max.dtype)
            ) + d_mean / len(is_max)
        d_conv_out *= conv_out > 0

        d_embedded = np.zeros((*char_ids.T.shape, _EMBEDDING), self.embedding.dtype)
        for offset, kernel_slice in enumerate(np.split(self.filters, _WIDTH)):
            d_embedded[offset : offset + len(d_conv_out)] += d_conv_out @ kernel_slice.T
        flat_idx = char_ids.T[..., None].astype(np.intp) * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        return [
            np.bincount(
                flat_idx.ravel(), d_embedded.ravel(), self.embedding.size
            ).reshape(self.embedding.shape),
            (patches.mT @ d_conv_out).sum(axis=0),
            d_conv_out.sum(axis=(0, 1)),
            pooled.mT @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
        ]


def _extract_windows(text: str, span: Span) -> list[str]:
    before = text[max(span.start - _BEFORE, 0) : span.start].rjust(_BEFORE, "\0")
    after = text[span.end : span.end + _AFTER].ljust(_AFTER, "\0")
    starts = [
        *range(span.start, span.end - _INSIDE, _INSIDE),
        max(span.start, span.end - _INSIDE),
    ]
    return [
        before
        + text[start : min(start + _INSIDE, span.end)].ljust(_INSIDE, "\0")
        + after
        for start in starts
    ]


def _encode_windows(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as ASCII codes, replacing non-ASCII characters with ``?`` and lowercasing the context."""
    joined = "".join(windows).encode("ascii", "replace")
    char_ids, lower_ids = (
        np.frombuffer(text, np.uint8).reshape(len(windows), -1)
        for text in (joined, joined.lower())
    )
    return np.hstack(
        [lower_ids[:, :_BEFORE], char_ids[:, _BEFORE:-_AFTER], lower_ids[:, -_AFTER:]]
    )
