"""Synthetic filler text that surrounds the built-in training examples of the small models."""

import string
from random import Random

_COMMON_WORDS = (
    "the of and to a in is that it was for on are as with they at be this from have or by one had not but what all "
    "were when we there can an your which their said if do will each about how up out then many some so these would "
    "other into has more two like see time could no make than first been its who now people my made over did down "
    "only way find use may water long little very after der die und nicht mit le la les et des el los que por"
).split()
_LETTERS = "eeeeeeaaaaiiiooouttttnnnnsssrrrhhllddcmfpgwybvkzqéèüñ"
# Word separators: mostly spaces, with occasional delimiters typical of tables and spam.
_SEPARATORS = (" ",) * 12 + (
    " | ",
    ", ",
    "!! ",
    "### ",
    "$$$ ",
    "*** ",
    "%%% ",
    "&&& ",
    "\n",
)


def random_word(rng: Random) -> str:
    return "".join(rng.choices(_LETTERS, k=rng.randint(2, 11)))


def random_ascii_word(rng: Random) -> str:
    return (
        rng.choice(string.ascii_lowercase)
        + random_word(rng).encode("ascii", "ignore").decode()
        + "e"
    )


def words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate a mix of common and random words, so that a model does not overfit to one language."""
    count = rng.randint(min_words, max_words)
    sampled_words = (
        rng.choice(_COMMON_WORDS) if rng.random() < 0.5 else random_word(rng)
        for _ in range(count)
    )
    text = rng.choice(_SEPARATORS).join(sampled_words)
    return text.upper() if rng.random() < 0.04 else text


def random_sentences(rng: Random, min_sentences: int, max_sentences: int) -> str:
    return " ".join(
        words(rng, 1, 22).capitalize() + "."
        for _ in range(rng.randint(min_sentences, max_sentences))
    )


def characters(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def fill_random_digits(rng: Random, pattern: str) -> str:
    """Replace each ``#`` in ``pattern`` with a random digit."""
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in pattern
    )
