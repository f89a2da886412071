"""Conversation memory and chat operators for message logs.

The entry points are ``memory`` and ``chat``. Internally, ``transcripts`` pairs messages into exchanges,
``tails`` applies the ``retention`` policies in parallel, and ``replay`` handles cases where the next step
depends on a model response.
"""
