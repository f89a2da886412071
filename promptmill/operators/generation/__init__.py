"""Prompts, model calls, and the chains, extraction and routing built from them."""
