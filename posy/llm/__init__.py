"""Preparation of language-model training data: filtering, de-duplication, tokens, shards and archives."""
