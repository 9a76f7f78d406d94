"""Preparation of text corpora and embeddings for language-model training.

Every module holds one operator with its own interface; ``queries`` applies
each of them to the whole tables of a folder. Nothing outside this subpackage
depends on it.
"""
