"""Operators that turn raw documents and web pages into training data for language models.

This package builds on the rest of Skerry; no other Skerry package depends on it.
"""
