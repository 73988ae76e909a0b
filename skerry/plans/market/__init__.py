"""Pipelines for quotes, options and download requests, from raw responses to aligned price tables."""
