"""Uncertainty estimates for accuracy: posteriors, intervals and sampler trace diagnostics."""
