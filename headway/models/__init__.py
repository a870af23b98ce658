"""Fitting, evaluating and applying delay models."""
