"""Novelty detectors that score how much a patient differs from the training population."""
