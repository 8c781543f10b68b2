"""Readers and writers for input tables, served models, job outputs and the prediction history."""
