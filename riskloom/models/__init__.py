"""Classifier training on Spark, tuning, cross-fitting and bundling for serving."""
