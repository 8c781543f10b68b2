"""Re-export the scratch table helpers that corpus operators use for intermediate results."""

from riskloom.sources.scratch import PARQUET_OPTIONS, Store, scratch_tables

__all__ = ["PARQUET_OPTIONS", "Store", "scratch_tables"]
