"""Reusable operators that turn DataFrames into DataFrames or small fitted objects. None depends on file paths."""
