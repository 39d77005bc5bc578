"""Operators: functions from DataFrames to DataFrames, composable with ``DataFrame.transform``."""
