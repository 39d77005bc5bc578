"""Scans, sinks and published layers."""
