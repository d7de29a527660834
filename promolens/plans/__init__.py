"""Runs: the analysis of all due campaigns and the export built on it."""
