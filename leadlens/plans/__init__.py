"""Whole jobs and per-report entry points taking (spark, source_dir)."""
