"""Incremental maintenance of current tables and reports, in batches or as streams."""
