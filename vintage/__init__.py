"""Cohort lifetime-value reports and keyed time-series analysis on Spark DataFrames.

Subpackages:

- ``sources``: readers with explicit schemas, current-row reduction of raw deliveries,
  CSV record parsing, and table writers.
- ``functions``: column expressions (months, money rounding, spend tiers, statistics).
- ``operators``: DataFrame -> DataFrame building blocks (cohorts, tiers, ledger checks,
  series transforms, correlograms, unit-root tests, autoregressions).
- ``plans``: end-to-end jobs that read tables from a folder and return result DataFrames.
- ``streaming``: Structured Streaming jobs that keep current tables and reports up to date.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
