"""DataFrame -> DataFrame operators for cohorts, ledger checks and time series."""
