"""End-to-end jobs: each reads its tables from a folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables as
``<name>.parquet``. Jobs that publish a table write it under the session's shared folder
(see :mod:`vintage.sources.tables`) and return the table as written.
"""
