"""Preparing text for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (quality scoring, personal data,
repeated passages, near and exact copies, main text of web pages, repeated lines, token
counts, byte-level encoding, benchmark leakage); :mod:`vintage.llm.jobs` applies them to the
tables of a folder. Operations take any DataFrame with an id and a text column, ignore its
other columns, read a null text as an empty one, and return an empty result for an empty table.
"""
