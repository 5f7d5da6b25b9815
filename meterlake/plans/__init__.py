"""Predefined queries over a snapshot folder, each a function of ``(spark, folder)``.

Report queries read the snapshot directly. Job queries restore the snapshot into a scratch lake,
run the job there as a trial, and return what it wrote.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds a DuckDB reference
implementation over views named after the snapshot's tables. The tests compare the two results.
"""
