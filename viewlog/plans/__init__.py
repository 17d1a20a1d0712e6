"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the domain's Parquet
tables (see :mod:`viewlog.sources.tables`), plus keyword parameters with
defaults, and returns the result ``DataFrame`` without running it.  Jobs that
maintain stored tables also write them (see their docstrings).

Where a job's result can be stated in SQL, the module holding it also holds
that statement as an upper-case ``*_SQL`` constant: standard SQL over the
tables as views of their names, used to cross-check the job in tests.
"""
