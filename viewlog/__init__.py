"""viewlog: viewing-log analytics on Spark.

Daily JSON Lines exports of a pay-TV / video service record, per subscriber
contract and app, how long something was watched.  The log date exists only
in the file name.  This package turns such logs into per-subscriber profiles
(category totals, favourite category, taste, activeness, segment, usage tier)
and into the reports a data team runs around them: reach, retention, data
quality, device sharing, stored-profile maintenance, streaming variants and a
few models.

Layout:

* ``viewlog.sources``   -- readers (JSON folders, raw lines, Parquet tables) and sinks
* ``viewlog.functions`` -- ``Column`` builders: file dates, labels, key clean-up
* ``viewlog.operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``viewlog.plans``     -- end-to-end jobs of ``(spark, data_dir) -> DataFrame``
* ``viewlog.streaming`` -- Structured Streaming versions of the jobs

Everything is built from Spark's own DataFrame operators; no job collects data
to the driver.
"""

__version__ = "0.1.0"
