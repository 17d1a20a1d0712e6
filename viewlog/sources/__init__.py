"""Readers and writers.

* :mod:`viewlog.sources.tables`    -- named Parquet tables of a data folder
* :mod:`viewlog.sources.json_logs` -- landing folders of daily JSON Lines files
* :mod:`viewlog.sources.records`   -- envelope rows to flat, dated viewing records
* :mod:`viewlog.sources.lines`     -- raw JSON text lines to records or quarantine
* :mod:`viewlog.sources.sinks`     -- table writers (plain and partition overwrite)
* :mod:`viewlog.sources.versioned` -- tables published in whole versions with a commit log
* :mod:`viewlog.sources.state`     -- where jobs keep durable state; lineage cuts
"""
