"""Structured Streaming versions of the viewing-log jobs.

Sources read landed tables or folders as streams (:mod:`viewlog.streaming.sources`);
stateful operators are Spark's own streaming aggregations, checkpointed in a
shared folder; sinks are exactly-once (:mod:`viewlog.streaming.sinks`).
"""
