"""``DataFrame -> DataFrame`` building blocks over flat viewing records.

Records are the output of :func:`viewlog.sources.records.flatten_records`:
``record_id, contract, mac, duration, app_name, file_path, file_name, log_date``.
"""
