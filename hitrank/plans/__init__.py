"""Ready-made queries and jobs.

Each query function takes ``(spark, tables_dir)``: the folder holding the
landing tables (``access_lines``, ``landed_files``, ``report_runs``,
``status_codes``, ``host_labels``) as Parquet datasets.  It builds a lazy
DataFrame; nothing runs until the caller acts on it, except for jobs whose
purpose is to write output.
"""
