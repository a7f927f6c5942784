"""The reports kept current over log files as they land (Structured Streaming).

Sources are folders that receive landed-line files (``file_id, line_no,
line``); every query keeps its progress in a checkpoint folder, so it can be
stopped and restarted -- or lose executors -- without losing or double
counting rows.
"""
