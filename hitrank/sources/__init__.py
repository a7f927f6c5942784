"""Reading raw log lines, log files and the landing tables."""

from hitrank.sources.logs import read_log_csv, read_log_files, scan_lines
from hitrank.sources.tables import read_table
from hitrank.sources.workspace import new_work_dir

__all__ = ["read_log_csv", "read_log_files", "read_table", "scan_lines", "new_work_dir"]
