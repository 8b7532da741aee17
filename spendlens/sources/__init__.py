"""Sources and sinks: archive scans, the raw table with its load log, price index
files and CSV exports."""
