"""Sources and sinks: table reads, WARC archive scans, text/JSON outputs."""
