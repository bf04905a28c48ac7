"""Sources and sinks: feed tables, decoded lines, snapshots, CSV and JSON output."""
