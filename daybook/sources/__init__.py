"""Sources and sinks: delivered-line tables, CSV landing folders, stored tables, CSV export."""
