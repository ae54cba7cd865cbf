"""Data sources and sinks: tables, document exports and logs."""
