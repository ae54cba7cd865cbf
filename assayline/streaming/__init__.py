"""Incremental streaming jobs. Each call processes new data since its checkpoint, updates its output and stops."""
