"""Capture jobs. Each reads a lake snapshot, processes it and commits the next version."""
