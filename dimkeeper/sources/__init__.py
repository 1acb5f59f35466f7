"""Data sources and sinks: the API, landed pages, exported tables and the lake."""
