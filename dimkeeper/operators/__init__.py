"""DataFrame transformations used by the jobs, streams and queries."""
