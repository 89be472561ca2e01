"""Readers and writers: CSV feeds, store snapshots, exports."""
