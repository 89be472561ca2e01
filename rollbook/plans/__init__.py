"""Jobs: each reads tables from a folder and returns the DataFrame a user asks for.

A job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` for the
store tables, the feed and the change sets.  Optional keyword arguments are the
job's parameters; their defaults are a typical request.
"""
