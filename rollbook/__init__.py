"""rollbook: training-course enrollment analytics on Spark.

The store is six tables (people, people_emails, courses, batches, enrollments,
certifications).  Feeds of uploaded CSV rows are cleaned and upserted into the
store; cohorts are searched with composable filters; dashboards, rosters and
profiles are reported; edits and duplicate merges are applied as change sets.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job and the work is spread over the cluster.
"""

from rollbook.store import Store, load_store, save_store

__all__ = ["Store", "load_store", "save_store"]
