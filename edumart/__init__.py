"""edumart: the data work of an online-course analytics warehouse, as Spark DataFrame jobs.

Raw feeds (users, courses, instructors, campaigns, enrollments, course views,
completions, feedbacks and the click stream) land as bronze tables.  Staging
types them and keys them with hashed surrogate keys (silver); the gold layer
holds a star schema, a per user/course/stage funnel, the marketing funnel mart
and the measures behind the marketing dashboard.  Incremental loads, type-2
history and declarative data tests keep the layers current and honest.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans partial (map-side) aggregation before each shuffle.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
