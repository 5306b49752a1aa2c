"""reviewloom: review analytics on Spark.

Loads uploaded review files into an append-only staging table, curates them
into one row per review, maps free-form business tags onto ten general
categories, answers ranking and rating questions over the joined "golden"
review table, and enriches review text with sentiment scores and clustered
themes. Every step is a DataFrame (or Structured Streaming) job.
"""

__all__ = ["session"]
