"""eventlake: event ingestion and user-profile normalisation on Spark.

Topic logs of JSON events are decoded against a fixed schema, invalid
messages are set aside with a reason, and valid writes are upserted into a
table keyed by ``(user_id, timestamp)`` where the last write wins. Fetched
user documents are flattened into profiles and published as JSON messages.
Every transform is a DataFrame -> DataFrame function, so the same code runs
in batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
