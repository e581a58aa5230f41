"""encore: playlist snapshot analytics on Apache Spark.

Raw playlist API snapshots are validated and flattened into song, album and
artist feeds, loaded into append-only staging tables, merged into a star
schema (three dimensions and a song fact) and reported on, in batch or as
Structured Streaming jobs. Every step is a DataFrame plan: Spark partitions,
shuffles and optimises the work.
"""

__version__ = "0.1.0"
