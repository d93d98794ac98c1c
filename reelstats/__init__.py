"""reelstats: movie-rating analytics on Apache Spark.

From a feed of votes and a changing title catalogue the library maintains
monthly totals per movie (votes, rating sum and exact distinct voters) and
detects movies that are both heavily and highly rated in hopping day windows.
It parses raw CSV and JSON messages with quarantine of bad rows, exports the
results as CSV, JSON and schema-carrying envelopes, upserts them into keyed
serving tables, and runs the same jobs as Structured Streaming queries.

Every job is a DataFrame -> DataFrame function; Spark plans and runs the work.
"""

__version__ = "0.1.0"
