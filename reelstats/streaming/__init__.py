"""Structured Streaming jobs: ingest with quarantine, the catalogue, monthly
ratings with exact distinct voters, popular-movie windows, the two-lane
cadence and the serving-table sinks.

Every job takes a streaming DataFrame (a folder of arriving files, or any
other source with the same columns), output locations and a checkpoint
folder, and returns started ``StreamingQuery`` objects.  Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writes keyed by the batch
id, so a micro-batch replayed after a failure changes nothing.
"""
