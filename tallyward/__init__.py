"""Hospital-coding performance analytics on Spark.

``tallyward.jobs`` runs any report over a directory of extracts; ``tallyward.plans.quarterly`` runs the
quarterly consolidation; ``tallyward.streaming`` updates tables incrementally as extracts arrive.
"""
