"""Payment-transaction monitoring on Spark.

Decodes payment messages from a topic, flags high-value transactions,
archives them, reports customers whose spending passes a velocity limit
and keeps live totals and recent alerts current, in batch and as streams.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
