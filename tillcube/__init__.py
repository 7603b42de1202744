"""tillcube: point-of-sale analytics on Spark.

Loads a star-schema sales warehouse from a canteen's operational tables,
answers roll-up, drill-down, slice and dice queries, computes dashboard,
report, loyalty and stock figures, and applies order, cancellation, loyalty,
restock and master-data requests to batches and streams.
"""
