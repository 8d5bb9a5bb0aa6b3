"""verdant: Spark jobs that prepare, model and report on online garden marketplace data.

Raw collections (users, order batches, ticket batches and two catalogues) are
turned into renumbered, priced base tables, five denormalised reporting marts,
daily rollups and metric reports. Everything runs as DataFrame plans, so the
same code serves a laptop session and a large cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
