"""starloom: dimensional data work on Spark.

Stages raw music, travel and recipe inputs, builds star and normalised tables
from them, keeps those tables current with batch and streaming loads, checks
their quality and answers the reports and lookups built on them.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming so that Catalyst
plans the work and it scales out with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
