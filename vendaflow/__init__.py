"""vendaflow: multi-tenant retail sales analytics on Apache Spark.

The library validates and loads uploaded sales CSV files, extracts sale lines
from a normalised ERP database, computes monthly sales metrics and segments
clients by recency, frequency and revenue with deterministic per-tenant
k-means.  Every operator is a DataFrame -> DataFrame function that handles all
tenants in one job; readers and writers sit at the edges.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
