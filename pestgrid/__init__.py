"""pestgrid: Spark jobs for geocoded pest-control inspection records.

Curate raw exports into partitioned Parquet, profile data quality, compute
trends, hotspots, outcome breakdowns, dashboard selections and heat-map grids,
follow a live feed of record changes, and write extracts for BI tools.
"""

__version__ = "0.1.0"
