"""tripworks: clean, publish and analyse taxi trip records with Spark.

The library turns yearly trip files into a cleaned table partitioned by
year and month, and offers data-quality audits and revenue reports on top
of it.  Everything is a DataFrame function, so Catalyst plans each job as a
whole: filters reach the scan, lookups are broadcast behind a size check and
per-year statistics are grouped aggregates instead of driver-side loops.
"""

__version__ = "0.1.0"
