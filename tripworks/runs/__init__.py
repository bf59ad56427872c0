"""Runnable jobs: each takes a session and the folder of input tables.

Every job reads the input tables (trips, zone lookup, landing listing, file
ledger) from that folder and returns a DataFrame.  Jobs that publish or track
files write into a new folder under the session's ``spark.checkpoint.dir``.
"""
