"""Structured Streaming jobs over arriving trip files.

Sources are file streams (each landing file is read whole, in one
micro-batch).  Sinks write each micro-batch into its own ``batch_id=N``
folder with overwrite, so a batch replayed after a failure replaces its own
output and a restart from the checkpoint neither loses nor repeats rows.
"""
