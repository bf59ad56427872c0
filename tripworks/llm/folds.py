"""The fold that separates documents a model may learn from and those it is judged on."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for a fifth of all documents, by the checksum of their id; rows without an id are held out too."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0
