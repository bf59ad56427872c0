"""Copying the published trips into an external SQL warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 writers: int | None = None) -> None:
    """Replaces the content of ``table`` at ``url`` with the rows of ``df``.

    ``writers`` bounds the number of parallel connections, not the tasks that compute the rows; the warehouse's
    bulk loader is usually faster for very large tables.  A rerun leaves the
    same content.
    """
    out = df.repartition(writers) if writers else df
    out.write.mode("overwrite").option("truncate", True).jdbc(url, table, properties=properties or {})
