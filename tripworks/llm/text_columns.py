"""Columns computed from a text column by Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tripworks.llm.text_arrays import few_rows


def with_text_columns(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], schema: str) -> DataFrame:
    """docs with the columns of `schema`, which `compute` makes from a few rows of its text column at a time.

    All other columns stay, whatever their names; those with the name of a new column are replaced.
    """
    added = StructType.fromDDL(schema)
    new = {name.lower() for name in added.names}
    # All columns travel as one struct, so that no name can clash and the text is sent once.
    packed = docs.select(F.struct("*").alias("old"))
    text = [name.lower() for name in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(0).field(text))], ["old", *added.names])
        # Workers live on after the task; what its batches took goes back to the system.
        pa.default_memory_pool().release_unused()

    made = packed.mapInArrow(run, StructType([packed.schema["old"], *added.fields]))
    return made.select(*[F.col(f"old.`{name}`") for name in docs.columns if name.lower() not in new], *added.names)
