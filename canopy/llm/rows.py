"""Row-wise Arrow functions over documents, and the word rule they share.

A word is a run of characters other than space and the five ASCII controls
from tab to carriage return. ``bytes.split`` uses exactly that set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.session import materialize, ship_package

#: Upper bound, in bytes, of the text that one call of a batch function sees,
#: unless a single text is longer.
SLICE_BYTES = 4 << 20


def words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def text_slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def broadcast_if_small(df: DataFrame, most: int = 50_000) -> DataFrame:
    """``df``, computed once, and broadcast in joins if it has at most ``most`` rows.

    For narrow tables with a row for each group: then the other side of a join
    stays where it is, however many of its rows are in one group. Larger ones
    are joined by shuffling both sides.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= most else df


def annotate(df: DataFrame, keep: list[str], reads: list[str],
             function: Callable[..., list[list]], fields: T.StructType) -> DataFrame:
    """``keep`` packed as the struct ``row``, and the ``fields`` computed from ``reads``.

    ``function`` gets the values of each column in ``reads`` as lists and
    returns one list for each field, all as long as its input. Packing the
    kept columns lets them have any name, those of the new fields included.
    """
    ship_package(df.sparkSession)
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       *[F.col(f"`{c}`").alias(f"read{i}") for i, c in enumerate(reads)])
    schema = T.StructType([packed.schema["row"], *fields.fields])
    width = len(reads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        for batch in batches:
            values = [batch.column(1 + i).to_pylist() for i in range(width)]
            for start, end in text_slices(values[0]):
                made = function(*[v[start:end] for v in values])
                row = batch.column(0).slice(start, end - start)
                arrays = [pa.array(v, f.type) for v, f in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays([row, *arrays], names=["row", *arrow.names])

    return packed.mapInArrow(run, schema)
