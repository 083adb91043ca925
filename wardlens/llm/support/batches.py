"""Helpers for running NumPy code on a DataFrame's Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.session import add_import_root_to_workers

Columns = Sequence[np.ndarray | pa.Array | list]


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a vectorized Arrow UDF. Columns not passed to the UDF stay in the JVM."""
    add_import_root_to_workers(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in ``schema`` order."""
    add_import_root_to_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in batches:
        values = np.column_stack(
            [as_numpy(batch[key]).astype(np.int64) for key in keys]
        )
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            key = values[start].tolist()
            if buffer and key != current_key:
                group, buffer = pa.concat_batches(buffer), []
                yield group
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group by the non-null integer ``keys`` and apply ``func`` to each group. The caller must limit group size.

    Small groups share an Arrow batch, which is much cheaper than transferring each separately. Set ``num_partitions``
    when the computation is expensive relative to the data size, to prevent partitions from being coalesced.
    """
    partitioned_df = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*keys)
    return map_batches(
        partitioned_df,
        lambda batches: chain.from_iterable(map(func, _iter_groups(batches, keys))),
        schema,
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. String and binary arrays become object arrays."""
    return values.to_numpy(zero_copy_only=False)


def iter_batch_slices(
    target_bytes: int, *text_columns: pa.Array, row_bytes: int = 0
) -> Iterator[slice]:
    """Split a batch into row slices of roughly ``target_bytes`` of text. An oversized row ends its slice."""
    sizes = (
        sum(
            as_numpy(pc.binary_length(column).fill_null(0)).astype(np.int64)
            for column in text_columns
        )
        + row_bytes
    )
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // target_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``values``, split at the given element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
