"""Find the rare hash keys that are shared by distinct entries in a large dataset.

A corpus yields tens of entries per kilobyte, nearly all with unique keys. Shuffling them as rows would cost more than
shuffling the text itself, so they are shuffled as packed arrays, one per key range (slot).
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.support.batches import (
    Columns,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    map_groups,
    run_start_mask,
)
from wardlens.operators.salting import input_bytes
from wardlens.session import shuffle_partitions

_DEDUP_BATCH_SIZE = 1 << 20
_SHARED_ENTRIES_PER_PACKET = 2048
_INPUT_BYTES_PER_SLOT = 1 << 20


def _deduplicate_and_flag_collisions(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort ``[shared, key, *fields]`` by key, flag keys with multiple distinct entries, and drop adjacent duplicates.

    Also returns a mask marking the first entry for each key.
    """
    order = np.argsort(columns[1])
    is_shared, keys, *fields = (column[order] for column in columns)
    is_first = run_start_mask(keys)
    fields_changed = np.logical_or.reduce([run_start_mask(field) for field in fields])
    group_ids = np.cumsum(is_first) - 1
    has_collision = np.zeros(len(keys), bool)
    has_collision[group_ids[is_shared | (fields_changed & ~is_first)]] = True
    keep_mask = is_first | fields_changed
    return [
        column[keep_mask] for column in (has_collision[group_ids], keys, *fields)
    ], is_first[keep_mask]


def _assign_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Range-partition signed 64-bit keys into equal-width slots, numbered in key order."""
    return ((keys >> 32) + (1 << 31)) * num_slots >> 32


def _build_shuffle_packets(chunks: list[Columns], num_slots: int) -> Iterator[Columns]:
    """Pack entries for the shuffle, routing one per key to its slot. The rest are known collisions and use any slot."""
    columns = [np.concatenate(column) for column in zip(*chunks)]
    columns, is_first = _deduplicate_and_flag_collisions(
        [np.zeros(len(columns[0]), bool), *columns]
    )

    first_entries = [column[is_first] for column in columns]
    slot_ids = _assign_slots(first_entries[1], num_slots)
    starts = np.flatnonzero(run_start_mask(slot_ids))
    yield slot_ids[starts], *(
        to_binary_array(column, np.append(starts, len(slot_ids)))
        for column in first_entries
    )

    collisions = [column[~is_first] for column in columns]
    starts = np.arange(0, len(collisions[0]), _SHARED_ENTRIES_PER_PACKET)
    salted_slot_ids = (
        collisions[1][starts] + collisions[2][starts] + np.arange(len(starts))
    ) % num_slots
    yield salted_slot_ids, *(
        to_binary_array(column, np.append(starts, len(collisions[0])))
        for column in collisions
    )


def find_colliding_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Columns]],
    fields_ddl: str,
) -> DataFrame:
    """Return the ``(key, *fields)`` entries that share a key with a different entry. The result may contain duplicates.

    ``extract_entries`` yields entries as integer arrays from each batch of ``df``. Keys are 64-bit hashes. Map-side
    deduplication routes a key to its slot only once per million entries, so a hot key cannot overload a single task.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(f"shared boolean, key long, {fields_ddl}")
    )
    dtypes = [field.type.to_pandas_dtype() for field in schema]
    num_slots = max(
        4 * shuffle_partitions(df.sparkSession),
        math.ceil((input_bytes(df) or 0) / _INPUT_BYTES_PER_SLOT),
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks, num_buffered = [], 0
        for batch in batches:
            for chunk in extract_entries(batch):
                chunks.append(
                    [
                        column.astype(dtype, copy=False)
                        for column, dtype in zip(chunk, dtypes[1:])
                    ]
                )
                num_buffered += len(chunk[0])
                if num_buffered >= _DEDUP_BATCH_SIZE:
                    yield from _build_shuffle_packets(chunks, num_slots)
                    chunks, num_buffered = [], 0
        if num_buffered:
            yield from _build_shuffle_packets(chunks, num_slots)

    def find_slot_collisions(slot_batch: pa.RecordBatch) -> Iterator[Columns]:
        entries = [
            flatten_to_bytes(slot_batch[name])[0].view(dtype)
            for name, dtype in zip(schema.names, dtypes)
        ]
        (is_shared, *columns), _ = _deduplicate_and_flag_collisions(entries)
        yield [column[is_shared] for column in columns]

    packets = map_batches(
        df,
        pack_entries,
        ", ".join(["slot long", *(f"{name} binary" for name in schema.names)]),
    )
    return map_groups(
        packets, ["slot"], find_slot_collisions, f"key long, {fields_ddl}"
    )
