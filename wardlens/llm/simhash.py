"""Near-duplicate document detection with SimHash (Charikar, 2002) and a Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlens.llm.gray_index import link_similar_fingerprints
from wardlens.llm.support.batches import make_batch_udf
from wardlens.llm.support.rows import (
    DOCUMENT_KEY,
    PassthroughTable,
    utf8,
    with_document_key,
)
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.llm.support.union_find import find_roots
from wardlens.operators.joins import salted_join, skew_join
from wardlens.sources.scratch import Workspace, materialize, workspace

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of a text: the bitwise strict majority of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count once per occurrence. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes(), "big")


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.fromiter(
        (compute_simhash(text.as_py(), shingle_words) for text in texts),
        np.uint64,
        len(texts),
    )
    return pa.array(fingerprints.view(np.int64))


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_batch_udf(
        docs.sparkSession,
        partial(_compute_simhash_batch, shingle_words=shingle_words),
        "long",
    )
    return with_document_key(docs).select(
        "doc_id", *DOCUMENT_KEY, simhash_udf(utf8("text")).alias("bits")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int, scratch: Workspace
) -> DataFrame:
    """Return each distinct fingerprint (``bits``) with its ``first`` document and connected component ``root``."""
    distinct_df = scratch.table(
        fingerprints.groupBy("bits").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    edges = link_similar_fingerprints(
        distinct_df.select("bits"), max_distance, scratch, block_size
    )
    roots = find_roots(edges, scratch).withColumnRenamed("node", "bits")
    return distinct_df.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 1 << 15,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the component's smallest ``doc_id``).
    All fingerprints within Hamming distance ``max_distance`` are linked. Only distinct fingerprints are indexed, so
    exact duplicates add no indexing cost. ``block_size`` limits task memory and does not affect the result.

    Null and blank texts have fingerprint zero and are linked as usual. Duplicate rows each produce an output row.
    Rows with a null ``doc_id`` are linked too, but ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    with scale_shuffle_partitions(docs), workspace(
        docs.sparkSession, "simhash"
    ) as scratch:
        fingerprints = materialize(
            _fingerprint_documents(
                PassthroughTable(docs, "doc_id", "text").rows, shingle_words
            ),
            "fingerprints",
        )
        components = materialize(
            _cluster_fingerprints(fingerprints, max_distance, block_size, scratch),
            "components",
        )
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled_df = skew_join(components.select("bits", "root"), component_ids, ["root"])
    return salted_join(
        fingerprints, labeled_df, ["bits"], spread=F.col("doc_hash")
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 1 << 15,
) -> DataFrame:
    """Keep exactly one row per component of :func:`simhash_components`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash and then by the other
    columns, so the result does not depend on row order.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    with scale_shuffle_partitions(docs), workspace(
        docs.sparkSession, "simhash"
    ) as scratch:
        components = _cluster_fingerprints(
            _fingerprint_documents(table.rows, shingle_words),
            max_distance,
            block_size,
            scratch,
        )
        representatives = components.groupBy("root").agg(F.min("first").alias("first"))
        keys_to_keep = materialize(
            representatives.select("first.doc_rank", "first.doc_hash"), "kept"
        )
    dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        F.to_json(F.struct("doc_id", *table.others))
    )
    deduped_df = (
        with_document_key(table.rows)
        .withColumn("version", F.row_number().over(dedup_window))
        .filter("version = 1")
    )
    return table.restore(deduped_df.join(keys_to_keep, DOCUMENT_KEY, "left_semi"))
