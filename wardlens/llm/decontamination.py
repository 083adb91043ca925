"""Benchmark contamination detection by containment search, implemented entirely in Spark SQL.

The Jaccard similarity of a short item and a long document is near zero even if the document contains the item, so
fixed-size signatures cannot find such a pair. Instead only the item is sketched, using its smallest shingle hashes,
and each document is scored by how many of those it contains (Koslicki and Zabeti, 2019). As in LSH Ensemble (Zhu et
al., 2016), the items are partitioned by size and each partition is tuned for its own bounds:

* its sketch size guarantees a hit for any item that meets the containment threshold, and at least two where possible;
* its ``ceiling`` is the largest hash in its sketches, and document shingles that hash above it are never looked up;
* documents too short to match its smallest item are not tested against it.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlens.llm.support.rows import DOCUMENT_KEY, PassthroughTable, with_document_key
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.operators.common import union_by_name
from wardlens.operators.joins import salted_join, skew_join
from wardlens.sources.scratch import Workspace, materialize, workspace

_MIN_CANDIDATE_HITS = 2
_ROUNDING_TOLERANCE = 1e-9


def _words() -> Column:
    """Tokenise ``text`` into lower-case runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower("text"), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def _make_shingles(words: Column, width: Column) -> Column:
    """Return all shingles of ``width`` consecutive words. Requires at least ``width`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )


def _shingle_hash(start: Column, width: Column | int, max_width: int) -> Column:
    """Hash ``width`` elements of ``words`` from ``start``. Positions past ``width`` are null, which xxhash64 skips."""
    return F.xxhash64(
        *(
            F.when(F.lit(offset) < width, F.get("words", start + offset))
            for offset in range(max_width)
        )
    )


def _min_required_shingles(num_shingles: Column, threshold: float) -> Column:
    """Return how many of an item's shingles a document must contain to meet the threshold."""
    return F.greatest(F.ceil(num_shingles * threshold - _ROUNDING_TOLERANCE), F.lit(1))


def _build_item_sketches(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per distinct item, with its ids, shingles, size partition, sketch and minimum candidate hits."""
    items = (
        PassthroughTable(benchmark, "item_id", "text")
        .rows.groupBy(_words().alias("words"))
        .agg(F.collect_set(F.struct("item_id")).alias("ids"))
        .filter("size(words) > 0")
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn(
            "shingles", F.array_distinct(_make_shingles(F.col("words"), F.col("width")))
        )
        .withColumn("size_class", F.ceil(F.log2(F.size("shingles"))))
    )
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    hashes = F.array_distinct(
        F.transform(
            starts, lambda start: _shingle_hash(start, F.col("width"), shingle_words)
        )
    )
    max_size = F.pow(2, "size_class")
    sketch_size = (
        max_size - _min_required_shingles(max_size, threshold) + _MIN_CANDIDATE_HITS
    ).cast("int")
    min_shingles = _min_required_shingles(F.size("shingles"), threshold)
    return items.withColumn(
        "sketch", F.slice(F.sort_array(hashes), 1, sketch_size)
    ).select(
        F.xxhash64("words").alias("item"),
        *("ids", "width", "size_class", "shingles", "sketch"),
        min_shingles.alias("needed"),
        (F.size("sketch") - (F.size("shingles") - min_shingles)).alias("sure_hits"),
    )


def _build_probe_hashes(
    docs: DataFrame, width: int, size_partitions: list[Row]
) -> DataFrame:
    """Return each document's shingle hashes up to the highest ceiling of the partitions it is long enough to match."""
    num_shingles = F.size("words") - width + 1
    ceilings = [
        F.when(num_shingles >= partition.needed, F.lit(partition.ceiling).cast("long"))
        for partition in size_partitions
        if partition.width == width
    ]
    words_df = docs.select(*DOCUMENT_KEY, _words().alias("words")).withColumn(
        "ceiling", F.array_max(F.array(*ceilings))
    )
    # explode_outer stops the optimiser from adding a non-empty filter that would tokenise every text a second time.
    starts_df = words_df.withColumn(
        "start",
        F.explode_outer(
            F.when(num_shingles > 0, F.sequence(F.lit(0), num_shingles - 1))
        ),
    )
    hashed_df = starts_df.withColumn(
        "hash", _shingle_hash(F.col("start"), width, width)
    )
    return hashed_df.filter("coalesce(hash <= ceiling, start < 0)").select(
        *DOCUMENT_KEY, "hash"
    )


def _find_matches(docs: DataFrame, items: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the ``matches`` array for each document that contains at least one benchmark item."""
    size_partitions = (
        items.groupBy("width", "size_class")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        .collect()
    )
    widths = sorted({partition.width for partition in size_partitions})
    empty_probes = docs.select(*DOCUMENT_KEY, F.col("doc_hash").alias("hash")).filter(
        "false"
    )
    probes = union_by_name(
        [
            empty_probes,
            *(_build_probe_hashes(docs, width, size_partitions) for width in widths),
        ]
    )
    inverted_index = scratch.table(
        items.select(F.explode("sketch").alias("hash"), "item", "sure_hits")
    )
    candidates = scratch.table(
        salted_join(probes, inverted_index, ["hash"], spread=F.col("doc_hash"))
        .groupBy(*DOCUMENT_KEY, "item", "sure_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter("hits >= sure_hits")
        .select(*DOCUMENT_KEY, "item")
    )

    item_details = items.select("item", "ids", "width", "shingles", "needed")
    candidates = salted_join(
        candidates, item_details, ["item"], spread=F.col("doc_hash")
    )
    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY, "width").agg(
        F.collect_list(F.struct("ids", "shingles", "needed")).alias("items")
    )
    doc_shingles = _make_shingles(F.col("words"), F.col("width"))
    verified_matches = (
        skew_join(docs.select(*DOCUMENT_KEY, "text"), candidates_by_doc, DOCUMENT_KEY)
        .withColumn("words", _words())
        .withColumn(
            "present", F.array_intersect(doc_shingles, F.flatten("items.shingles"))
        )
        .select(*DOCUMENT_KEY, "present", F.inline("items"))
        .withColumn("shared", F.size(F.array_intersect("present", "shingles")))
        .filter("shared >= needed")
        .select(
            *DOCUMENT_KEY,
            F.inline("ids"),
            (F.col("shared") / F.size("shingles")).alias("containment"),
        )
    )
    return verified_matches.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias("matches")
    )


def _with_matches(
    table: PassthroughTable, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    keyed_docs = with_document_key(table.rows)
    with scale_shuffle_partitions(keyed_docs), workspace(
        keyed_docs.sparkSession, "decontamination"
    ) as scratch:
        items = scratch.table(_build_item_sketches(benchmark, shingle_words, threshold))
        matches = materialize(_find_matches(keyed_docs, items, scratch), "matches")
    return skew_join(keyed_docs, matches, DOCUMENT_KEY, "left")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``(item_id, containment)`` of each benchmark item in ``text``.

    An item matches if the document contains at least ``threshold`` of its distinct word shingles, ignoring case and
    punctuation. The search has no false negatives, and each match is verified against the actual shingles. An item
    with fewer than ``shingle_words`` words must occur as a whole phrase.

    Documents and items whose text is null or has no words never match. Null ids are preserved. Duplicate documents
    each get a result, duplicate items are listed once, and existing columns with the output names are overwritten.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    df = _with_matches(table, benchmark, shingle_words, threshold)
    return table.restore(
        df,
        contaminated=F.col("matches").isNotNull(),
        matches=F.coalesce("matches", F.array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    table = PassthroughTable(docs, "doc_id", "text")
    return table.restore(
        _with_matches(table, benchmark, shingle_words, threshold).filter(
            "matches IS NULL"
        )
    )
