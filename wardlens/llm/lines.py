"""Corpus-wide exact and near-duplicate line removal.

Lines whose MinHash signatures match in a band share an LSH bucket. Each line is first compared with its bucket's pivot
(the most central line), which resolves a cluster of near-duplicates in linear time. Lines left outside the bucket's
largest component are then compared with the rest of the bucket in bounded tiles. Hot buckets, such as those produced
by templated text, use prefix filtering to compare only lines that share a rare shingle. Neither path loses a link
within a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.prefixes import build_prefix_buckets
from wardlens.llm.shingles import Banding, band_keys, jaccard_matrix, paired_jaccard
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    map_batches,
    map_groups,
    iter_batch_slices,
)
from wardlens.llm.support.collisions import find_colliding_entries
from wardlens.llm.support.rows import DOCUMENT_KEY, PassthroughTable, with_document_key
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.llm.support.tiles import TILE_COLUMNS, assign_tiles
from wardlens.llm.support.union_find import find_roots, spanning_forest
from wardlens.operators.joins import skew_join
from wardlens.sources.scratch import Workspace, materialize, workspace

_LINE_POSITION_KEY = [*DOCUMENT_KEY, "line_no"]
_LINKS_SCHEMA = "a long, b long"
_SLICE_BYTES = 1 << 18
_SIGNATURE_BYTES = 128
_BLOCK_LINES = 512
_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class _LineMatcher:
    """Executor-side LSH banding and Jaccard verification for batches of lines."""

    width: int
    threshold: float
    banding: Banding
    crowd_size: int

    def band_entries(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        line_ids, first_indices = np.unique(as_numpy(batch["line"]), return_index=True)
        texts = batch["content"].take(first_indices)
        for rows in iter_batch_slices(_SLICE_BYTES, texts, row_bytes=_SIGNATURE_BYTES):
            keys = band_keys(as_numpy(texts[rows]), self.width, self.banding)
            yield keys.ravel(), np.repeat(line_ids[rows], self.banding.bands)

    def link_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_batch_slices(
                _SLICE_BYTES, batch["content"], batch["pivot_content"]
            ):
                line_ids, pivot_ids, contents, pivot_contents = map(
                    as_numpy, batch[rows].columns
                )
                is_similar = (
                    paired_jaccard(contents, pivot_contents, self.width)
                    >= self.threshold
                )
                yield line_ids[is_similar], pivot_ids[is_similar]

    def link_tile(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        is_query, roots, contents = (
            as_numpy(tile[name]) for name in ("is_query", "root", "content")
        )
        if is_query.any() and not is_query.all():
            similarity = jaccard_matrix(
                contents[is_query], contents[~is_query], self.width
            )
            query_idx, member_idx = np.nonzero(
                (similarity >= self.threshold)
                & (roots[is_query, None] != roots[~is_query])
            )
            if len(query_idx):
                yield spanning_forest(
                    roots[is_query][query_idx], roots[~is_query][member_idx]
                )


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position, ``content`` and content hash (``line``, used as its id)."""
    lines = docs.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    return lines.filter(_has_content(F.col("content"))).withColumn(
        "line", F.xxhash64("content")
    )


def _buckets(lines: DataFrame, matcher: _LineMatcher, scratch: Workspace) -> DataFrame:
    """Return ``(bucket, line, pivot, size)`` for LSH buckets with multiple lines, deduplicated by membership."""
    eligible_lines = lines.filter(
        F.length(F.left("content", F.lit(matcher.width))) == matcher.width
    )
    entries = find_colliding_entries(
        eligible_lines.select("line", "content"), matcher.band_entries, "line long"
    )
    members = scratch.table(entries.toDF("bucket", "line").distinct())
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor("line").alias("lines"))
        .groupBy("size", "lines")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("bands"))
        .drop("lines")
    )
    # Use the line with the most collisions across all bands as the pivot: it is most likely the cluster's original.
    collision_count = F.sum(F.col("bands") * (F.col("size") - 1)).over(
        Window.partitionBy("line")
    )
    members = scratch.table(
        skew_join(members, buckets, ["bucket"]).withColumn("meetings", collision_count)
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("meetings", "line"))["line"].alias("pivot")
    )
    return scratch.table(
        skew_join(members.select("bucket", "line", "size"), pivots, ["bucket"])
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots.withColumnRenamed("node", "line"), "line", "left")
    return labelled.withColumn("root", F.coalesce("root", "line"))


def _find_pivot_links(
    buckets: DataFrame, contents: DataFrame, matcher: _LineMatcher
) -> DataFrame:
    pairs = (
        buckets.filter("line != pivot")
        .groupBy("line")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    pairs = pairs.join(contents, "line").select(
        "line", "content", F.explode("pivots").alias("pivot")
    )
    pairs = skew_join(pairs, contents.toDF("pivot", "pivot_content"), ["pivot"])
    return map_batches(
        pairs.select("line", "pivot", "content", "pivot_content"),
        matcher.link_pairs,
        _LINKS_SCHEMA,
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outside`` flags members that are not in the bucket's largest component, and ``outsiders`` counts them.
    """
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    return (
        skew_join(members, buckets, ["bucket"])
        .withColumn("outside", F.expr("root != main"))
        .drop("main")
    )


def _find_tiled_links(
    candidates: DataFrame, matcher: _LineMatcher, scratch: Workspace
) -> DataFrame:
    """Compare each bucket's query rows (``is_query``) with its other rows in tiles, and link the roots of matches."""
    row_weight = F.greatest(
        F.lit(1 / _BLOCK_LINES), F.octet_length("content") / _BLOCK_BYTES
    )
    return map_groups(
        assign_tiles(candidates, ["bucket"], "line", row_weight, scratch),
        ["bucket", *TILE_COLUMNS],
        matcher.link_tile,
        _LINKS_SCHEMA,
    )


def _find_hot_bucket_links(
    hot_buckets: DataFrame, matcher: _LineMatcher, scratch: Workspace
) -> DataFrame:
    """Find all links among the lines of hot buckets, using prefix filtering on their rarest shingles."""
    lines = scratch.table(hot_buckets.select("line", "root", "content").distinct())
    buckets = build_prefix_buckets(lines, matcher.width, matcher.threshold, scratch)
    members = scratch.table(buckets.join(lines.select("line", "root"), "line"))

    def assign_side(sub_bucket: int, is_query: bool, condition: str) -> Column:
        assignment = F.struct(
            F.xxhash64("bucket", F.lit(sub_bucket)).alias("bucket"),
            F.lit(is_query).alias("is_query"),
        )
        return F.when(F.expr(condition), assignment)

    # A pair is a candidate only if at least one line is indexed and at least one is outside the largest component.
    sides = F.array(
        *(assign_side(0, True, "outside"), assign_side(0, False, "indexed")),
        *(
            assign_side(1, True, "NOT outside AND NOT indexed"),
            assign_side(1, False, "outside AND indexed"),
        ),
    )
    candidates = scratch.table(
        _filter_unresolved_buckets(members).select(
            "line", F.inline(F.array_compact(sides))
        )
    )
    return _find_tiled_links(candidates.join(lines, "line"), matcher, scratch)


def _find_remaining_links(
    buckets: DataFrame,
    roots: DataFrame,
    contents: DataFrame,
    matcher: _LineMatcher,
    scratch: Workspace,
) -> DataFrame:
    """Find links between components that still share a bucket. Skips pivots, which have already been compared."""
    members = scratch.table(
        _with_roots(
            buckets.filter("size > 2 AND line != pivot").select("bucket", "line"), roots
        )
    )
    is_hot = F.col("outsiders") > matcher.crowd_size
    unresolved, metrics = scratch.measured(
        _filter_unresolved_buckets(members).join(contents, "line"),
        crowded=F.count_if(is_hot),
    )
    sides = F.explode(
        F.when(F.col("outside"), F.lit([False, True])).otherwise(F.lit([False]))
    ).alias("is_query")
    links = _find_tiled_links(
        unresolved.filter(~is_hot).select("bucket", "line", "root", "content", sides),
        matcher,
        scratch,
    )
    return (
        links.union(_find_hot_bucket_links(unresolved.filter(is_hot), matcher, scratch))
        if metrics["crowded"]
        else links
    )


def _select_retained_lines(
    docs: DataFrame, matcher: _LineMatcher, scratch: Workspace
) -> DataFrame:
    """Return the line numbers to retain (``kept``) per document, omitting documents that retain none."""
    lines = _explode_lines(docs)
    buckets = _buckets(lines, matcher, scratch)
    first_occurrences = scratch.table(
        lines.groupBy("line").agg(F.min(F.struct(*_LINE_POSITION_KEY)).alias("first"))
    )

    # Join on the position of each line's first occurrence, so that frequent lines do not skew the join.
    candidate_positions = first_occurrences.join(buckets, "line", "left_semi").select(
        "first.*"
    )
    contents = scratch.table(
        lines.join(candidate_positions, _LINE_POSITION_KEY, "left_semi")
        .select("line", "content")
        .distinct()
    )
    roots = find_roots(_find_pivot_links(buckets, contents, matcher), scratch)
    roots = find_roots(
        roots.union(
            scratch.table(
                _find_remaining_links(buckets, roots, contents, matcher, scratch)
            )
        ),
        scratch,
    )

    retained_positions = (
        _with_roots(first_occurrences, roots)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return retained_positions.groupBy(DOCUMENT_KEY).agg(
        F.collect_list("line_no").alias("kept")
    )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    recall: float = 0.99,
    crowd_size: int = 2048,
) -> DataFrame:
    """Remove exact and near-duplicate lines. Rewrites ``text``, and adds ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines match if the Jaccard similarity of their character shingle sets is at least
    ``threshold``; a line shorter than a shingle matches only exact duplicates. Each connected component of matches
    keeps its first line by ``doc_id`` (nulls last) and position. LSH bands are chosen to find a pair at the threshold
    with probability ``recall``, and more similar pairs with higher probability. Every link is verified exactly.
    Buckets with more than ``crowd_size`` lines outside their largest component use prefix filtering, which has no
    false negatives.

    Every row is returned, with empty text if all its lines are removed. Blank lines are always kept to preserve
    layout. Null text stays null and has zero lines. Rows with the same id and text are treated as one document and
    get the same result; different texts with the same id are ordered by hash. Existing columns with the output names
    are overwritten.
    """
    table = PassthroughTable(docs, "doc_id", "text")
    keyed_docs = with_document_key(table.rows)
    matcher = _LineMatcher(
        shingle_chars, threshold, Banding.with_recall(recall, threshold), crowd_size
    )
    with scale_shuffle_partitions(docs), workspace(
        docs.sparkSession, "lines"
    ) as scratch:
        retained_lines = materialize(
            _select_retained_lines(keyed_docs, matcher, scratch), "kept-lines"
        )

    lines = F.col("lines")
    blank_line_numbers = F.array_compact(
        F.transform(lines, lambda line, line_no: F.when(~_has_content(line), line_no))
    )
    result = (
        skew_join(keyed_docs, retained_lines, DOCUMENT_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "kept",
            F.sort_array(F.concat(F.coalesce("kept", F.array()), blank_line_numbers)),
        )
    )
    return table.restore(
        result,
        text=F.array_join(F.transform("kept", lambda line_no: lines[line_no]), "\n"),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        n_removed=F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0)).cast(
            "long"
        ),
    )
