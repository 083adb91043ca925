"""Star schema with four dimensions and a fact table of scored lab results."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import surrogate_key
from wardlens.functions.times import MINUTE, period_number, period_start
from wardlens.operators.common import max_per_key
from wardlens.operators.joins import skew_join, span_join
from wardlens.operators.salting import (
    SALT_COUNT_COLUMN,
    HotKeys,
    find_hot_keys_from_counts,
    hot_key_threshold,
    is_large,
    with_salt_count,
)
from wardlens.operators.sifting import split_by_bloom_filter
from wardlens.operators.tallies import (
    block_id,
    explode_masked_ids,
    duplicate_offset_mask,
    packed_id_counts,
)
from wardlens.schemas import ADMISSION_KEY
from wardlens.sources.scratch import materialize, materialize_with_metrics

_LAB_KEY = ["labevent_id"]
COMPONENT_KEY = ["itemid", "sofa_component"]
FACT_KEYS = [
    "fact_sofa_lab_sk",
    "patient_sk",
    "admission_sk",
    "stay_sk",
    "lab_component_sk",
]
FACT_MEASURES = [
    "labevent_id",
    "subject_id",
    "hadm_id",
    "itemid",
    "sofa_component",
    "charttime",
    "valuenum",
    "sofa_score",
    "valueuom",
    "flag",
]


class Dimensions(NamedTuple):
    """The four dimension tables. Field names match the stored table names."""

    dim_patient: DataFrame
    dim_admission: DataFrame
    dim_stay: DataFrame
    dim_lab_component: DataFrame

    @classmethod
    def of(cls, cohort: DataFrame, labs: DataFrame, as_of: datetime) -> "Dimensions":
        """Build the dimensions from a cohort and the cleaned labs."""
        return cls(
            dim_patient(cohort, as_of),
            dim_admission(cohort, as_of),
            dim_stay(cohort, as_of),
            dim_lab_component(labs, as_of),
        )


def now() -> datetime:
    """Return the current UTC time. Call once per run so that all tables share the same timestamp."""
    return datetime.now(timezone.utc)


def with_audit_columns(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add ``created_at`` and ``updated_at``, both set to the run timestamp."""
    run_timestamp = F.lit(as_of or now())
    return df.withColumns({"created_at": run_timestamp, "updated_at": run_timestamp})


def _build_dimension(
    df: DataFrame, name: str, natural_key: list[str], as_of: datetime | None
) -> DataFrame:
    return with_audit_columns(
        df.select(surrogate_key(*natural_key).alias(f"{name}_sk"), "*"), as_of
    )


def dim_patient(cohort: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the patient dimension, with one row per patient with an ICU stay."""
    attributes = ["gender", "anchor_age", "anchor_year", "anchor_year_group", "race"]
    return _build_dimension(
        max_per_key(cohort, ["subject_id"], attributes),
        "patient",
        ["subject_id"],
        as_of,
    )


def dim_admission(cohort: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the admission dimension, with one row per ICU admission even if it is recorded under several patients."""
    attributes = [
        "admittime",
        "dischtime",
        "deathtime",
        "admission_type",
        "admission_location",
        "discharge_location",
        "insurance",
        "language",
        "marital_status",
    ]
    return _build_dimension(
        max_per_key(cohort, ["hadm_id"], attributes), "admission", ["hadm_id"], as_of
    )


def dim_stay(cohort: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the stay dimension, with one row per cohort row. Conflicting versions of a stay share a ``stay_sk``."""
    stays = cohort.select(
        "stay_id",
        *ADMISSION_KEY,
        "first_careunit",
        "last_careunit",
        "intime",
        "outtime",
        "los",
    )
    return _build_dimension(stays, "stay", ["stay_id"], as_of)


def dim_lab_component(labs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the lab component dimension, with one row per scored item in the cleaned labs."""
    # Taking the max of a string forces a sort aggregate, so deduplicate first with a hash aggregate.
    # Use max_by because with max the optimiser would remove the distinct as redundant.
    units = labs.select(*COMPONENT_KEY, "valueuom").distinct()
    items = units.groupBy(COMPONENT_KEY).agg(
        F.max_by("valueuom", "valueuom").alias("valueuom")
    )
    return _build_dimension(items, "lab_component", COMPONENT_KEY, as_of)


def _build_stay_intervals(stays: DataFrame) -> DataFrame:
    """Split each admission's timeline into intervals that assign each minute to the stay with the nearest start.

    Ties go to the earlier stay. A stay with a null start covers the whole timeline if no stay in the
    admission has a start time, and is dropped otherwise.
    """
    starts = (
        stays.groupBy(
            *ADMISSION_KEY, period_number("intime", MINUTE).alias("start_minute")
        )
        .agg(F.min(F.struct("intime", "stay_id")).alias("first"))
        .select(*ADMISSION_KEY, "start_minute", "first.*")
    )
    admission_window = Window.partitionBy(ADMISSION_KEY).orderBy(
        F.asc_nulls_last("start_minute")
    )
    adjacent_starts = starts.withColumns(
        {
            "previous": F.lag("start_minute").over(admission_window),
            "next": F.lead("start_minute").over(admission_window),
        }
    )
    interval_start = period_start(F.expr("(previous + start_minute) div 2 + 1"), MINUTE)
    next_interval_start = period_start(
        F.expr("(start_minute + next) div 2 + 1"), MINUTE
    )
    return adjacent_starts.filter(
        "start_minute IS NOT NULL OR previous IS NULL"
    ).select(
        *starts.columns,
        interval_start.alias("opens"),
        (next_interval_start - F.expr("INTERVAL 1 MICROSECOND")).alias("closes"),
    )


def _join_stay_intervals(
    labs: DataFrame, intervals: DataFrame, how: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Range-join labs to stay intervals. Each lab matches at most one interval, so the join never fans out."""
    return span_join(
        labs,
        intervals,
        ADMISSION_KEY,
        time="charttime",
        start="opens",
        end="closes",
        how=how,
        hot=hot_keys,
    )


def _match(*carried: str) -> Column:
    """Return a struct that ranks a lab-to-stay match (lower is better), or null if there is no stay."""
    minutes_apart = F.abs(period_number("charttime", MINUTE) - F.col("start_minute"))
    rank = F.struct(
        minutes_apart.isNull(),
        minutes_apart.alias("minutes_apart"),
        "intime",
        "stay_id",
        *carried,
    )
    return F.when(F.col("stay_id").isNotNull(), rank)


def nearest_stay(labs: DataFrame, stays: DataFrame) -> DataFrame:
    """For each lab id, return the stay in its admission that starts closest to ``charttime``, in whole minutes.

    Ties go to the earlier start, then to the lower ``stay_id``. If a lab id has several versions, the
    best match across them is used. If no stay matches, ``stay_id`` and ``minutes_apart`` are null.
    """
    best_matches = (
        _join_stay_intervals(labs, _build_stay_intervals(stays), "left")
        .groupBy("labevent_id")
        .agg(F.min(_match()).alias("best"))
    )
    return best_matches.select("labevent_id", "best.stay_id", "best.minutes_apart")


class _Census(NamedTuple):
    """Key statistics from one pass over the labs: distinct admissions, hot keys and duplicate lab ids.

    ``repeated_ids`` is None if ids were not counted. It may contain false positives from the block of a frequent id.
    """

    admissions: DataFrame
    hot_admissions: HotKeys
    hot_ids: HotKeys
    repeated_ids: DataFrame | None = None

    @classmethod
    def of(cls, labs: DataFrame, one_row_per_id: bool) -> "_Census":
        if not is_large(labs):
            return cls(labs.select(ADMISSION_KEY).distinct(), {}, {})
        if one_row_per_id:
            admission_counts = materialize(
                labs.groupBy(ADMISSION_KEY).count(), "census"
            )
            return cls(
                admission_counts.select(ADMISSION_KEY),
                find_hot_keys_from_counts(admission_counts, ADMISSION_KEY),
                {},
            )

        labs = labs.select(
            *ADMISSION_KEY, *_LAB_KEY, block_id("labevent_id").alias("block")
        )
        counts = labs.groupingSets(
            [ADMISSION_KEY, ["block"]], *ADMISSION_KEY, "block"
        ).agg(
            (F.grouping("block") == 0).alias("of_ids"),
            F.count("*").alias("count"),
            packed_id_counts("labevent_id").alias("tally"),
        )
        counts = counts.withColumn(
            "places", F.when(F.col("of_ids"), duplicate_offset_mask())
        ).drop("tally")
        counts, metrics = materialize_with_metrics(
            counts.filter("NOT of_ids OR places > 0"),
            "census",
            labs=F.expr("coalesce(sum(if(of_ids, 0, count)), 0)"),
            fullest_block=F.expr("coalesce(max(if(of_ids, count, 0)), 0)"),
        )
        admission_counts = counts.filter("NOT of_ids")
        block_counts = counts.filter("of_ids")
        threshold = hot_key_threshold(labs.sparkSession, metrics["labs"])
        hot_ids = {}
        if metrics["fullest_block"] > threshold:
            # Safe to broadcast: the row count is less than twice the number of shuffle partitions.
            hot_blocks = F.broadcast(
                block_counts.filter(F.col("count") > threshold).select("block")
            )
            id_counts = (
                labs.join(
                    hot_blocks, labs.block.eqNullSafe(hot_blocks.block), "left_semi"
                )
                .groupBy(_LAB_KEY)
                .count()
            )
            hot_ids = find_hot_keys_from_counts(
                id_counts, _LAB_KEY, total=metrics["labs"]
            )
        return cls(
            admission_counts.select(ADMISSION_KEY),
            find_hot_keys_from_counts(
                admission_counts.filter(F.col("count") > threshold),
                ADMISSION_KEY,
                total=metrics["labs"],
            ),
            hot_ids,
            explode_masked_ids(block_counts, "labevent_id"),
        )


def _resolve_best_match(labs: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Set ``match`` to the best across all versions of a lab id. Hot ids are salted and aggregated separately."""
    if not hot_ids:
        return labs.withColumn(
            "match", F.min("match").over(Window.partitionBy(_LAB_KEY))
        )
    labs = with_salt_count(labs, _LAB_KEY, hot_ids)
    # Safe to broadcast: at most one row per hot id.
    hot_id_matches = F.broadcast(
        labs.filter(F.col(SALT_COUNT_COLUMN) > 1)
        .groupBy(_LAB_KEY)
        .agg(F.min("match").alias("overall"))
    )
    return (
        labs.withColumn(
            "piece", F.pmod(F.spark_partition_id(), F.col(SALT_COUNT_COLUMN))
        )
        .withColumn(
            "match", F.min("match").over(Window.partitionBy(*_LAB_KEY, "piece"))
        )
        .join(hot_id_matches, _LAB_KEY, "left")
        .withColumn("match", F.coalesce("overall", "match"))
    )


def with_nearest_stay(
    labs: DataFrame,
    stays: DataFrame,
    lookups: Mapping[str, DataFrame] | None = None,
    one_row_per_id: bool = False,
) -> DataFrame:
    """Add the ``stay_id`` from :func:`nearest_stay` and the columns of ``lookups`` to every lab row.

    ``lookups`` maps a join key (``subject_id``, ``hadm_id`` or ``stay_id``) to a table that is unique on that key.
    Lookups are joined to the stay intervals rather than the labs, so the labs are scanned twice and shuffled once
    for the range join. Unless ``one_row_per_id`` is set, duplicate ids are shuffled again to resolve their best match.
    For large inputs, the remaining rows stay clustered by admission, so their shared keys compress well on write.
    """
    lookups, lab_stats = dict(lookups or {}), _Census.of(labs, one_row_per_id)
    intervals = _build_stay_intervals(stays)
    if (stay_lookup := lookups.pop("stay_id", None)) is None:
        intervals = intervals.withColumn("stay", F.struct("stay_id"))
    else:
        intervals = intervals.join(
            stay_lookup.select("stay_id", F.struct("*").alias("stay")), "stay_id"
        )
    if lookups:
        admissions = lab_stats.admissions
        for join_key, lookup in lookups.items():
            admissions = skew_join(admissions, lookup, [join_key], "left")
        intervals = skew_join(admissions, intervals, ADMISSION_KEY, "left")

    matched = _join_stay_intervals(
        labs, materialize(intervals, "catchments"), "left", lab_stats.hot_admissions
    )
    columns = [
        *labs.columns,
        *(
            name
            for join_key, lookup in lookups.items()
            for name in lookup.columns
            if name != join_key
        ),
    ]
    matched = matched.select(*columns, _match("stay").alias("match"))
    if lab_stats.repeated_ids is not None:
        possible_duplicates, unique_labs = split_by_bloom_filter(
            matched, lab_stats.repeated_ids
        )
        matched = unique_labs.unionByName(
            _resolve_best_match(possible_duplicates, lab_stats.hot_ids).select(
                unique_labs.columns
            )
        )
    elif not one_row_per_id:
        matched = _resolve_best_match(matched, lab_stats.hot_ids)
    return matched.select(*columns, "match.stay.*")


def _build_facts(
    labs: DataFrame,
    dimensions: Dimensions,
    one_row_per_id: bool,
    carried: Sequence[str] = (),
) -> DataFrame:
    # Surrogate keys are hashes of the natural keys, so only an existence flag needs to be shuffled.
    lookups = {
        "subject_id": dimensions.dim_patient.selectExpr(
            "subject_id", "true AS has_patient"
        ),
        "hadm_id": dimensions.dim_admission.selectExpr(
            "hadm_id", "true AS has_admission"
        ),
    }
    surrogate_keys = {
        "fact_sofa_lab_sk": surrogate_key("labevent_id"),
        "patient_sk": F.when(F.col("has_patient"), surrogate_key("subject_id")),
        "admission_sk": F.when(F.col("has_admission"), surrogate_key("hadm_id")),
        "stay_sk": surrogate_key("stay_id"),
    }
    # Safe to broadcast: one row per scored item id, and the scoring rules define a fixed set of ids.
    components = F.broadcast(
        dimensions.dim_lab_component.select(*COMPONENT_KEY, "lab_component_sk")
    )
    labs_with_stay = with_nearest_stay(
        labs, dimensions.dim_stay, lookups, one_row_per_id
    )
    facts = labs_with_stay.join(components, COMPONENT_KEY, "left").withColumns(
        surrogate_keys
    )
    return facts.select(*FACT_KEYS, *FACT_MEASURES, *carried)


def fact_sofa_lab(
    labs: DataFrame, dimensions: Dimensions, as_of: datetime | None = None
) -> DataFrame:
    """Build one fact row per scored lab row, including non-ICU labs. Unmatched dimension keys are null."""
    return with_audit_columns(
        _build_facts(labs, dimensions, one_row_per_id=False), as_of
    )


def fact_of_latest_labs(
    labs: DataFrame,
    dimensions: Dimensions,
    as_of: datetime | None = None,
    tracked: bool = False,
) -> DataFrame:
    """Build :func:`fact_sofa_lab` from labs with one row per id, skipping the shuffle that resolves duplicate ids.

    If ``tracked`` is set, the audit timestamps and ``change_type`` are passed through from ``labs``.
    """
    if tracked:
        return _build_facts(
            labs,
            dimensions,
            one_row_per_id=True,
            carried=["created_at", "updated_at", "change_type"],
        )
    return with_audit_columns(
        _build_facts(labs, dimensions, one_row_per_id=True), as_of
    )
