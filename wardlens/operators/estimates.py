"""Sketches and samples for metrics whose exact values would require a full sort or an all-pairs join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import truncate_to_month
from wardlens.operators.alerts import filter_alerting_labs
from wardlens.operators.joins import skew_join
from wardlens.sources.scratch import materialize, materialize_with_metrics

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_QUANTILE_ACCURACY = 1000  # relative rank error of at most 1/1000
_SKETCH_BITS = 14  # HyperLogLog of at most 16 KiB, with a standard error of 0.8%
_BROADCAST_SKETCH_BYTES = 128 << 20
_SAMPLE_BUCKETS = 1_000_000


def monthly_quantiles(labs: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of lab values per SOFA component, to detect drift that would affect the scores."""
    approx_quantiles = F.percentile_approx(
        "valuenum", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        labs.filter(~F.isnan("valuenum"))
        .groupBy("sofa_component", truncate_to_month("charttime").alias("chart_month"))
        .agg(F.count("*").alias("lab_count"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_alerted_patients(labs: DataFrame) -> DataFrame:
    """Count alerts and approximate distinct alerted patients by month and component. A null key marks a subtotal.

    One HyperLogLog sketch is built per month and component; the totals merge those sketches.
    """
    monthly_sketches = (
        filter_alerting_labs(labs)
        .groupBy(truncate_to_month("charttime").alias("chart_month"), "sofa_component")
        .agg(
            F.count("*").alias("alerts"),
            F.hll_sketch_agg("subject_id", _SKETCH_BITS).alias("patients"),
        )
    )
    return monthly_sketches.cube("chart_month", "sofa_component").agg(
        F.sum("alerts").alias("alert_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def estimate_profile_partners(patient_codes: DataFrame) -> DataFrame:
    """Estimate how many other patients share a code with each patient, from distinct ``(subject_id, icd_code)`` pairs.

    One HyperLogLog sketch of patients is built per code, and the sketches are merged once per distinct code set
    rather than once per patient. The size of a set is bounded by the number of infection codes in the dictionary.
    """
    patient_codes = materialize(patient_codes, "holders")
    sketches = patient_codes.groupBy("icd_code").agg(
        F.hll_sketch_agg("subject_id", _SKETCH_BITS).alias("patients")
    )
    sketches, metrics = materialize_with_metrics(
        sketches, "sketches", bytes=F.sum(F.length("patients"))
    )

    profiles = patient_codes.groupBy("subject_id").agg(
        F.sort_array(F.collect_set("icd_code")).alias("codes")
    )
    profile_codes = (
        profiles.select("codes").distinct().withColumn("icd_code", F.explode("codes"))
    )
    # Broadcast the sketches if they fit, so each code set is merged within its partition and no sketch is shuffled.
    if (metrics["bytes"] or 0) <= _BROADCAST_SKETCH_BYTES:
        sketches = F.broadcast(sketches)
    patient_counts = (
        skew_join(profile_codes, sketches, ["icd_code"])
        .groupBy("codes")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))
    )
    return skew_join(profiles, patient_counts, ["codes"]).selectExpr(
        "subject_id",
        "bigint(size(codes)) AS code_count",
        "greatest(patients - 1, 0) AS approx_partners",
    )


def sample_patients(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a random fraction of the patients.

    Sampling hashes ``subject_id``, so it is deterministic, is independent of a patient's row count, and selects
    the same patients from every table.
    """
    return df.filter(
        f"pmod(xxhash64(subject_id, {seed}), {_SAMPLE_BUCKETS}) < {round(fraction * _SAMPLE_BUCKETS)}"
    )


def patient_histories(stays: DataFrame) -> DataFrame:
    """Aggregate the stay view per patient: the stay count, and whether any stay was a sepsis candidate."""
    return stays.groupBy("subject_id").agg(
        F.count("*").alias("stay_count"),
        F.max("sepsis_candidate_flag").alias("ever_candidate"),
    )
