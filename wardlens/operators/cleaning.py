"""Transformations from raw tables to cleaned (silver) tables.

Cleaning drops rows with missing identifiers and, where noted, exact duplicates. It never resolves
conflicting versions of a row; all versions are retained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import schemas
from wardlens.functions.scoring import get_lab_component
from wardlens.functions.text import contains_any_keyword
from wardlens.operators.joins import salted_join
from wardlens.rules import COMPONENTS, INFECTION_KEYWORDS, Component
from wardlens.schemas import ADMISSION_KEY, DIAGNOSIS_KEY, STAY_KEY

_ADMINISTRATIVE_COLUMNS = (
    "admit_provider_id",
    "edregtime",
    "edouttime",
    "hospital_expire_flag",
)


def _filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN and is pushed down to Parquet."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def clean_patients(patients: DataFrame) -> DataFrame:
    """Return distinct patient rows with a non-null ``subject_id``."""
    return (
        _filter_not_null(patients, ["subject_id"])
        .select(schemas.PATIENTS.names)
        .distinct()
    )


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Return admissions with non-null key columns, deduplicated after dropping the administrative columns."""
    analytic_cols = [
        column
        for column in schemas.ADMISSIONS.names
        if column not in _ADMINISTRATIVE_COLUMNS
    ]
    return _filter_not_null(admissions, ADMISSION_KEY).select(analytic_cols).distinct()


def filter_stays_with_ids(icustays: DataFrame) -> DataFrame:
    """Return ICU stays with non-null key columns, keeping duplicates."""
    return _filter_not_null(icustays, STAY_KEY).select(schemas.ICUSTAYS.names)


def clean_stays(icustays: DataFrame) -> DataFrame:
    """Return distinct ICU stays with non-null key columns."""
    return filter_stays_with_ids(icustays).distinct()


def clean_diagnoses(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return diagnoses with non-null patient and admission ids, adding the ICD code's title where available."""
    titles = dictionary.select(
        *DIAGNOSIS_KEY, F.col("long_title").alias("diagnosis_title")
    )
    with_titles = salted_join(
        _filter_not_null(diagnoses, ADMISSION_KEY), titles, DIAGNOSIS_KEY, "left"
    )
    return with_titles.select(*schemas.DIAGNOSES_ICD.names, "diagnosis_title")


def infection_lines(
    diagnoses: DataFrame, keywords: Sequence[str] = INFECTION_KEYWORDS
) -> DataFrame:
    """Return the cleaned diagnoses whose title contains any of ``keywords`` as a substring."""
    return diagnoses.filter(contains_any_keyword("diagnosis_title", keywords)).drop(
        "seq_num"
    )


def clean_labs(
    labs: DataFrame, components: Sequence[Component] = COMPONENTS
) -> DataFrame:
    """Keep results of scored tests with an admission key, chart time and numeric value, and add ``sofa_component``."""
    scored_item_ids = [
        item_id for component in components for item_id in component.item_ids
    ]
    return (
        _filter_not_null(labs, [*ADMISSION_KEY, "charttime", "valuenum"])
        .filter(F.col("itemid").isin(scored_item_ids))
        .withColumn("sofa_component", get_lab_component("itemid", components))
    )


def icu_cohort(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Left-join cleaned stays to their admission and patient details, which are null where there is no match.

    A stay appears once for every combination of conflicting patient and admission versions.
    """
    detail_cols = [
        name
        for table in (patients, admissions, stays)
        for name in table.columns
        if name not in STAY_KEY
    ]
    return (
        stays.join(admissions, ADMISSION_KEY, "left")
        .join(patients, "subject_id", "left")
        .select(*STAY_KEY, *detail_cols)
    )
