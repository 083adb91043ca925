"""The silver layer: the seven cleaned tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import cleaning
from wardlens.operators.dashboards import screened_stays
from wardlens.operators.questions import Evidence
from wardlens.operators.screening import score_labs
from wardlens.operators.star import with_nearest_stay
from wardlens.sources.bronze import Bronze
from wardlens.sources.tables import Layer

# Maps each cleaned table to its transformation and input tables.
TableDefinitions = dict[str, tuple[Callable[..., DataFrame], list[str]]]

BASE_TABLES: TableDefinitions = {
    "patients_clean": (cleaning.clean_patients, ["patients"]),
    "admissions_clean": (cleaning.clean_admissions, ["admissions"]),
    "icustays_clean": (cleaning.clean_stays, ["icustays"]),
    "diagnoses_clean": (cleaning.clean_diagnoses, ["diagnoses_icd", "d_icd_diagnoses"]),
    "labevents_sofa_clean": (cleaning.clean_labs, ["labevents"]),
}
DERIVED_TABLES: TableDefinitions = {
    "infection_diagnosis_clean": (cleaning.infection_lines, ["diagnoses_clean"]),
    "icu_cohort_clean": (
        cleaning.icu_cohort,
        ["icustays_clean", "admissions_clean", "patients_clean"],
    ),
}
SILVER_TABLES = {**BASE_TABLES, **DERIVED_TABLES}


class Silver:
    """Provides the cleaned tables under a root path, and the lazy DataFrames that most queries build on.

    Stored tables are read directly. Missing ones are derived from the raw tables under the same root, so
    downstream code can run against either a stored silver layer or a bronze layer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.bronze = Bronze(spark, root)
        self._layer = Layer(spark, self.bronze.root)

    def read(self, name: str) -> DataFrame:
        if name not in SILVER_TABLES:
            return self.bronze.read(name)
        stored_table = self._layer.table(name)
        if stored_table.exists():
            return stored_table.read()
        transform, input_tables = SILVER_TABLES[name]
        return transform(*map(self.read, input_tables))

    @cached_property
    def stays(self) -> DataFrame:
        """The cohort's stays before the patient and admission joins, which can introduce duplicates."""
        return self.read("icustays_clean")

    @cached_property
    def cohort(self) -> DataFrame:
        return self.read("icu_cohort_clean")

    @cached_property
    def infections(self) -> DataFrame:
        return self.read("infection_diagnosis_clean")

    @cached_property
    def labs(self) -> DataFrame:
        return self.read("labevents_sofa_clean")

    @cached_property
    def scored_labs(self) -> DataFrame:
        return score_labs(self.labs)

    @cached_property
    def placed_labs(self) -> DataFrame:
        """The scored labs, each with the ``stay_id`` of its nearest stay."""
        return with_nearest_stay(self.scored_labs, self.stays)

    @cached_property
    def screened_stays(self) -> DataFrame:
        return screened_stays(self.cohort, self.infections, self.scored_labs)

    @cached_property
    def evidence(self) -> Evidence:
        """The input tables for cohort queries."""
        return Evidence(self.cohort, self.infections, self.scored_labs)
