"""Published views and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.gold import LAB_VIEW, STAY_VIEW, publish_view
from wardlens.operators import dashboards, star
from wardlens.sources.silver import Silver


def sepsis_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stay view: screening result, demographics, length of stay and mortality."""
    return publish_view(Silver(spark, data_dir).screened_stays, STAY_VIEW)


def sofa_lab_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lab view: the fact table denormalised with its four dimensions."""
    silver = Silver(spark, data_dir)
    dimensions = star.Dimensions.of(silver.cohort, silver.labs, star.now())
    return publish_view(
        dashboards.enrich_labs(silver.scored_labs, dimensions), LAB_VIEW
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays and sepsis candidates by total score."""
    return dashboards.severity_distribution(Silver(spark, data_dir).screened_stays)


def mortality_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-hospital mortality rates by total score, for sepsis candidates and other stays."""
    return dashboards.mortality_by_severity(Silver(spark, data_dir).screened_stays)


def care_unit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay count, candidate count and mean score for each care unit."""
    return dashboards.care_unit_breakdown(Silver(spark, data_dir).screened_stays)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for every combination of the care unit, admission type, gender and candidate filters."""
    return dashboards.filter_cube(Silver(spark, data_dir).screened_stays)


def candidate_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active stays and sepsis candidates by care unit and day."""
    return dashboards.daily_census(Silver(spark, data_dir).screened_stays)


def top_infections_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common infection diagnoses among each care unit's sepsis candidates."""
    silver = Silver(spark, data_dir)
    return dashboards.top_infections_by_unit(silver.screened_stays, silver.infections)
