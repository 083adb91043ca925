"""SOFA (organ failure) score expressions for individual and aggregated lab results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.rules import COMPONENTS, SCORE_COLUMNS, Component


def get_lab_component(
    item_id_col: str, components: Sequence[Component] = COMPONENTS
) -> Column:
    """Map a lab item id to its SOFA component name, or null if the item is unmapped."""
    return F.coalesce(
        *(F.when(F.col(item_id_col).isin(*c.item_ids), c.name) for c in components)
    )


def band_score(value_col: str, component: Component) -> Column:
    """Count the component thresholds that the value crosses. NaN is greater than any number; null returns null."""
    operator = ">=" if component.high_is_bad else "<"
    return F.expr(
        " + ".join(
            f"int({value_col} {operator} double({threshold}))"
            for threshold in component.limits
        )
    )


def sofa_score(
    component_col: str, value_col: str, components: Sequence[Component] = COMPONENTS
) -> Column:
    """Score a value against its component's thresholds. Returns null for an unknown component."""
    return F.coalesce(
        *(
            F.when(F.col(component_col) == c.name, band_score(value_col, c))
            for c in components
        )
    )


def worst_scores() -> list[Column]:
    """Build aggregates over scored labs: the maximum score of each component, or null if it was not measured."""
    return [
        F.expr(
            f"max(if(sofa_component = '{c.name}', sofa_score, NULL)) AS {c.score_column}"
        )
        for c in COMPONENTS
    ]


def total_score() -> Column:
    """Sum the four component scores, treating an unmeasured component as 0."""
    return F.expr(" + ".join(f"coalesce({column}, 0)" for column in SCORE_COLUMNS))
