"""Clinical screening rules: the lab items to score, their thresholds, and the infection keywords.

The score is a partial SOFA (Sequential Organ Failure Assessment) that uses only the four organ systems
that can be assessed from lab results. It is a screening aid for analysis, not a diagnosis.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Component:
    """Scoring rule for one organ system. A lab result scores one point per threshold crossed in ``limits``.

    A threshold is crossed when ``value >= limit`` if ``high_is_bad`` is set, and when ``value < limit`` otherwise.
    """

    name: str
    score_column: str
    item_ids: tuple[int, ...]
    limits: tuple[float, ...]
    high_is_bad: bool


# Lab item ids and SOFA thresholds for creatinine, bilirubin, platelets and arterial oxygen pressure.
COMPONENTS = (
    Component(
        "renal_creatinine",
        "renal_score",
        (50912, 52546),
        (1.2, 2.0, 3.5, 5.0),
        high_is_bad=True,
    ),
    Component(
        "liver_bilirubin",
        "liver_score",
        (50885, 53089),
        (1.2, 2.0, 6.0, 12.0),
        high_is_bad=True,
    ),
    Component(
        "coag_platelets",
        "coag_score",
        (51265, 53189),
        (150, 100, 50, 20),
        high_is_bad=False,
    ),
    Component(
        "resp_pao2",
        "resp_score",
        (50821, 52042),
        (400, 300, 200, 100),
        high_is_bad=False,
    ),
)
SCORE_COLUMNS = [component.score_column for component in COMPONENTS]

# Keywords in a diagnosis title that suggest an infection.
INFECTION_KEYWORDS = ("sepsis", "infection", "pneumonia", "bacter", "urosepsis")

ALERT_SCORE = 2  # minimum score for a single lab result to raise an alert
SEPSIS_SCORE = (
    2  # minimum total score that, with an infection, flags a sepsis candidate
)
CRITICAL_SCORE = 4  # maximum score for a single lab result
FIRST_DAY_HOURS = 24  # window length, measured from the start of a stay

COHORT_SIZES = (100, 500, 1000, 5000)  # patients in each nested trial cohort
ALERTS_PER_RUN = 50  # messages written by one scheduled refresh
