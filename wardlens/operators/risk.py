"""Risk models that use only data available in the first 24 hours of a stay."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.scoring import total_score, worst_scores
from wardlens.operators.screening import labs_in_window
from wardlens.rules import COMPONENTS, CRITICAL_SCORE
from wardlens.schemas import STAY_KEY
from wardlens.sources.scratch import materialize

log = logging.getLogger(__name__)

_CATEGORICAL_COLUMNS = ["gender", "admission_type", "first_careunit"]
_BUCKETS = 1024  # feature hashing: every categorical value, however rare, uses the weight of its hash bucket
_TYPICAL_AGE = 60
_L2_PENALTY = 0.02
# Partial sums reach the solver in nondeterministic order. Rounding keeps risk scores reproducible across runs.
_DIGITS = 6


def first_day_features(
    stays: DataFrame, windows: DataFrame, labs: DataFrame
) -> DataFrame:
    """Add lab features for the 24 hours after each ``intime`` in ``windows`` to ``stays`` (one row per stay).

    ``<component>_level`` is the mean log ratio of the values to the component's first limit, clipped so
    that sentinel values such as -1 or 99999 cannot dominate it.
    """
    aggregations = worst_scores()
    for component in COMPONENTS:
        filter_clause = f"FILTER (WHERE sofa_component = '{component.name}')"
        ratio = f"least(greatest(valuenum / {component.limits[0]}, 0.05), 20)"
        aggregations += [
            F.expr(f"count(*) {filter_clause} AS {component.name}_draws"),
            F.expr(
                f"double(avg(CAST(ln({ratio}) AS DECIMAL(8, 6))) {filter_clause}) AS {component.name}_level"
            ),
        ]
    features = (
        labs_in_window(windows.select(*STAY_KEY, "intime").distinct(), labs)
        .groupBy(STAY_KEY)
        .agg(*aggregations)
    )
    return stays.join(features, STAY_KEY, "left").withColumn(
        "first_day_score", total_score()
    )


def _build_feature_columns(train_df: DataFrame) -> dict[str, Column]:
    """Build non-null feature expressions of roughly unit scale, dropping those that are constant in training."""
    numeric_exprs = {
        "age": f"(least(greatest(coalesce(anchor_age, {_TYPICAL_AGE}), 0), 120) - {_TYPICAL_AGE}) / 20"
    }
    for component in COMPONENTS:
        numeric_exprs |= {
            component.score_column: f"coalesce({component.score_column}, 0)",
            f"{component.name}_measured": f"int({component.score_column} IS NOT NULL)",
            f"{component.name}_draws": f"log1p(coalesce({component.name}_draws, 0))",
            f"{component.name}_level": f"coalesce({component.name}_level, 0)",
        }
    has_variance = train_df.selectExpr(
        *(f"min({expr}) < max({expr})" for expr in numeric_exprs.values())
    ).first()
    features = {
        name: F.expr(expr)
        for (name, expr), varies in zip(numeric_exprs.items(), has_variance)
        if varies
    }

    bucket_exprs = {
        name: f"pmod(hash({name}), {_BUCKETS})" for name in _CATEGORICAL_COLUMNS
    }
    seen_buckets = train_df.selectExpr(
        *(f"sort_array(collect_set({expr}))" for expr in bucket_exprs.values())
    ).first()
    for (name, expr), bucket_ids in zip(bucket_exprs.items(), seen_buckets):
        if len(bucket_ids) > 1:
            features |= {
                f"{name}#{bucket_id}": F.expr(f"{expr} = {bucket_id}")
                for bucket_id in bucket_ids
            }
    return features


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on :func:`first_day_features`. Inference is a plain column expression."""

    intercept: float
    weights: dict[str, float]
    terms: dict[str, Column]

    @classmethod
    def fit(cls, train_df: DataFrame, label: str) -> "RiskModel":
        """Fit the model. The 0/1 column ``label`` must contain both classes."""
        features = {
            name: column.cast("double")
            for name, column in _build_feature_columns(train_df).items()
        }
        feature_vector = array_to_vector(
            F.array(*features.values()).cast("array<double>")
        )
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol=label, regParam=_L2_PENALTY
        )
        model = regression.fit(train_df.select(label, feature_vector.alias("features")))
        weights = {
            name: round(float(weight), _DIGITS)
            for name, weight in zip(features, model.coefficients)
        }
        return cls(round(model.intercept, _DIGITS), weights, features)

    def risk(self) -> Column:
        weighted_terms = F.array(
            *(self.terms[name] * weight for name, weight in self.weights.items()),
            F.lit(0.0),
        )
        log_odds = F.aggregate(
            weighted_terms, F.lit(self.intercept), lambda acc, x: acc + x
        )
        return F.round(1 / (1 + F.exp(-log_odds)), _DIGITS)


def compute_roc_auc(
    df: DataFrame, label: str, score_columns: list[str], by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the exact ROC AUC of each score, counting ties as half. It is null unless both classes are present.

    Rows are pre-aggregated by score value, and a risk score has at most a million distinct values.
    """
    group_keys = [*by, "score_name"]
    class_counts = (
        df.unpivot([*by, label], score_columns, "score_name", "level")
        .groupBy(*group_keys, "level")
        .agg(
            F.sum(label).alias("positives"),
            F.expr(f"count_if({label} = 0) AS negatives"),
        )
    )
    return (
        class_counts.withColumn(
            "up_to_here",
            F.sum("negatives").over(Window.partitionBy(group_keys).orderBy("level")),
        )
        .groupBy(group_keys)
        .agg(
            F.expr("sum(positives + negatives) AS stays"),
            F.expr("sum(positives) AS outcomes"),
            F.try_divide(
                F.expr("sum(positives * (up_to_here - negatives / 2))"),
                F.expr("double(sum(positives)) * sum(negatives)"),
            ).alias("auc"),
        )
    )


def _select_best_model(train_df: DataFrame, label: str) -> tuple[str, Column]:
    """Return a model name and risk column, using the first-day score if the regression can't fit or has lower AUC."""
    means = train_df.selectExpr(
        f"coalesce(avg({label}), 0.5D)", "coalesce(avg(first_day_score), 0)"
    )
    positive_rate, mean_score = means.first()
    slope = min(positive_rate, 1 - positive_rate) / (CRITICAL_SCORE * len(COMPONENTS))
    baseline_risk = F.round(
        positive_rate + slope * (F.col("first_day_score") - mean_score), _DIGITS
    )
    if positive_rate in (0, 1) or train_df.isEmpty():
        log.warning(
            "%s does not vary in the training rows, so its risk is the rescaled first-day score",
            label,
        )
        return "rescaled_first_day_score", baseline_risk
    fitted_risk = RiskModel.fit(train_df, label).risk()
    auc_df = compute_roc_auc(
        train_df.withColumn("risk", fitted_risk), label, ["risk", "first_day_score"]
    )
    auc = dict(auc_df.select("score_name", "auc").collect())
    if auc["risk"] >= auc["first_day_score"]:
        return "logistic_regression", fitted_risk
    log.warning(
        "the fit for %s ranks worse than the first-day score (%s), which replaces it",
        label,
        auc,
    )
    return "rescaled_first_day_score", baseline_risk


def first_day_risk(
    stays: DataFrame, windows: DataFrame, labs: DataFrame, label: str
) -> DataFrame:
    """Train on first-day features to predict a 0/1 label, and return each stay's ``risk`` and the ``model`` used.

    Every fifth patient is held out with all their stays (``is_test``) to prevent train/test leakage.
    """
    labeled = stays.select(
        *STAY_KEY,
        label,
        "anchor_age",
        *_CATEGORICAL_COLUMNS,
        F.expr("subject_id % 5 = 0 AS is_test"),
    )
    features = materialize(first_day_features(labeled, windows, labs), "features")
    model_name, risk = _select_best_model(features.filter("NOT is_test"), label)
    return features.select(
        *STAY_KEY,
        label,
        "is_test",
        risk.alias("risk"),
        "first_day_score",
        F.lit(model_name).alias("model"),
    )
