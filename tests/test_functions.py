import hashlib
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BILIRUBIN,
    CREATININE,
    OXYGEN,
    PLATELETS,
    lab,
    create_raw_df,
    create_scored_labs_df,
)
from wardlens.functions import text, times
from wardlens.functions.scoring import sofa_score
from wardlens.operators.cleaning import clean_labs
from wardlens.operators.screening import score_labs
from wardlens.rules import Component

NAN = float("nan")
SCORE_BOUNDARY_CASES = {
    CREATININE: {
        -1.0: 0,
        1.19: 0,
        1.2: 1,
        1.99: 1,
        2.0: 2,
        3.49: 2,
        3.5: 3,
        4.99: 3,
        5.0: 4,
        NAN: 4,
    },
    BILIRUBIN: {
        1.19: 0,
        1.2: 1,
        1.99: 1,
        2.0: 2,
        5.99: 2,
        6.0: 3,
        11.99: 3,
        12.0: 4,
        NAN: 4,
    },
    PLATELETS: {
        NAN: 0,
        150.0: 0,
        149.9: 1,
        100.0: 1,
        99.9: 2,
        50.0: 2,
        49.9: 3,
        20.0: 3,
        19.9: 4,
        -1.0: 4,
    },
    OXYGEN: {
        NAN: 0,
        400.0: 0,
        399.9: 1,
        300.0: 1,
        299.9: 2,
        200.0: 2,
        199.9: 3,
        100.0: 3,
        99.9: 4,
    },
}


@pytest.mark.parametrize("item", SCORE_BOUNDARY_CASES)
def test_sofa_scores_at_threshold_boundaries(spark, item):
    labs_df = create_scored_labs_df(
        spark,
        [
            lab(lab_id, value, itemid=item)
            for lab_id, value in enumerate(SCORE_BOUNDARY_CASES[item])
        ],
    )
    assert [row.sofa_score for row in sorted(labs_df.collect())] == list(
        SCORE_BOUNDARY_CASES[item].values()
    )


def test_score_is_null_for_unknown_component_or_null_value(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('other', 9.0D), ('coag_platelets', NULL) AS rows(name, value)"
    )
    assert df.select(sofa_score("name", "value")).collect() == [(None,), (None,)]


def test_scoring_supports_custom_item_ids_and_thresholds(spark):
    micromolar_components = [
        Component(
            "renal_creatinine",
            "renal_score",
            (7,),
            (110, 171, 300, 440),
            high_is_bad=True,
        )
    ]
    labs_df = clean_labs(
        create_raw_df(spark, "labevents", [lab(1, 171.0, itemid=7), lab(2)]),
        micromolar_components,
    )
    assert score_labs(labs_df, micromolar_components).select(
        "labevent_id", "sofa_score"
    ).collect() == [(1, 2)]


@pytest.mark.parametrize(
    ("title", "keywords", "matches"),
    [
        ("AntiBACTERial", ["bacter"], True),
        ("Septic", ["sepsis"], False),
        ("ſepsis", ["sepsis"], False),
        ("e. coli (o157)", ["e. coli (o"], True),
        ("ex coli", ["e. coli"], False),
        ("anything", [], False),
    ],
)
def test_keywords_match_literally_with_ascii_only_case_folding(
    spark, title, keywords, matches
):
    titles_df = spark.range(1).select(F.lit(title).alias("title"))
    assert (
        titles_df.select(text.contains_any_keyword("title", keywords)).first()[0]
        is matches
    )


def test_surrogate_key_is_sha256_of_concatenated_columns(spark):
    key_df = spark.sql("SELECT 50912L AS item, 'renal_creatinine' AS name").select(
        text.surrogate_key("item", "name")
    )
    assert key_df.first()[0] == hashlib.sha256(b"50912|renal_creatinine").hexdigest()


def test_alert_message_round_trips_through_json_payload(spark):
    alert_df = spark.sql(
        "SELECT -7L labevent_id, 5000000000L subject_id, 3 sofa_score, 'resp_pao2' component,"
        " string(NULL) admission_type, :place admission_location",
        args={"place": 'a "b"\n%s 🧪'},
    )
    payload_df = alert_df.select(text.alert_message().alias("message")).withColumn(
        "payload", text.chat_payload("message")
    )
    message, payload, lab_id = payload_df.withColumn(
        "id", text.extract_alert_lab_id("message")
    ).first()
    assert message == (
        "Sepsis Alert: LABEVENT_ID=-7 | SUBJECT_ID=5000000000 | SOFA_SCORE=3 | COMPONENT=resp_pao2"
        ' | ADMISSION_TYPE=None | ADMISSION_LOCATION=a "b"\n%s 🧪'
    )
    assert "\n" not in payload and json.loads(payload) == {"text": message}
    assert lab_id == -7


@pytest.mark.parametrize(
    "time",
    [
        datetime(2150, 3, 8, 2, 30, 59, 999999),
        datetime(2150, 11, 1, 1, 30),
        datetime(1960, 1, 1, 0, 0, 0, 1),
        datetime.max,
    ],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    df = spark.sql(f"SELECT TIMESTAMP_NTZ '{time}' AS time")
    minute_start = times.period_start(
        times.period_number("time", times.MINUTE), times.MINUTE
    )
    assert df.select(times.truncate_to_second("time"), minute_start).first() == (
        time.replace(microsecond=0),
        time.replace(second=0, microsecond=0),
    )
