"""Declared schemas of the raw tables. All columns are nullable, and no key constraints are enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ADMISSION_KEY = ["subject_id", "hadm_id"]
STAY_KEY = ["subject_id", "hadm_id", "stay_id"]
DIAGNOSIS_KEY = ["icd_code", "icd_version"]

_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    """Build a schema with varchar lengths in field metadata, so the loader rejects long values instead of failing."""
    return StructType(
        [
            (
                StructField(
                    name, StringType(), metadata={"max_length": data_type.length}
                )
                if isinstance(data_type, VarcharType)
                else StructField(name, data_type)
            )
            for name, data_type in columns.items()
        ]
    )


def max_length(field: StructField) -> int | None:
    """Return the maximum length in code points that a string column accepts on load, or None if unbounded."""
    return field.metadata.get("max_length")


PATIENTS = _build_schema(
    subject_id=_LONG,
    gender=VarcharType(1),
    anchor_age=_LONG,
    anchor_year=_LONG,
    anchor_year_group=VarcharType(20),
    dod=_DATE,
)

ADMISSIONS = _build_schema(
    subject_id=_LONG,
    hadm_id=_LONG,
    admittime=_TIME,
    dischtime=_TIME,
    deathtime=_TIME,
    admission_type=VarcharType(100),
    admit_provider_id=VarcharType(20),
    admission_location=VarcharType(100),
    discharge_location=VarcharType(100),
    insurance=VarcharType(30),
    language=VarcharType(50),
    marital_status=VarcharType(30),
    race=VarcharType(100),
    edregtime=_TIME,
    edouttime=_TIME,
    hospital_expire_flag=_LONG,
)

DIAGNOSES_ICD = _build_schema(
    subject_id=_LONG,
    hadm_id=_LONG,
    seq_num=_LONG,
    icd_code=VarcharType(10),
    icd_version=_LONG,
)

D_ICD_DIAGNOSES = _build_schema(
    icd_code=VarcharType(10), icd_version=_LONG, long_title=VarcharType(300)
)

LABEVENTS = _build_schema(
    labevent_id=_LONG,
    subject_id=_LONG,
    hadm_id=_LONG,
    specimen_id=_LONG,
    itemid=_LONG,
    charttime=_TIME,
    storetime=_TIME,
    value=VarcharType(200),
    valuenum=_DOUBLE,
    valueuom=VarcharType(50),
    ref_range_lower=_DOUBLE,
    ref_range_upper=_DOUBLE,
    flag=VarcharType(10),
    priority=VarcharType(10),
    comments=VarcharType(600),
    order_provider_id=VarcharType(50),
)

D_LABITEMS = _build_schema(
    itemid=_LONG,
    label=VarcharType(100),
    fluid=VarcharType(50),
    category=VarcharType(50),
)

ICUSTAYS = _build_schema(
    subject_id=_LONG,
    hadm_id=_LONG,
    stay_id=_LONG,
    first_careunit=VarcharType(50),
    last_careunit=VarcharType(50),
    intime=_TIME,
    outtime=_TIME,
    los=_DOUBLE,
)

D_ITEMS = _build_schema(
    itemid=_LONG,
    label=VarcharType(200),
    abbreviation=VarcharType(100),
    linksto=VarcharType(50),
    category=VarcharType(50),
    unitname=VarcharType(50),
    param_type=VarcharType(30),
    lownormalvalue=_DOUBLE,
    highnormalvalue=_DOUBLE,
)

BRONZE_TABLES = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "labevents": LABEVENTS,
    "d_labitems": D_LABITEMS,
    "icustays": ICUSTAYS,
    "d_items": D_ITEMS,
}

# Legacy lab schema, from before the ordering provider was recorded.
LABEVENTS_OLD = StructType(
    [field for field in LABEVENTS if field.name != "order_provider_id"]
)

# Lab messages received since the last bulk load. They arrive in order of arrived_at, then feed_id.
LAB_FEED = StructType([*_build_schema(feed_id=_LONG, arrived_at=_TIME), *LABEVENTS])

# Named patient lists for filtering cohort queries.
PATIENT_LISTS = _build_schema(list_name=StringType(), subject_id=_LONG)

# Raw CSV records of delivered files that are staged but not loaded yet.
STAGE_LINES = _build_schema(
    file_name=StringType(), line_no=_LONG, line_text=StringType()
)

RAW_TABLES = {
    **BRONZE_TABLES,
    "labevents_old": LABEVENTS_OLD,
    "lab_feed": LAB_FEED,
    "patient_lists": PATIENT_LISTS,
    "stage_lines": STAGE_LINES,
}
