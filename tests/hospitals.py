"""Small hospital datasets for tests. All patients, lab results and malformed records are synthetic."""

import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    BILIRUBIN,
    OXYGEN,
    PLATELETS,
    create_arrow_table,
    make_timestamp,
    lab,
    message,
    stay,
)
from wardlens.rules import COMPONENTS
from wardlens.schemas import BRONZE_TABLES, RAW_TABLES

# Daylight saving time starts on this date in New York, the test session's time zone: 02:00 becomes 03:00.
DST_START_DATE = datetime(2150, 3, 8)
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "凯尔 🧪",
    "#x",
    "a\rb",
    "UP",
    "up",
    "%s",
]
DIAGNOSIS_TITLES = [
    "Severe SEPSIS",
    'Wound infection, "deep"\nand wide',
    " Viral pneumonia ",
    "Antibacterial allergy",
    "Urosepsis 尿",
    "Septic shock",
    "İNFECTION and ſepſis",
    None,
]


def write_raw_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_file(path: Path, records: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{record}\n" for record in records).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_delivery(output_dir: Path, stage_lines: list[dict]) -> str:
    """Reconstruct the source files from staged lines and write them to ``output_dir``."""
    for name in {line["file_name"] for line in stage_lines}:
        write_file(
            output_dir / name,
            [line["line_text"] for line in stage_lines if line["file_name"] == name],
        )
    return str(output_dir)


def csv_record(values: list, quote_all: bool = False) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"\r\n')
            else text
        )

    return ",".join(map(format_field, values))


class RandomHospitalGenerator:
    """Generate random rows from a small set of ids and timestamps, with many ties, conflicts, duplicates and nulls."""

    def __init__(self, seed: int, admissions: int = 60):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        subject_ids = [*range(-1, admissions // 2), 100, 2**40]
        self.admissions = [
            (self.pick(subject_ids), hadm_id) for hadm_id in range(admissions)
        ]
        self.subjects = subject_ids
        self.codes = [f"{number:02d}" for number in range(24)] + ["a1", "A1", " 01"]

    def time(self) -> datetime:
        jitter_seconds = self.pick(
            [0, 0, 0, 0.000001, 0.5, 30, 59.999999, 60, -0.000001, 9000]
        )
        start = self.pick([DST_START_DATE] * 4 + [datetime(2150, 3, 31)])
        return start + timedelta(
            hours=6 * self.random.randint(-4, 9), seconds=jitter_seconds
        )

    def owner(self) -> dict:
        subject_id, hadm_id = self.pick(self.admissions)
        use_random_subject = self.random.random() >= 0.92
        return {
            "subject_id": (
                self.pick(self.subjects) if use_random_subject else subject_id
            ),
            "hadm_id": hadm_id,
        }

    def dirty(self, make_row, count: int) -> list[dict]:
        rows = [
            {
                k: None if self.random.random() < 0.05 else v
                for k, v in make_row().items()
            }
            for _ in range(count)
        ]
        return rows + self.random.sample(rows, count // 8)

    def patient(self) -> dict:
        return {
            "subject_id": self.pick(self.subjects),
            "gender": self.pick(["F", "M", "f", "", " ", "\n"]),
            "anchor_age": self.pick([9, 10, 45, 91]),
            "anchor_year": 2150,
            "anchor_year_group": self.pick(EDGE_CASE_STRINGS),
            "dod": self.pick([None, date(2150, 4, 1)]),
        }

    def admission(self) -> dict:
        text_cols = [
            "admission_type",
            "admit_provider_id",
            "admission_location",
            "insurance",
            "language",
            "race",
        ]
        times = {
            "admittime": self.time(),
            "dischtime": self.time(),
            "deathtime": self.pick([None, None, self.time()]),
        }
        return (
            self.owner()
            | times
            | {name: self.pick(EDGE_CASE_STRINGS) for name in text_cols}
        )

    def stay(self) -> dict:
        intime = self.time()
        return self.owner() | {
            "stay_id": self.random.randrange(3 * len(self.admissions)),
            "first_careunit": self.pick(
                ["Heart", "Heart", "Heart", "heart", " Brain, Spine"]
            ),
            "last_careunit": self.pick(EDGE_CASE_STRINGS),
            "intime": intime,
            "outtime": intime + timedelta(hours=self.pick([-1, 0, 6, 24, 48, 600])),
            "los": self.pick([0.0, 1.5, float("nan")]),
        }

    def diagnosis(self) -> dict:
        return self.owner() | {
            "seq_num": self.pick([1, 2]),
            "icd_code": self.pick(self.codes),
            "icd_version": self.pick([9, 10]),
        }

    def lab(self) -> dict:
        component = self.pick(COMPONENTS)
        charttime = self.time()
        admission_keys = self.owner()
        if admission_keys["hadm_id"] % 3 == 0:
            admission_keys = dict(zip(admission_keys, self.admissions[1]))
        boundary_value = self.pick(component.limits) + self.pick([0.0, -0.01, 0.01])
        return admission_keys | {
            "labevent_id": 2**33 + self.random.randrange(12 * len(self.admissions)),
            "specimen_id": self.pick([1, 2]),
            "itemid": self.pick([*component.item_ids] * 5 + [1]),
            "charttime": charttime,
            "storetime": self.pick([charttime, DST_START_DATE]),
            "value": self.pick(EDGE_CASE_STRINGS),
            "valuenum": self.pick(
                [boundary_value] * 12
                + [0.0, -0.0, -1.0, 99999.0, float("nan"), float("inf")]
            ),
            "valueuom": self.pick(["mg/dL", "MG/DL", "", "µmol"]),
            "flag": self.pick([None, "abnormal"]),
            "comments": self.pick(EDGE_CASE_STRINGS),
        }

    def feed(self, loaded_labs: list[dict]) -> list[dict]:
        messages = self.dirty(self.lab, 3 * len(self.admissions)) + self.random.sample(
            loaded_labs, len(self.admissions)
        )
        feed_ids = self.random.sample(range(10 * len(messages)), len(messages))
        delays = [timedelta(hours=hours) for hours in (-500, 0, 1, 24, 24.25, 900)]
        return [
            lab
            | {
                "feed_id": feed_id,
                "arrived_at": (lab["charttime"] or DST_START_DATE) + self.pick(delays),
            }
            for feed_id, lab in zip(feed_ids, messages)
        ]

    def staged_file(
        self, name: str, table: str, rows: list[dict], header: str | None = None
    ) -> list[dict]:
        columns = BRONZE_TABLES[table].names
        records = [header or ",".join(columns)]
        for row in rows:
            values = [row.get(column) for column in columns]
            col_index = self.random.randrange(len(columns))
            if self.random.random() < 0.25:
                corruptions = [
                    [],
                    [1, 2],
                    ["n/a"],
                    ["é" * 601],
                    ["2150-02-30 01:00:00"],
                    ["2150-13-01"],
                    [2**63],
                    ["1e3"],
                ]
                values[col_index : col_index + 1] = self.pick(corruptions)
            records.append(csv_record(values, quote_all=self.random.random() < 0.2))
            records += self.pick([[]] * 20 + [[""], [" "], records[:1]])
        return [
            {"file_name": name, "line_no": 3 + 2 * index, "line_text": text}
            for index, text in enumerate(records)
        ]

    def stage_lines(self) -> list[dict]:
        labs = self.dirty(self.lab, 60)
        titles = [
            {"icd_code": code, "icd_version": 9, "long_title": "Late infection"}
            for code in self.codes[:8]
        ]
        return [
            *self.staged_file("labevents_part_0.csv", "labevents", labs),
            *self.staged_file(
                "re sent+100%_labevents_part_0.csv.gz",
                "labevents",
                labs[:20],
                "whatever",
            ),
            *self.staged_file(
                "patients_labevents_part_é", "labevents", self.dirty(self.lab, 10)
            ),
            *self.staged_file("labevents_part_9.csv", "labevents", []),
            *self.staged_file("LABEVENTS_PART_1.CSV", "labevents", labs[:5]),
            *self.staged_file(
                "patients_0.csv.gz", "patients", self.dirty(self.patient, 10)
            ),
            *self.staged_file(
                "admissions_0.csv.gz", "admissions", self.dirty(self.admission, 25)
            ),
            *self.staged_file("icustays_0.csv", "icustays", self.dirty(self.stay, 20)),
            *self.staged_file(
                "diagnoses_icd_0.csv", "diagnoses_icd", self.dirty(self.diagnosis, 30)
            ),
            *self.staged_file(
                "d_icd_diagnoses_0",
                "d_icd_diagnoses",
                titles,
                ' "ICD_CODE" ,icd_version,Long_Title',
            ),
            *self.staged_file(
                "d_labitems_0.csv",
                "d_labitems",
                [{"itemid": 7}],
                "label,itemid,fluid,category",
            ),
        ]

    def tables(self) -> dict[str, list[dict]]:
        num_admissions = len(self.admissions)
        labs = self.dirty(self.lab, 7 * num_admissions)
        return {
            "patients": self.dirty(self.patient, num_admissions * 2 // 3),
            "admissions": self.dirty(self.admission, num_admissions * 4 // 3),
            "icustays": self.dirty(self.stay, num_admissions * 5 // 3),
            "diagnoses_icd": self.dirty(self.diagnosis, 3 * num_admissions),
            "d_icd_diagnoses": [
                {
                    "icd_code": code,
                    "icd_version": version,
                    "long_title": self.pick(DIAGNOSIS_TITLES),
                }
                for code in self.codes[1:]
                for version in (9, 10)
            ],
            "labevents": labs,
            "labevents_old": self.dirty(self.lab, 20),
            "lab_feed": self.feed(labs),
            "d_labitems": [
                {"itemid": c.item_ids[0], "label": self.pick([c.name, None])}
                for c in COMPONENTS
            ],
            "d_items": [{"itemid": 1}],
            "patient_lists": [
                {
                    "list_name": name,
                    "subject_id": self.pick([*self.subjects, None, 999]),
                }
                for name, num_entries in {
                    "case_review": 5,
                    "Study": 25,
                    "study": 10,
                }.items()
                for _ in range(num_entries)
            ]
            + [{"list_name": "nobody"}],
            "stage_lines": self.stage_lines(),
        }


def build_worked_example() -> dict[str, list[dict]]:
    """Build a dataset small enough to verify by hand.

    Patient ``n`` has admission id ``10 * n``. Patients 4 and 5 have no row in ``patients``.
    """

    def make_keys(subject_id: int) -> dict:
        return {"subject_id": subject_id, "hadm_id": 10 * subject_id}

    titles = {"A": "Severe SEPSIS", "B": "Viral pneumonia", "C": "Septic shock"}
    codes = {1: "AB", 2: "A", 3: "AB", 4: "CZ"}
    return {
        "patients": [
            {"subject_id": n, "gender": gender}
            for n, gender in zip([1, 1, 2, 3, None], "FFMFM")
        ],
        "admissions": [
            make_keys(1)
            | {"admission_type": "URGENT", "admission_location": 'WALK-IN, "east"'}
        ],
        "icustays": [
            stay(100),
            stay(101, 36),
            stay(200, **make_keys(2)),
            stay(300, **make_keys(3)),
            stay(400, **make_keys(4)),
        ],
        "d_icd_diagnoses": [
            {"icd_code": code, "icd_version": 9, "long_title": titles[code]}
            for code in titles
        ],
        "diagnoses_icd": [
            make_keys(n) | {"icd_code": code, "icd_version": 9}
            for n in codes
            for code in codes[n]
        ],
        "labevents": [
            lab(1, 1.2),
            lab(2, 19.0, 24, itemid=PLATELETS),
            lab(3, 1.1, itemid=BILIRUBIN, charttime=make_timestamp(18, seconds=30)),
            lab(4, 5.0, charttime=make_timestamp(24, seconds=1), **make_keys(2)),
            lab(5, 95.0, 1, itemid=OXYGEN, **make_keys(4)),
            lab(6, 2.0, 1, itemid=BILIRUBIN, **make_keys(5)),
            lab(7, None, 1),
            lab(8, 1.0, 1, itemid=99999),
        ],
        "lab_feed": [
            message(1, lab(1, 0.5)),
            message(2, lab(9, 6.0, 2, **make_keys(3))),
        ],
    }
