"""Generate synthetic student records with the data quality issues that the schemas permit.

Values have low cardinality, so ties, conflicts and duplicate keys are common. In addition, any
field may be null and any row may be duplicated.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matricula.sources.schemas import SCHEMAS

PERIODS = [
    "201610",
    "201620",
    "201630",
    "201710",
    "201810",
    "202110",
    "202210",
    "202310",
    "202410",
]
PERIODS += ["202510", "202510", "2017", "202210 "]
SCHOOLS = ["H1"] * 9 + ["H2"] * 5 + ["H3"] * 4
SCHOOLS += ["H4", "H5", "H6", "H7", "h1", "Hé", "UNKHSC", "UNKHS2"]
COURSES = ["CALC100"] * 6 + ["CALC200", "WRIT100"]
TERM_GPAS = ["0", "1.5", "2", "2.000001", "2.25", "2.6", "3", "3.333333", "3.75", "4"]
GPA_TEXTS = [
    "2.5",
    "3",
    "3.45",
    " 3.5 ",
    "+2.75",
    "4.",
    "5",
    "9.5",
    "10.25",
    "87.5",
    "-1",
    "35e-1",
]
GPA_TEXTS += ["2.9999995", "1.8", "\t3.1", "", "N/A", "NaN", "3,45", "9999999999999999"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(3,2)": pa.decimal128(3, 2),
}


def write_extracts(output_dir: Path, records: Mapping[str, Sequence[Sequence]]) -> str:
    """Write one Parquet file per extract, using an empty table for extracts without records."""
    for table, columns in SCHEMAS.items():
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in records.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def generate_messy_records(seed: int, n_students: int = 1200) -> dict[str, list[tuple]]:
    """Generate rows for every extract, keyed by table name."""
    rng = random.Random(seed)
    records = {table: [] for table in SCHEMAS}
    for student_index in range(n_students):
        _add_enrolments(records, rng, student_index)
        _add_background(records, rng, student_index)
    records = {table: _corrupt_rows(rows, rng) for table, rows in records.items()}
    return (
        records
        | _build_dimension_tables()
        | {"build_log": _generate_operations_log(rng)}
    )


def _choose_with_noise(
    rng: random.Random, default: object, *alternatives: object
) -> object:
    return default if rng.random() < 0.92 else rng.choice(alternatives)


def _add_enrolments(records: dict, rng: random.Random, student_index: int) -> None:
    person_uid = 2**33 + student_index
    for period_index, period in enumerate(rng.sample(PERIODS, rng.randint(1, 3))):
        first_time = (
            _choose_with_noise(rng, "N", "Y")
            if period_index
            else _choose_with_noise(rng, "Y", "N", "y")
        )
        level = _choose_with_noise(rng, "UG", "GR", " ug")
        campus = _choose_with_noise(rng, "PWL", "NTH", "NTH", "PWL ")
        codes = level, first_time, campus, _choose_with_noise(rng, "B", "SB", "T", "")
        records["student_profile_pu"].append((person_uid, period, *codes))
        year_start = datetime(int(period[:4]), 1, 1)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            student_id = _choose_with_noise(
                rng,
                f"{student_index:05}",
                f"{student_index + 1:05}",
                f"{student_index % 9:05}",
                "",
            )
            snapshot = rng.choice(["TERM_END"] * 3 + ["CENSUS"])
            gpa_codes = (
                snapshot,
                _choose_with_noise(rng, "UG", "GR"),
                rng.choice("IIIIIOT"),
            )
            posted_at = year_start + timedelta(days=rng.choice([-9, 0, 14, 15, 900]))
            gpa = Decimal(rng.choice(TERM_GPAS))
            # All students from school H8 have a null GPA, so it has a student count but no mean.
            gpa = None if student_index % 10 == 0 else gpa
            records["frz_gpa_by_term"].append(
                (person_uid, student_id, period, gpa, *gpa_codes, posted_at)
            )
        for _ in range(rng.randint(0, 2)):
            course = rng.choice([*COURSES, f"ARTS{student_index % 40}", "AB"])
            course_date = year_start.date() + timedelta(
                days=rng.choice([-135, -17, -16, 9, 130])
            )
            grade = (
                None
                if course == "AB"
                else Decimal(rng.choice(["0", "1.7", "3", "3.3", "4"]))
            )
            records["course_base"].append(
                (person_uid, period, course, course_date, grade)
            )


def _add_background(records: dict, rng: random.Random, student_index: int) -> None:
    person_uid = 2**33 + student_index
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        school = "H8" if student_index % 10 == 0 else rng.choice(SCHOOLS)
        graduation_date = rng.choice(
            [None, date(1900, 1, 1), date(2015, 6, 1), date(2015, 6, 1)]
        )
        institution_type = _choose_with_noise(rng, "H", "C", "h")
        gpa = rng.choice(GPA_TEXTS)
        records["previous_education"].append(
            (person_uid, school, institution_type, graduation_date, gpa)
        )
        for subject in rng.choices(
            ["CORE", "CORE", "ENGL", "MATH", "LANG", "core "], k=3
        ):
            gpa = rng.choice(GPA_TEXTS)
            records["secondary_school_subject"].append(
                (person_uid, school, subject, gpa)
            )
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        gender = _choose_with_noise(rng, rng.choice("MF"), "m", "F ")
        ethnicity = rng.choice("ABBBBCDFIXYZ")
        codes = (
            rng.choice("YYN"),
            gender,
            _choose_with_noise(rng, ethnicity, "b", "B.D", "", "`"),
        )
        records["person_detail_pu"].append((person_uid, *codes))
    for _ in range(rng.randint(0, 2)):
        aid_year = rng.choice(["1516", "1617", "1718", "2017-18", "17"])
        records["aid_features"].append(
            (person_uid, aid_year, Decimal(rng.choice(["-5", "1000.5"])))
        )
        area_fields = (
            f"Z{student_index % 7}",
            rng.choice([-1, 40000, 90000]),
            Decimal("0.31"),
            Decimal("0.5"),
        )
        records["hs_context_features"].append(
            (person_uid, "1", "u1", "201610", *area_fields, 0, "r1")
        )


def _corrupt_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = [
        tuple(None if rng.random() < 0.02 else value for value in row) for row in rows
    ]
    rows += [row for row in rows if rng.random() < 0.05]
    rng.shuffle(rows)
    return rows


def _build_dimension_tables() -> dict[str, list[tuple]]:
    calendar = [
        (f"{year}10", date(year - 1, 8, 19), date(year - 1, 12, 15))
        for year in (2016, 2017, 2018, 2019, 2022, 2023, 2024, 2025, 2025)
    ]
    calendar += [
        ("201620", date(2016, 1, 10), date(2016, 5, 20)),
        ("201630", date(2016, 5, 10), date(2016, 8, 25)),
        ("201810", date(2017, 8, 19), date(2017, 12, 16)),
        ("202420", date(2024, 5, 4), date(2024, 1, 8)),
        ("202430", date(2024, 5, 20), date(2024, 8, 9)),
        ("202530", date(2025, 5, 19), None),
        (None, date(2015, 1, 1), date(2025, 1, 1)),
    ]
    nations = [
        ("H1", "XA"),
        ("H1", "XA"),
        ("H2", "XB"),
        ("H3", "XA"),
        ("H4", "XC"),
        ("H4", "XB"),
    ]
    nations += [
        ("H5", None),
        ("H6", "X0"),
        ("H6", "XA"),
        ("H8", "XB"),
        ("Hé", "XA"),
        (None, "XA"),
    ]
    clusters = [
        ("H1", 10),
        ("H2", 2),
        ("H2", 2),
        ("H3", None),
        ("H3", 2),
        ("H4", 2),
        ("H4", 10),
    ]
    clusters += [("H5", 10), ("H7", 10), ("H8", 3), ("Hé", None), (None, 2)]
    return {
        "academic_calendar": calendar,
        "institution": nations,
        "high_school_clusters": clusters,
    }


def _generate_operations_log(rng: random.Random) -> list[tuple]:
    log = [
        ("features", "dep_var", "CREATE", "TABLE", datetime(2024, 9, 15, 23, 59, 59)),
        ("features", "hs_core_gpa", "CREATE", "TABLE", datetime(2024, 9, 16)),
        ("features", "hs_inst_gpa", "CREATE", "INDEX", datetime(2024, 1, 1)),
        ("features", "personal_details", "CREATE", "TABLE", datetime(2024, 6, 10)),
    ]
    for _ in range(150):
        schema = rng.choice(["Features", "sandbox", "a.b"])
        table = rng.choice(["dep_var", "x.y", "größe", *(f"t{n}" for n in range(12))])
        timestamp = datetime(2024, 9, 16, 12) - timedelta(
            days=rng.choice([-3, 0, 1, 30, 60, 300])
        )
        action = rng.choice(["CREATE", "CREATE", "ALTER"])
        log.append(
            (schema, table, action, rng.choice(["TABLE", "TABLE", "", None]), timestamp)
        )
    return log
