"""Expected schemas and logical keys of the extracts. Keys are unenforced; columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

SCHEMAS: dict[str, dict[str, str]] = {
    "student_profile_pu": {
        "person_uid": "bigint",
        "profile_academic_period": "string",
        "profile_level": "string",
        "profile_firstime_fulltime_ind": "string",
        "profile_reporting_campus": "string",
        "profile_admissions_population": "string",
    },
    "frz_gpa_by_term": {
        "person_uid": "bigint",
        "id": "string",
        "academic_period": "string",
        "gpa": "decimal(18,6)",
        "freeze_event": "string",
        "academic_study_value": "string",
        "gpa_type": "string",
        "posted_at": "timestamp_ntz",
    },
    "previous_education": {
        "person_uid": "bigint",
        "institution": "string",
        "institution_type": "string",
        "secondary_school_grad_date": "date",
        "school_gpa": "string",
    },
    "secondary_school_subject": {
        "person_uid": "bigint",
        "institution": "string",
        "subject": "string",
        "gpa": "string",
    },
    "person_detail_pu": {
        "person_uid": "bigint",
        "citizenship_ind": "string",
        "gender": "string",
        "reporting_ethnicity_code": "string",
    },
    "institution": {"institution": "string", "nation": "string"},
    "high_school_clusters": {"institution": "string", "cluster": "int"},
    "academic_calendar": {
        "academic_period": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "course_base": {
        "person_uid": "bigint",
        "academic_period": "string",
        "course_identification": "string",
        "registered_on": "date",
        "grade_points": "decimal(3,2)",
    },
    "aid_features": {
        "person_uid": "bigint",
        "aid_year": "string",
        "aid_amount": "decimal(18,6)",
    },
    "hs_context_features": {
        "person_uid": "bigint",
        "puid": "string",
        "career_account": "string",
        "profile_academic_period": "string",
        "hs_zip": "string",
        "zip_median_income": "int",
        "zip_degree_share": "decimal(5,4)",
        "hs_acceptance_rate": "decimal(5,4)",
        "person_detail_commuter": "int",
        "src_person_detail_rev": "string",
    },
    "build_log": {
        "schema_name": "string",
        "table_name": "string",
        "action": "string",
        "object_type": "string",
        "event_time": "timestamp_ntz",
    },
}

# Feature tables maintained by other offices. Any columns they add also become features.
EXTERNAL_FEATURE_TABLES = ("aid_features", "hs_context_features")

# The eight raw sources of the training table and their logical primary keys.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "student_profile_pu": ("person_uid", "profile_academic_period"),
    "frz_gpa_by_term": (
        "person_uid",
        "academic_period",
        "freeze_event",
        "academic_study_value",
        "gpa_type",
    ),
    "previous_education": ("person_uid", "institution"),
    "secondary_school_subject": ("person_uid", "institution", "subject"),
    "person_detail_pu": ("person_uid",),
    "institution": ("institution",),
    "high_school_clusters": ("institution",),
    "academic_calendar": ("academic_period",),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong data type."""


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` listing the missing or mistyped columns, if there are any."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    if errors := describe_schema_errors(table, actual_types):
        raise SchemaMismatch(f"{table}: {errors}")


def describe_schema_errors(table: str, actual_types: Mapping[str, str]) -> str:
    """Describe mismatches with the declared schema, or return an empty string if there are none."""
    errors = []
    for name, expected_type in SCHEMAS[table].items():
        # A timestamp_ntz column may be reported as timestamp, depending on the writer and session.
        accepted_types = {expected_type, expected_type.removesuffix("_ntz")}
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] not in accepted_types:
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
    return "; ".join(errors)
