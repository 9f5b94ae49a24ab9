"""Tests for joining feature tables on keys inferred from their schemas."""

from __future__ import annotations

from itertools import combinations, product

import pytest

from matricula.operators.assembly import AssemblyError
from matricula.plans.training import with_features
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows

KEY_COLUMNS = ("person_uid", "academic_period", "course_identification")


def table(spark, columns, *rows):
    return create_literal_table(
        spark, rows, ", ".join(f"`{column}` string" for column in columns)
    )


@pytest.mark.parametrize(
    "keys", [keys for size in (1, 2, 3) for keys in combinations(KEY_COLUMNS, size)]
)
def test_infers_join_keys_from_feature_table_schema(spark, keys):
    base_rows = list(product("xy", repeat=3))
    features_df = table(spark, [*keys, "score"], ["x"] * len(keys) + ["hit"])
    joined_df = with_features(
        table(spark, KEY_COLUMNS, *base_rows), {"features": features_df}
    )
    assert joined_df.columns == [*KEY_COLUMNS, "score"]
    matches = [
        all(row[KEY_COLUMNS.index(key)] == "x" for key in keys) for row in base_rows
    ]
    assert_same_rows(
        joined_df,
        [
            (*row, "hit" if is_match else None)
            for row, is_match in zip(base_rows, matches)
        ],
    )


def test_left_join_preserves_base_rows_and_fans_out_on_duplicate_keys(spark):
    base_df = table(spark, ["person_uid"], ["a"], ["b"], [None])
    features_df = table(
        spark, ["PERSON_UID", "score"], ["a", "1"], ["a", "2"], [None, "3"]
    )
    expected = [("a", "1"), ("a", "2"), ("b", None), (None, None)]
    assert_same_rows(with_features(base_df, {"features": features_df}), expected)


def test_excludes_identifiers_and_raw_person_details_from_features(spark):
    excluded_columns = [
        "puid",
        "id",
        "career_account",
        "person_detail_male",
        "x_person_detail_y",
    ]
    feature_columns = ["person_detail_", "score", "area.median income"]
    features_df = table(
        spark,
        ["person_uid", "profile_academic_period", *excluded_columns, *feature_columns],
    )
    joined_df = with_features(table(spark, ["person_uid"]), {"features": features_df})
    assert joined_df.columns == ["person_uid", *feature_columns]


def test_period_join_key_falls_back_to_profile_academic_period(spark):
    labels_df = table(
        spark, ["person_uid", "profile_academic_period"], ["a", "p"], ["a", "q"]
    )
    features_df = table(spark, ["academic_period", "size"], ["p", "9"])
    expected = [("a", "p", "9"), ("a", "q", None)]
    assert_same_rows(with_features(labels_df, {"sizes": features_df}), expected)


def test_aid_join_rule_overrides_inferred_keys(spark):
    labels_df = table(spark, ["person_uid", "profile_academic_period"], ["a", "201810"])
    aid_df = table(
        spark, ["person_uid", "aid_year"], ["a", "1718"], ["a", "1819"], ["a", None]
    )
    assert_same_rows(
        with_features(labels_df, {"aid_features": aid_df}), [("a", "201810", "1718")]
    )
    assert with_features(labels_df, {"other": aid_df}).count() == 3


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ({"t": ["score"]}, "none of the key columns"),
        ({"t": ["person_uid", "puid"]}, "no feature column"),
        ({"t": ["person_uid", "GPA"]}, "repeats the column name gpa"),
        (
            {"s": ["person_uid", "x"], "t": ["person_uid", "x"]},
            "t repeats the column name x",
        ),
        (
            {"t": ["course_identification", "x"]},
            "course_identification, which the base lacks",
        ),
        ({"aid_features": ["person_uid", "x"]}, "lacks the column aid_year"),
    ],
)
def test_invalid_schemas_raise_assembly_error(spark, tables, complaint):
    labels_df = table(spark, ["person_uid", "profile_academic_period", "gpa"])
    with pytest.raises(AssemblyError, match=complaint):
        with_features(
            labels_df, {name: table(spark, columns) for name, columns in tables.items()}
        )
