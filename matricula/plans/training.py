"""Join student feature tables to a base DataFrame of labels, entrants or registrations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import COURSE, ENTRY_PERIOD, PERIOD, PERSON
from matricula.functions.periods import short_year
from matricula.operators.assembly import Conventions, FeatureTable, JoinKey, assemble
from matricula.operators.unions import union_all
from matricula.plans import standard
from matricula.plans.cohorts import get_entrants
from matricula.plans.demographics import demographic_indicators
from matricula.plans.labels import filter_graded
from matricula.plans.school_means import SchoolHistory
from matricula.sources import Extracts
from matricula.sources.schemas import SOURCE_KEYS

# Join keys, plus the identifier and raw person detail columns that must never be model inputs.
CONVENTIONS = Conventions(
    keys=(PERSON, PERIOD, COURSE),
    identifiers=(PERSON, "id", "puid", "career_account", PERIOD, ENTRY_PERIOD),
    excluded="person_detail_.+",
    aliases={PERIOD: ENTRY_PERIOD},
)

# Overrides for the join keys inferred from a table's schema. Aid is granted by year, not by period.
JOIN_RULES = {
    "aid_features": (
        JoinKey(PERSON, PERSON),
        JoinKey(PERIOD, "aid_year", short_year, short_year),
    ),
}


def with_features(
    base_df: DataFrame,
    tables: Mapping[str, DataFrame],
    unique: Collection[str] = (),
    even: bool = False,
    join_rules: Mapping[str, Sequence[JoinKey]] = JOIN_RULES,
    exclude_cols: Sequence[str] = (),
    low_fanout: Collection[str] = (),
) -> DataFrame:
    """Join feature tables to ``base_df`` on keys from ``join_rules`` or inferred from each schema.

    Three optional hints avoid shuffles without changing the result: ``unique`` names tables that
    are unique on their join keys, ``low_fanout`` names tables with few rows per person, and
    ``even`` indicates that ``base_df`` is not skewed by person. ``exclude_cols`` lists additional
    non-feature columns.
    """
    non_feature_cols = (*CONVENTIONS.identifiers, *map(str.lower, exclude_cols))
    specs = (
        FeatureTable(
            name, df, join_rules.get(name, ()), name in unique, name in low_fanout
        )
        for name, df in tables.items()
    )
    return assemble(
        base_df, specs, replace(CONVENTIONS, identifiers=non_feature_cols), even
    )


def build_student_features(extracts: Extracts) -> dict[str, DataFrame]:
    """Build the three student feature tables from the extracts without persisting them."""
    extracts.check(SOURCE_KEYS)
    return {
        "personal_details": demographic_indicators(extracts.person_detail),
        "hs_inst_gpa": SchoolHistory.of(extracts).features(),
        "hs_core_gpa": standard.core_gpa(extracts),
    }


def build_training_rows(extracts: Extracts) -> DataFrame:
    """Build the standard training table as a single query plan, without persisting it."""
    features = build_student_features(extracts)
    return with_features(standard.build_labels(extracts), features, unique=features)


def get_period_entrants(profile_df: DataFrame, period: str) -> DataFrame:
    """Return one row per entrant in ``period``, graded or not, as the base of a scoring table."""
    return get_entrants(profile_df).filter(F.col(ENTRY_PERIOD) == period).distinct()


def build_training_and_scoring_rows(extracts: Extracts, period: str) -> DataFrame:
    """Build graded training rows before ``period`` and unlabelled scoring rows for its entrants.

    The two sets are unioned before the joins so that they share one pass over the feature tables.
    """
    features = build_student_features(extracts)
    training_df = filter_graded(standard.build_labels(extracts)).filter(
        F.col(ENTRY_PERIOD) < period
    )
    students_df = union_all(
        [training_df, get_period_entrants(extracts.profile, period)]
    )
    return with_features(students_df, features, unique=features)
