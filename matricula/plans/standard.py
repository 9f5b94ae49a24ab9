"""Convenience wrappers that build the base plans for most jobs and reports from extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matricula.plans import school_means, schools
from matricula.plans.labels import first_term_labels
from matricula.sources import Extracts


def build_labels(extracts: Extracts) -> DataFrame:
    """See :func:`matricula.plans.labels.first_term_labels`."""
    return first_term_labels(extracts.profile, extracts.term_gpa)


def core_gpa(extracts: Extracts) -> DataFrame:
    """See :func:`matricula.plans.schools.core_gpa`."""
    return schools.core_gpa(extracts.education, extracts.transcripts)


def cohort(extracts: Extracts) -> DataFrame:
    """See :func:`matricula.plans.schools.build_history_cohort`."""
    return schools.build_history_cohort(extracts.profile, extracts.education)


def build_graded_cohort(extracts: Extracts) -> DataFrame:
    """See :func:`matricula.plans.school_means.with_first_term_totals`."""
    return school_means.with_first_term_totals(cohort(extracts), extracts.term_gpa)


def weighted_history(extracts: Extracts) -> DataFrame:
    """See :func:`matricula.plans.school_means.build_weighted_history`."""
    return school_means.build_weighted_history(
        cohort(extracts), extracts.term_gpa, extracts.schools, extracts.clusters
    )
