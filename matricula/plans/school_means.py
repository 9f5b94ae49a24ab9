"""The school feature: the mean first-term GPA of prior entrants from a student's high school.

Schools with too few students fall back to the cluster mean, then the nation mean. Only strictly
prior periods are used, which prevents target leakage.

Student rows are aggregated to totals per school and entry period (*intakes*) as early as possible.
All three levels are computed from those totals, and only the final join is at student grain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, MIN_SUPPORT, PERIOD, PERSON, SCHOOL
from matricula.functions.values import all_not_null
from matricula.operators import fallback, prior
from matricula.operators.joins import left_join_hot_keys, skew_join
from matricula.operators.unions import union_all
from matricula.plans import cohorts
from matricula.plans.schools import build_history_cohort, with_nation
from matricula.session import get_shuffle_partitions
from matricula.sources import Extracts
from matricula.sources.scratch import stage

LEVELS = ("school", "cluster", "nation")

_HISTORY_COLUMNS = (
    PERSON,
    SCHOOL,
    "cluster",
    "hs_nation",
    ENTRY_PERIOD,
    "first_term_gpa",
)

SOURCE_TABLES = (
    "student_profile_pu",
    "frz_gpa_by_term",
    "previous_education",
    "institution",
    "high_school_clusters",
    "academic_calendar",
)


def first_term_history(
    cohort: DataFrame, term_gpa: DataFrame, schools: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each beginner's final entry-period grades, on which all prior means are based.

    A grade appears once for each row of the student's school in ``clusters``.
    """
    history = left_join_hot_keys(
        _get_first_term_grades(cohort, term_gpa, schools), clusters, [SCHOOL]
    )
    return history.select(*_HISTORY_COLUMNS)


def build_weighted_history(
    cohort: DataFrame, term_gpa: DataFrame, schools: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Like :func:`first_term_history`, but collapse duplicate cluster rows into a weight.

    The weight is stored in ``copies``. Statistics use this form because its size does not grow
    with the number of duplicates.
    """
    cluster_counts = clusters.groupBy(SCHOOL, "cluster").agg(
        F.count("*").alias("copies")
    )
    history = skew_join(
        _get_first_term_grades(cohort, term_gpa, schools), cluster_counts, [SCHOOL]
    )
    return history.select(*_HISTORY_COLUMNS, "copies").fillna({"copies": 1})


def _get_first_term_grades(
    cohort: DataFrame, term_gpa: DataFrame, schools: DataFrame
) -> DataFrame:
    grades = cohorts.rename_to_entry_period(term_gpa.filter(cohorts.is_final_grade()))
    grades = grades.withColumnRenamed("gpa", "first_term_gpa")
    return skew_join(
        grades, with_nation(cohort, schools), [PERSON, ENTRY_PERIOD], "inner"
    )


def with_first_term_totals(cohort: DataFrame, term_gpa: DataFrame) -> DataFrame:
    """Add ``value_sum`` and ``value_count`` of each beginner's final grades in their entry period.

    The count is null if there are no grade rows, and 0 if all their GPAs are null.
    """
    grades = cohorts.rename_to_entry_period(term_gpa.filter(cohorts.is_final_grade()))
    totals = grades.groupBy(PERSON, ENTRY_PERIOD).agg(
        F.sum("gpa").alias("value_sum"), F.count("gpa").alias("value_count")
    )
    return cohort.join(totals, [PERSON, ENTRY_PERIOD], "left")


def aggregate_school_intakes(cohort: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`with_first_term_totals` output by school and entry period.

    A beginner counts towards the support if they have at least one grade row.
    """
    by_intake = cohort.filter(all_not_null(SCHOOL, ENTRY_PERIOD)).groupBy(
        *scope, SCHOOL, ENTRY_PERIOD
    )
    return by_intake.agg(
        F.count("value_count").alias("new_entities"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
    )


def build_school_groups(schools: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each school's fallback ``groups`` and ``is_listed``, true if it is in ``schools``.

    The weights match :func:`first_term_history`, where a grade appears once per cluster row
    of its school. A school can fall back to any of its nations, but contributes only to the one
    with the lowest code. Duplicates are pre-aggregated, so the array has at most one entry per
    distinct code.
    """
    memberships = union_all(
        [
            clusters.select(SCHOOL, F.lit("cluster").alias("level"), "cluster"),
            schools.select(SCHOOL, F.lit("nation").alias("level"), "nation"),
        ]
    )
    school_entries = (
        memberships.groupBy(*memberships.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(SCHOOL)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(level, cluster, nation, copies))) AS entries"
            )
        )
    )
    cluster_count_sql = (
        "aggregate(entries, 0L, (n, e) -> n + IF(e.level = 'cluster', e.copies, 0))"
    )
    groups_sql = f"""transform(
        filter(entries, e -> e.cluster IS NOT NULL OR e.nation IS NOT NULL),
        g -> struct(
            g.level AS group_level,
            coalesce(g.nation, string(g.cluster)) AS group_code,
            CASE WHEN g.level = 'cluster' THEN g.copies
                 WHEN g.nation = array_min(entries.nation) THEN greatest({cluster_count_sql}, 1)
                 ELSE 0 END AS weight
        )
    )"""
    return school_entries.selectExpr(
        SCHOOL,
        "array_contains(entries.level, 'nation') AS is_listed",
        f"{groups_sql} AS groups",
    )


def compute_school_prior_means(
    intakes: DataFrame, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the prior student count and mean GPA per school intake, filtered by support."""
    return _compute_prior_means(intakes, SCHOOL, "hs_inst_gpa", more_than)


def compute_cluster_prior_means(
    intakes: DataFrame, groups: DataFrame, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Like :func:`compute_school_prior_means`, but per cluster, including schools of any size."""
    totals = _compute_level_totals(intakes, groups, "cluster")
    totals = totals.withColumn("cluster", F.col("group_code").try_cast("int"))
    return _compute_prior_means(totals, "cluster", "cluster_inst_gpa", more_than)


def compute_nation_prior_means(
    intakes: DataFrame, groups: DataFrame, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Like :func:`compute_school_prior_means`, but per nation, including schools of any size."""
    totals = _compute_level_totals(intakes, groups, "nation").withColumnRenamed(
        "group_code", "hs_nation"
    )
    return _compute_prior_means(totals, "hs_nation", "nation_inst_gpa", more_than)


def _compute_level_totals(
    intakes: DataFrame, groups: DataFrame, level: str
) -> DataFrame:
    totals = fallback.compute_group_totals(intakes.join(groups, SCHOOL), ENTRY_PERIOD)
    return totals.filter(F.col("group_level") == level)


def _compute_prior_means(
    totals: DataFrame, group_col: str, mean_col: str, more_than: int
) -> DataFrame:
    stats = prior.with_prior_stats(
        totals.filter("new_entities > 0"), [group_col], ENTRY_PERIOD
    )
    return prior.filter_by_support(stats, more_than).selectExpr(
        group_col,
        ENTRY_PERIOD,
        "prior_entities AS number_of_students",
        f"prior_mean AS {mean_col}",
    )


def _build_timelines(
    totals: DataFrame, group_keys: Sequence[str], more_than: int
) -> DataFrame:
    """Collect each group's statistics with sufficient support into a ``timeline`` array."""
    stats = prior.with_prior_stats(
        totals.filter("new_entities > 0"), group_keys, ENTRY_PERIOD
    )
    entry_sql = f"struct({ENTRY_PERIOD} AS period, prior_entities AS entities, prior_mean AS mean)"
    supported_stats = prior.filter_by_support(stats, more_than)
    return supported_stats.groupBy(*group_keys).agg(
        F.expr(f"collect_list({entry_sql}) AS timeline")
    )


def build_level_stats(more_than: int = MIN_SUPPORT) -> dict[str, Column]:
    """Build a :meth:`SchoolHistory.baselines` expression per level, most specific first.

    Each expression selects that level's statistic, provided it has sufficient support.
    """
    school_level, *fallback_levels = LEVELS
    stats = {school_level: fallback.select_member_stat(SCHOOL, school_level, more_than)}
    return stats | {
        level: fallback.select_group_stat(level, more_than) for level in fallback_levels
    }


def baseline(more_than: int = MIN_SUPPORT) -> Column:
    """Select the most specific statistic that has a mean, for :meth:`SchoolHistory.baselines`."""
    return fallback.coalesce_stats(list(build_level_stats(more_than).values()))


def school_level_support(stat_col: str) -> Column:
    """Return the student count of ``stat_col`` if it is a school-level statistic, else null."""
    return F.expr(f"IF({stat_col}.level = 'school', {stat_col}.entities, NULL)")


@dataclass(frozen=True)
class SchoolHistory:
    """Inputs to the school feature, with methods that build the derived tables.

    ``cohort`` includes the columns added by :func:`with_first_term_totals`. ``scope`` lists the
    columns that partition the cohort into populations with separate histories.
    """

    cohort: DataFrame
    schools: DataFrame
    clusters: DataFrame
    calendar: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(cls, extracts: Extracts, per_campus: bool = False) -> SchoolHistory:
        """Build the history for the main campus, or for each campus if ``per_campus`` is set."""
        extracts.check(SOURCE_TABLES)
        cohort = build_history_cohort(extracts.profile, extracts.education, per_campus)
        return cls(
            with_first_term_totals(cohort, extracts.term_gpa),
            extracts.schools,
            extracts.clusters,
            extracts.calendar,
            ("campus",) if per_campus else (),
        )

    def under(self, term_gpa: DataFrame) -> SchoolHistory:
        """Return a copy with the cohort's first-term totals recomputed from ``term_gpa``."""
        base_cohort = self.cohort.drop("value_sum", "value_count")
        return replace(self, cohort=with_first_term_totals(base_cohort, term_gpa))

    def staged(self) -> SchoolHistory:
        """Return a copy with the cohort materialized, for reuse across multiple actions."""
        return replace(self, cohort=stage(self.cohort, "cohort"))

    def features(self, more_than: int = MIN_SUPPORT) -> DataFrame:
        """Return each beginner's baseline mean, school-level support and GPA minus baseline."""
        return self.with_baselines(baseline=baseline(more_than)).select(
            *self.scope,
            PERSON,
            ENTRY_PERIOD,
            SCHOOL,
            F.expr("baseline.mean AS hs_inst_gpa"),
            school_level_support("baseline").alias("num_students_for_inst_gpa"),
            F.expr("hs_gpa - baseline.mean AS hs_gpa_vs_hs_inst_gpa_diff"),
        )

    def lineage(self, more_than: int = MIN_SUPPORT) -> DataFrame:
        """Return each beginner's baseline mean with its source level, group, period and support."""
        return self.with_baselines(baseline=baseline(more_than)).selectExpr(
            *self.scope,
            PERSON,
            ENTRY_PERIOD,
            "baseline.mean AS hs_inst_gpa",
            "coalesce(baseline.level, 'none') AS group_level",
            "baseline.code AS group_code",
            "baseline.period AS statistic_period",
            "baseline.entities AS number_of_students",
        )

    def carried_forward(self, more_than: int = MIN_SUPPORT) -> DataFrame:
        """Forward-fill each level's mean per listed school and calendar period, with no age limit.

        Statistics are computed from the intakes alone and joined to each school as one array per
        level. Periods are exploded last, so the school-period grid is never shuffled.
        """
        intakes = self._intakes()
        groups = build_school_groups(self.schools, self.clusters)
        totals = fallback.compute_group_totals(
            intakes.join(groups, SCHOOL), ENTRY_PERIOD
        )
        memberships = (
            groups.filter(F.col("is_listed") & F.isnotnull(SCHOOL))
            .select(
                SCHOOL, F.posexplode_outer("groups").alias("preference", "membership")
            )
            .select(SCHOOL, "preference", "membership.*")
        )
        ranked_sql = (
            "transform(timeline, s -> struct(s.period, -preference AS rank, s.mean))"
        )
        level_aggs = (
            F.expr(
                f"flatten(collect_list(IF(group_level = '{level}', {ranked_sql}, NULL))) AS {level}"
            )
            for level in LEVELS[1:]
        )
        timelines = (
            skew_join(
                memberships,
                _build_timelines(totals, fallback.GROUP_KEYS, more_than),
                fallback.GROUP_KEYS,
            )
            .repartition(get_shuffle_partitions(groups.sparkSession), SCHOOL)
            .groupBy(SCHOOL)
            .agg(*level_aggs)
            .join(
                _build_timelines(intakes, [SCHOOL], more_than).toDF(SCHOOL, "school"),
                SCHOOL,
                "left",
            )
        )
        # Safe to collect: the calendar has only a few periods per year, regardless of cohort size.
        periods = self.calendar.agg(F.collect_set(PERIOD)).scalar()
        grid = timelines.withColumn(PERIOD, periods).withColumn(
            PERIOD, F.explode(PERIOD)
        )
        latest_exprs = (
            f"array_max(filter({level}, s -> s.period <= {PERIOD})) AS {level}"
            for level in LEVELS
        )
        return grid.selectExpr(SCHOOL, PERIOD, *latest_exprs).selectExpr(
            SCHOOL,
            PERIOD,
            "school.mean AS hs_inst_gpa",
            "IF(school.mean IS NULL, NULL, school.entities) AS number_of_students",
            "cluster.mean AS cluster_inst_gpa",
            "nation.mean AS nation_inst_gpa",
        )

    def baselines(self, **choices: Column) -> DataFrame:
        """Compute each statistic in ``choices``, such as :func:`baseline`, per :attr:`cell` key."""
        return self._resolve(self._intakes(), **choices)

    def with_baselines(self, **choices: Column) -> DataFrame:
        """Join :meth:`baselines` to the cohort on the :attr:`cell` columns."""
        return skew_join(self.cohort, self.baselines(**choices), self.cell)

    @property
    def cell(self) -> list[str]:
        """The grouping and join keys for baselines: scope columns, school and entry period."""
        return [*self.scope, SCHOOL, ENTRY_PERIOD]

    def _resolve(self, intakes: DataFrame, **choices: Column) -> DataFrame:
        """Compute ``choices`` for intakes whose school and period are in the reference tables."""
        intakes = intakes.join(build_school_groups(self.schools, self.clusters), SCHOOL)
        selected_stats = (
            fallback.compute_candidate_stats(intakes, SCHOOL, ENTRY_PERIOD, self.scope)
            .filter("is_listed")
            .groupBy(*self.cell)
            .agg(*(stat_expr.alias(name) for name, stat_expr in choices.items()))
        )
        return selected_stats.join(self._listed_periods(), ENTRY_PERIOD, "left_semi")

    def _intakes(self) -> DataFrame:
        return aggregate_school_intakes(self.cohort, self.scope)

    def _listed_periods(self) -> DataFrame:
        return self.calendar.filter(F.isnotnull(PERIOD)).select(
            F.col(PERIOD).alias(ENTRY_PERIOD)
        )
