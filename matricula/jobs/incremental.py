"""Incremental updates that apply a batch of new data to existing tables.

Every update has a batch ID, which is committed together with the rows. This makes updates
idempotent: a batch that is rerun, after success or after a crash, is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, MIN_SUPPORT, PERSON, SCHOOL
from matricula.functions.values import all_not_null
from matricula.jobs.tables import LABEL_TABLE, get_quarantine_table_name
from matricula.operators import prior
from matricula.operators.fallback import GROUP_KEYS
from matricula.operators.records import get_max_row_per_key
from matricula.operators.unions import union_all
from matricula.parallel import run_concurrently
from matricula.plans.labels import first_term_labels
from matricula.sources import Warehouse
from matricula.sources.schemas import SOURCE_KEYS

CURRENT_TERM_GPA = "current_term_gpa"
PRIOR_STATS = "prior_stats"

GRADE_KEY = SOURCE_KEYS["frz_gpa_by_term"]
GRADE_PRECEDENCE = ("posted_at", "gpa", "id")


def upsert_grades(warehouse: Warehouse, postings_df: DataFrame, batch_id: str) -> None:
    """Upsert grade postings into the current term GPA table, which has one row per key.

    The latest posting is kept for each key, with ties broken by highest GPA and then student ID,
    so batch order does not matter. Rows with a null key column are quarantined.
    """
    has_complete_key = all_not_null(*GRADE_KEY)
    valid_df = postings_df.filter(has_complete_key).select(
        *GRADE_KEY, "id", "gpa", "posted_at"
    )
    updates_df = get_max_row_per_key(valid_df, GRADE_KEY, GRADE_PRECEDENCE)
    if warehouse.exists(CURRENT_TERM_GPA):
        rank = F.struct(*GRADE_PRECEDENCE)
        stored_df = warehouse.read(CURRENT_TERM_GPA).select(
            *GRADE_KEY, rank.alias("stored_rank")
        )
        # An inner join lets Spark broadcast a small batch and avoid shuffling the stored table.
        superseded_df = stored_df.join(updates_df, list(GRADE_KEY)).filter(
            F.col("stored_rank") >= rank
        )
        updates_df = updates_df.join(
            superseded_df.select(*GRADE_KEY), list(GRADE_KEY), "left_anti"
        )
    rejected_df = postings_df.filter(~has_complete_key)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            CURRENT_TERM_GPA, updates_df, key=GRADE_KEY, batch=batch_id
        ),
        lambda: warehouse.append(
            get_quarantine_table_name(CURRENT_TERM_GPA), rejected_df, batch=batch_id
        ),
    )


def append_labels(
    warehouse: Warehouse, profile_df: DataFrame, postings_df: DataFrame, batch_id: str
) -> None:
    """Append labels for newly posted grades to the label table, for the next publish.

    Existing rows are unchanged, and new rows use the same bucketing by person.
    """
    if not warehouse.exists(LABEL_TABLE):
        raise LookupError(
            f"build {LABEL_TABLE} in {warehouse.location} before updating it"
        )
    warehouse.append(
        LABEL_TABLE, first_term_labels(profile_df, postings_df), batch=batch_id
    )


def read_labels_with_origin(warehouse: Warehouse) -> DataFrame:
    """Read the label table, with ``from_update`` true for rows added since the last full write."""
    base_df, appended_df = warehouse.read_apart(LABEL_TABLE)
    return union_all(
        [base_df, appended_df.withColumn("from_update", F.lit(True))]
    ).fillna(False)


def append_prior_stats(
    warehouse: Warehouse, history_df: DataFrame, batch_id: str
) -> None:
    """Append school, cluster and nation statistics from the weighted history of new periods.

    The table has a row for every group and period, including those below the support threshold.
    Each row also stores the period's own totals, so later batches never have to reread students
    from earlier ones. A batch must contain complete periods later than those already stored for
    its groups; otherwise the update fails and the table is unchanged.
    """
    key = [*GROUP_KEYS, ENTRY_PERIOD]
    grade_columns = [PERSON, ENTRY_PERIOD, "first_term_gpa", "copies"]
    students_df = history_df.selectExpr(
        *grade_columns,
        f"{SCHOOL} AS school",
        "CAST(cluster AS STRING) AS cluster",
        "hs_nation AS nation",
    ).unpivot(grade_columns, None, *GROUP_KEYS)
    totals_df = (
        students_df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(
            F.count_distinct(PERSON).alias("new_entities"),
            F.expr("sum(copies * first_term_gpa) AS value_sum"),
            F.expr("sum(copies * int(first_term_gpa IS NOT NULL)) AS value_count"),
        )
        .withColumn("is_new", F.lit(True))
    )
    if warehouse.exists(PRIOR_STATS):
        totals_df = union_all(
            [totals_df, warehouse.read(PRIOR_STATS).select(*key, *prior.TOTAL_COLUMNS)]
        )
    stats_df = prior.with_prior_stats(totals_df, GROUP_KEYS, ENTRY_PERIOD)
    warehouse.append(PRIOR_STATS, _validate_append_order(stats_df), batch=batch_id)


def read_prior_stats(
    warehouse: Warehouse, support_threshold: int = MIN_SUPPORT
) -> DataFrame:
    """Read the stored statistics based on more than ``support_threshold`` prior students."""
    return prior.filter_by_support(
        warehouse.read(PRIOR_STATS), support_threshold
    ).selectExpr(
        *GROUP_KEYS, ENTRY_PERIOD, "prior_entities AS number_of_students", "prior_mean"
    )


def _validate_append_order(stats_df: DataFrame) -> DataFrame:
    """Return the new rows, raising on evaluation if any would change a stored statistic."""
    partition_by = ", ".join(GROUP_KEYS)
    last_stored = F.expr(
        f"max(IF(is_new, NULL, {ENTRY_PERIOD})) OVER (PARTITION BY {partition_by})"
    )
    message = F.format_string(
        "period %s does not follow stored period %s", ENTRY_PERIOD, "_last"
    )
    period = F.col(ENTRY_PERIOD)
    validated_period = F.when(
        period <= F.col("_last"), F.raise_error(message)
    ).otherwise(period)
    new_df = stats_df.withColumn("_last", last_stored).filter("is_new")
    return new_df.withColumn(ENTRY_PERIOD, validated_period).drop("is_new", "_last")
