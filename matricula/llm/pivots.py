"""Find pairs of 64-bit fingerprints within a Hamming distance using a pivot-based index.

Each fingerprint is represented by its distances to a set of reference fingerprints, the pivots. By
the triangle inequality, no coordinate of two near-duplicates differs by more than the maximum
distance. Pairs are pruned by their largest coordinate difference, and the rest are verified.

The same distances provide blocking keys that avoid an all-pairs comparison. Pivots are grouped
into families, each differing from a shared base pivot only within its own bit region. If two
fingerprints agree in a region, all of that family's coordinates differ by the same amount as the
base coordinate. Near-duplicates disagree in at most ``max_distance`` regions, so for some
combination of the other families their coordinates relative to the base are equal, placing them in
the same cell. There are no false negatives, and more families per cell means fewer false positives.

Array functions iterate over the pivots. A separate expression per pivot would generate so much
code that compiling it would take hundreds of megabytes.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import let
from matricula.operators.joins import skew_join
from matricula.sources.scratch import stage, staged

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class PivotTable:
    """Pivot index for finding fingerprints that differ by at most ``max_distance`` bits.

    Each cell key combines ``cell_families`` families. At distance 2, the default of 3 gives 10
    cells per fingerprint with about 35 bits each, enough for ten billion distinct fingerprints.
    Large cells are compared in tiles of about ``tile_rows`` by ``tile_rows``. These tuning
    parameters do not affect which pairs are found.
    """

    max_distance: int
    cell_families: int = 3
    family_size: int = 8
    tile_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.max_distance < 0
            or not self.max_distance < self.families <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                f"a distance of {self.max_distance} leaves no family to name a cell"
            )

    @property
    def families(self) -> int:
        """The number of pivot families, one per disjoint bit region."""
        return self.max_distance + self.cell_families

    @cached_property
    def pivots(self) -> list[int]:
        """The base pivot followed by each family's pivots, as signed integers."""
        rng = random.Random(self.seed)
        base = rng.getrandbits(_FINGERPRINT_BITS)
        region_masks = (
            sum(1 << bit for bit in range(family, _FINGERPRINT_BITS, self.families))
            for family in range(self.families)
        )
        family_pivots = (
            base ^ (rng.getrandbits(_FINGERPRINT_BITS) & mask)
            for mask in region_masks
            for _ in range(self.family_size)
        )
        return [
            int.from_bytes(p.to_bytes(8, "big"), "big", signed=True)
            for p in (base, *family_pivots)
        ]

    def distances(self, fingerprint: Column) -> Column:
        """Return the Hamming distance from a fingerprint to each pivot."""
        pivots = F.lit(self.pivots)
        return F.transform(
            pivots, lambda p: F.bit_count(fingerprint.bitwiseXOR(p)).cast("byte")
        )

    def cells(self, distances: Column) -> Column:
        """Return the cell keys for a distance vector, one per combination of families."""
        families = list(range(self.families))
        family_combos = F.lit(
            [list(combo) for combo in combinations(families, self.cell_families)]
        )

        def hash_families(vector: Column) -> Column:
            def hash_family(family: Column) -> Column:
                family_distances = F.slice(
                    vector, 2 + family * self.family_size, self.family_size
                )
                return F.xxhash64(
                    family,
                    F.transform(
                        family_distances, lambda distance: distance - vector[0]
                    ),
                )

            return F.transform(F.lit(families), hash_family)

        def combine_hashes(hashes: Column) -> Column:
            return F.transform(
                family_combos,
                lambda combo: F.xxhash64(F.transform(combo, lambda n: hashes[n])),
            )

        return let(let(distances, hash_families), combine_hashes)

    def may_link(self, a: Column, b: Column) -> Column:
        """Check that two distance vectors differ by at most ``max_distance`` on every axis."""
        axes = F.lit(list(range(len(self.pivots))))
        return F.forall(
            axes, lambda axis: F.abs(a[axis] - b[axis]) <= self.max_distance
        )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, pivot_table: PivotTable
) -> DataFrame:
    """Return all ``fingerprint`` pairs (``low`` < ``high``) within the maximum Hamming distance.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    with staged(
        _find_candidate_cells(fingerprints_df, pivot_table), "pivot-cells"
    ) as members_df:
        return stage(_find_pairs_in_cells(members_df, pivot_table), "fingerprint-links")


def _find_candidate_cells(
    fingerprints_df: DataFrame, pivot_table: PivotTable
) -> DataFrame:
    """Return the members of cells with multiple fingerprints, hash-partitioned into ``slices``."""
    distances = pivot_table.distances(F.col("fingerprint"))
    members_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(pivot_table.cells(distances)).alias("cell"))
    )
    cell_sizes_df = (
        members_df.groupBy("cell")
        .agg(F.count("fingerprint").alias("size"))
        .filter("size > 1")
    )
    slice_counts_df = cell_sizes_df.select(
        "cell", F.ceil(F.col("size") / pivot_table.tile_rows).alias("slices")
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).alias("slice")
    candidates_df = skew_join(members_df, slice_counts_df, ["cell"], "inner")
    return candidates_df.select("*", slice_id, distances.alias("distances"))


def _find_pairs_in_cells(members_df: DataFrame, pivot_table: PivotTable) -> DataFrame:
    """Self-join each cell with one tile per pair of slices, spreading large cells across tasks."""
    slice_id = F.col("slice")
    last_slice_id = F.col("slices") - 1
    member = F.struct("fingerprint", "distances")
    left_df = members_df.select(
        "cell",
        slice_id.alias("i"),
        F.explode(F.sequence(slice_id, last_slice_id)).alias("j"),
        member.alias("a"),
    )
    right_df = members_df.select(
        "cell",
        F.explode(F.sequence(F.lit(0), slice_id)).alias("i"),
        slice_id.alias("j"),
        member.alias("b"),
    )
    a = F.col("a.fingerprint")
    b = F.col("b.fingerprint")
    passes_pivot_filter = pivot_table.may_link(
        F.col("a.distances"), F.col("b.distances")
    )
    is_near_duplicate = F.bit_count(a.bitwiseXOR(b)) <= pivot_table.max_distance
    return (
        left_df.hint("merge")
        .join(right_df, ["cell", "i", "j"])
        .filter(
            ((F.col("i") < F.col("j")) | (a < b))
            & passes_pivot_filter
            & is_near_duplicate
        )
        .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .distinct()
    )
