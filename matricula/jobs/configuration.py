"""JSON configuration for a model's build.

::

    {
      "model": "course",
      "tables": ["records.course_base", "finance.aid_features"],
      "label_table": "course_base",
      "groups": {"AID": ["aid_features"]},
      "join_rules": {
        "aid_features": [
          {"base": "person_uid", "table": "person_uid"},
          {"base": "academic_period", "base_part": [3, 2],
           "table": "aid_year", "table_part": [-2, 2]}
        ]
      },
      "exclude": ["aid_year"]
    }

``tables`` lists qualified catalog names, which are referenced elsewhere by their unqualified name.
A ``_part`` entry defines a substring by start position (1-based, or negative to count from the
end) and length. ``exclude`` lists non-feature columns. ``label_table``, ``groups``, ``join_rules``
and ``exclude`` are optional. Configured groups and join rules extend or override the built-in ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.jobs.model_input import FEATURE_GROUPS, Snapshot
from matricula.jobs.tables import LABEL_TABLE
from matricula.operators.assembly import JoinKey
from matricula.plans.training import JOIN_RULES


@dataclass(frozen=True)
class Configuration:
    """Build settings parsed from a configuration file."""

    model: str
    tables: Sequence[str]
    label_table: str = LABEL_TABLE
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    join_rules: Mapping[str, Sequence[JoinKey]] = field(default_factory=dict)
    exclude: Sequence[str] = ()

    @classmethod
    def read(cls, path: str) -> Configuration:
        """Read a local JSON file, raising ``ValueError`` for a missing or unknown key."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        try:
            rules = {
                table: [_build_join_key(**key) for key in keys]
                for table, keys in config.pop("join_rules", {}).items()
            }
            return cls(**config, join_rules=rules)
        except TypeError as exc:
            raise ValueError(f"{path} is no valid configuration: {exc}") from exc

    def snapshot(self, sources: Sequence[str], run_date: date) -> Snapshot:
        """Create a snapshot of the model's input for the given feature groups and run date."""
        return Snapshot(
            sources,
            run_date,
            self.model,
            groups={**FEATURE_GROUPS, **self.groups},
            label_table=self.label_table,
            join_rules={**JOIN_RULES, **self.join_rules},
            exclude=self.exclude,
        )


def _build_join_key(
    base: str, table: str, base_part: Sequence[int] = (), table_part: Sequence[int] = ()
) -> JoinKey:
    def make_substring_fn(start: int, length: int) -> Callable[[str], Column]:
        return lambda column: F.substring(F.col(column).cast("string"), start, length)

    base_fn, table_fn = (
        make_substring_fn(*spec) if spec else F.col for spec in (base_part, table_part)
    )
    return JoinKey(base.lower(), table.lower(), base_fn, table_fn)
