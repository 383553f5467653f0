"""Collect row and null counts while a table is written, so an audit needs no second scan."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from starcart.functions.columns import quoted


@dataclass(frozen=True)
class TableAudit:
    """A table's row count, column types and, if collected, null counts per column."""

    row_count: int
    data_types: dict[str, str]
    null_counts: dict[str, int] = field(default_factory=dict)

    @property
    def total_nulls(self) -> int:
        return sum(self.null_counts.values())

    def __str__(self) -> str:
        null_labels = {
            name: f" ({count} null)"
            for name, count in self.null_counts.items()
            if count
        }
        columns = [
            f"{name} {dtype}{null_labels.get(name, '')}"
            for name, dtype in self.data_types.items()
        ]
        return f"{self.row_count} rows; {', '.join(columns)}"


class AuditObserver:
    """Collects audit metrics during the first action on ``self.rows``."""

    def __init__(self, rows: DataFrame, *, count_nulls: bool = False):
        self._observation = Observation()
        self._data_types = dict(rows.dtypes)
        self._counted = rows.columns if count_nulls else []
        count_exprs = [
            f"count({quoted(name)}) AS values_{i}"
            for i, name in enumerate(self._counted)
        ]
        self.rows = rows.observe(
            self._observation, *map(expr, ["count(*) AS rows", *count_exprs])
        )

    def audit(self) -> TableAudit:
        """Return the observed metrics. Call this only after the action has succeeded."""
        metrics = self._observation.get
        null_counts = {
            name: metrics["rows"] - metrics[f"values_{i}"]
            for i, name in enumerate(self._counted)
        }
        return TableAudit(metrics["rows"], self._data_types, null_counts)
