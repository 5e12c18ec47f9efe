"""Feature view definition shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from eventweir.functions.features import FEATURE_NAMES, feature_vector
from eventweir.operators.asof import as_of_join
from eventweir.tables import require_columns


@dataclass(frozen=True)
class FeatureView:
    """Typed entity features, valid for `ttl` after their event time, or indefinitely if `ttl` is None.

    Increment `version` whenever the semantics of a field change; every model records it.
    """

    name: str
    version: int
    fields: tuple[str, ...]
    ttl: timedelta | None
    entity_key: str = "entity_id"
    time_column: str = "event_timestamp"
    field_type: str = "float"

    @property
    def tag(self) -> str:
        return f"{self.name}:v{self.version}"

    @property
    def qualified_fields(self) -> list[str]:
        return [f"{self.name}:{field}" for field in self.fields]

    @property
    def signature(self) -> list[dict[str, str]]:
        """The ordered input schema of a model trained on this view."""
        return [{"name": field, "type": self.field_type} for field in self.fields]

    def check(self, source: DataFrame) -> None:
        """Raise `SchemaMismatch` unless `source` has the columns and types required by this view."""
        ddl = f"""{self.entity_key} string, {self.time_column} timestamp_ntz, event_id string,
            features map<string, double>"""
        require_columns(source, ddl, f"source of feature view {self.tag}")

    def rows(
        self, source: DataFrame, *extra_cols: str, rounded: bool = True
    ) -> DataFrame:
        """Select the entity key, event time, event ID, `extra_cols` and the feature `vector`.

        Vector elements are cast to `field_type` if `rounded` is true, and remain doubles otherwise.
        """
        self.check(source)
        vector = feature_vector(
            "features", self.fields, self.field_type if rounded else "double"
        )
        return source.select(
            self.entity_key,
            self.time_column,
            "event_id",
            *extra_cols,
            vector.alias("vector"),
        )

    def times(self, source: DataFrame) -> DataFrame:
        """Select the entity key, event time and event ID, for queries that do not need feature values."""
        return source.select(self.entity_key, self.time_column, "event_id")

    def retrieve(
        self, spine: DataFrame, as_of_col: str, history: DataFrame
    ) -> DataFrame:
        """Point-in-time join `history` to `spine`, adding the row valid at `as_of_col` as a `match` column."""
        return as_of_join(
            spine,
            history,
            keys=[self.entity_key],
            probe_time=as_of_col,
            history_time=self.time_column,
            tie_breaker="event_id",
            ttl=self.ttl,
        )


READINGS = FeatureView(
    "readings", version=1, fields=FEATURE_NAMES, ttl=timedelta(days=3650)
)
