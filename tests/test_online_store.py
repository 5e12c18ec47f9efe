"""Tests for online store upserts and backfills."""

from __future__ import annotations

import pytest

from eventweir.errors import SchemaMismatch
from eventweir.feature_view import READINGS
from eventweir.session import create_local_df
from eventweir.tables import CURATED_FEATURES
from tests.builders import values


def test_feature_view_rejects_source_with_missing_column(spark):
    with pytest.raises(SchemaMismatch, match="readings:v1.*features is missing"):
        READINGS.rows(create_local_df(spark, [], CURATED_FEATURES.ddl).drop("features"))
