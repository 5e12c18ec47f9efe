"""Jobs restore Spark session state and do not depend on cached data."""

from __future__ import annotations

import pytest
from eventweir.queries.curation import batch_curation_job
from eventweir.session import run_concurrently, unless_set


def test_unless_set_reverts_temporary_config_and_preserves_explicit_config(spark):
    with unless_set(spark, "spark.eventweir.example", "borrowed"):
        assert spark.conf.get("spark.eventweir.example") == "borrowed"
    assert spark.conf.get("spark.eventweir.example", None) is None
    with unless_set(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_raises_only_after_all_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
