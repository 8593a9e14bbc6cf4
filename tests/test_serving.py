"""Test the output and idempotency of the serving table maintenance jobs."""

import pytest

from refundery.plans.claims import get_status_observations
from refundery.serving.status_history import (
    merge_status_observations,
    build_status_periods,
)
from refundery.sources.tables import Inputs
from tests.compare import collect_sorted


def test_incremental_status_history_matches_full_rebuild(spark, odd_dir, lake):
    served = Inputs(spark, odd_dir)["served_claims"]
    history = lake.table("history")
    for batch in served.randomSplit([1.0, 1.0, 1.0], seed=1):
        merge_status_observations(
            history, get_status_observations(batch, "data_processamento")
        )
    assert collect_sorted(history.read()) == collect_sorted(
        build_status_periods(get_status_observations(served, "data_processamento"))
    )
