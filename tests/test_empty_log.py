"""Jobs on a transfer log without rows."""

import pytest

from riskledger.plans import routing
from riskledger.schemas import TRANSFER_COLUMNS
from riskledger.streaming import jobs


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("transfers", "recent_transfers", "alerts", "fx_rates", "predict_accounts", "feature_spec"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.limit(0) if name.endswith("transfers") else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [routing.split_by_alert, jobs.route_stream])
def test_routing(spark, empty_dir, job):
    routed = job(spark, empty_dir)
    assert routed.count() == 0
    assert routed.columns == [*TRANSFER_COLUMNS, "route"]
    assert dict(routed.dtypes)["txn_date"] == "int"
