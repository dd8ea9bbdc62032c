"""Run every job on three export datasets and compare the result with its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staranise.crosscheck import crosscheck_sql, definitions
from staranise.jobs import JOBS
from staranise.operators.buckets import ROWS_PER_BUCKET_SETTING
from tests.support import assert_matches_sql, get_physical_plan, settings

# Process the edge-case dataset as if it were large: disable broadcast joins and merge in multiple buckets.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_BUCKET_SETTING: "25",
}
SETTINGS = {"sample_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}

# Operators that compare all pairs of rows or move rows out of the JVM.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Among the jobs without reference SQL, only these return rows for empty exports.
ONE_ROW_PER_TABLE = ("newest_batch_impact", "warehouse_delivery_update")


def crosscheck(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in definitions():
        assert_matches_sql(result_df, crosscheck_sql(name), data_dir)
    return result_df


@pytest.fixture(scope="module", params=SETTINGS)
def data(request):
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, data):
    """Yield a future for each selected job. Jobs run concurrently because they mostly wait when tables are tiny."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dir = request.getfixturevalue(data)
    with settings(spark, SETTINGS[data]), ThreadPoolExecutor(max_workers=5) as pool:
        job_names = [case["name"] for case in cases if case["data"] == data]
        yield {
            name: pool.submit(crosscheck, spark, data_dir, name) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_passes_crosscheck(outcomes, data, name):
    result_df = outcomes[name].result()
    if name not in definitions():
        assert result_df.isEmpty() == (
            data == "empty_dir" and name not in ONE_ROW_PER_TABLE
        )
