"""Run every named query on sample, edge-case and empty tables and compare the result with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from seriesflow.operators.skew import HOT_GROUP_SETTING
from seriesflow.plans import loading_sql
from seriesflow.plans.lookup import discover_queries
from seriesflow.sources.inputs import SCHEMAS
from tests.builders import build_arrow_table
from tests.comparison import assert_same_table, run_sql
from tests.hostile import EdgeCaseTables
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, capture_plans

QUERIES = discover_queries()

# The only queries that may run Python on the executors.
NUMPY_MODELS = {"unemployment_trend", "rate_shock_response"}


@pytest.fixture(scope="module")
def folders(larger_sample_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(build_arrow_table(schema, []), empty_dir / f"{name}.parquet")
    edge_case_dir = EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("hostile"))
    return {
        "sample": larger_sample_dir,
        "hostile": edge_case_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield futures for each selected case's result and query plans. Small jobs mostly wait, so they run concurrently.

    The edge-case tables use a low hot-group threshold so that nearly every group exercises the skew handling.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_GROUP_SETTING, "4")

    def run_query(name: str, tables: str) -> tuple[pa.Table, list[str]]:
        session = skew_session if tables == "hostile" else spark
        return capture_plans(
            session, lambda: QUERIES[name](session, folders[tables]).toArrow()
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, folders, name, tables):
    result, plans = runs[name, tables].result()
    assert plans and not any(map(UNSCALABLE_OPERATOR_PATTERN.search, plans))
    assert name in NUMPY_MODELS or not any(
        re.search("InArrow|InPandas|EvalPython", plan) for plan in plans
    )

    reference_sql = getattr(
        import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )
    if reference_sql:
        assert_same_table(result, run_sql(reference_sql, folders[tables]))
    elif name == "observation_upsert":
        assert_merged_with_fresh_ids(result, folders[tables])
    elif tables != "hostile":
        assert (result.num_rows == 0) == (tables == "empty")


def assert_merged_with_fresh_ids(merged: pa.Table, data_dir: str) -> None:
    is_new = pc.equal(merged["action"], "inserted")
    existing_ids = pc.if_else(is_new, None, merged["observation_id"])
    masked = merged.set_column(
        merged.schema.get_field_index("observation_id"), "observation_id", existing_ids
    )
    assert_same_table(masked, run_sql(loading_sql.UPSERT_WITHOUT_NEW_IDS, data_dir))

    new_ids = merged["observation_id"].filter(is_new).to_pylist()
    max_existing_id = pc.max(existing_ids).as_py()
    assert len(set(new_ids)) == len(new_ids)
    assert all(new_id > max_existing_id for new_id in new_ids)
