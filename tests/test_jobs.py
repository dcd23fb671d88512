"""Compare each job with its equivalent SQL on generated, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from macropanel.plans.catalogue import JOBS
from macropanel.plans.equivalent_sql import has_sql, get_job_sql
from tests.odd_tables import generate_edge_case_rows
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql

# Results must not depend on these settings, so edge-case tables are read with non-default values.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.caseSensitive": "true",
}
REQUIRED_OPTIONS = {
    "wide_matrix": {
        "countries": [row[1] for row in generate_edge_case_rows()["dim_countries"]]
    }
}


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, empty_dir) -> dict[str, str]:
    return {"generated": str(data_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    stress_session = spark.newSession()
    for name, value in {**LARGE_SCALE_CONF, **NON_DEFAULT_SPARK_CONF}.items():
        stress_session.conf.set(name, value)

    def run_job(job: str, tables: str) -> pa.Table:
        session = stress_session if tables == "odd" else spark
        return JOBS[job](
            session, folders[tables], **REQUIRED_OPTIONS.get(job, {})
        ).toArrow()

    selected = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if has_sql(job)])
def test_job_matches_equivalent_sql(results, folders, job, tables):
    assert_same_rows(
        results[job, tables].result(), run_sql(folders[tables], get_job_sql(job))
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not has_sql(job)])
def test_model_returns_rows_unless_input_is_empty(results, job, tables):
    assert (results[job, tables].result().num_rows == 0) == (tables == "empty")


@pytest.mark.parametrize("job", ["yoy_report", "warehouse_load", "fact_upsert"])
def test_job_raises_on_missing_input_tables(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="has no table"):
        JOBS[job](spark, str(tmp_path))
