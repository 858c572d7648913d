"""Check that each job with a reference SQL query returns the same rows and schema as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from stationqc.cli import get_weather_jobs
from tests.awkward_network import write_edge_case_tables
from tests.compare import assert_matches_sql


def jobs_with_sql():
    for name, job in get_weather_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            statement = getattr(importlib.import_module(sql_module), name.upper(), None)
            if statement:
                yield pytest.param(job, statement, id=name)


parametrize_jobs = pytest.mark.parametrize("job, statement", list(jobs_with_sql()))


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a job on small tables uses only one core."""
    input_dir_by_test = {
        "test_on_the_sample_network": data_dir,
        "test_on_awkward_rows": awkward_dir,
    }

    def run_comparison(input_dir, job, statement):
        assert_matches_sql(job(spark, input_dir), statement, input_dir)

    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(
            run_comparison, input_dir_by_test[item.originalname], **item.callspec.params
        )
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@parametrize_jobs
def test_on_the_sample_network(request, comparisons, job, statement):
    comparisons[request.node.name].result()


@parametrize_jobs
def test_on_awkward_rows(request, comparisons, job, statement):
    comparisons[request.node.name].result()
