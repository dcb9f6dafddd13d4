import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from halfstar.cli import jobs
from halfstar.session import create_session
from halfstar.sources.outputs import Outputs
from tests.datasets import make_edge_case_tables
from tests.support import data_dir, write_tables

# The tests run thousands of tiny stages, so the session is tuned for low per-stage overhead.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-Xms1g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
    # Jobs must not require a cross join or depend on the session time zone.
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@dataclass(frozen=True)
class JobRun:
    """A completed job's input directory, output store and result rows."""

    folder: str
    outputs: Outputs
    result: pa.Table


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return {
        "sample": data_dir("sf0.001"),
        "larger": data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started_runs(request, spark, folders):
    """Yield futures for the jobs the module's selected tests need, run concurrently for speed."""
    jobs_by_name = jobs()

    def run_job(name, dataset):
        job, outputs = jobs_by_name[name], Outputs(spark)
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        options = {"output_dir": outputs.folder} if accepts_output_dir else {}
        return JobRun(
            folders[dataset], outputs, job(spark, folders[dataset], **options).toArrow()
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(started_runs, name, dataset) -> JobRun:
    """The run of the job ``name`` on ``dataset``; see :func:`tests.support.runs`."""
    return started_runs[name, dataset].result()
