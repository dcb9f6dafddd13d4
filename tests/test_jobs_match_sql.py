"""Check that every job with an exact result matches its reference SQL query."""

import importlib.util
import inspect

from halfstar.cli import jobs
from tests.support import assert_same_rows, run_sql, parametrize_runs

TABLE_JOBS = {
    name: job
    for name, job in jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}


def get_job_sql(name: str) -> str | None:
    module_name = f"{TABLE_JOBS[name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@parametrize_runs(
    [name for name in TABLE_JOBS if get_job_sql(name)], "sample", "awkward", "empty"
)
def test_job_matches_reference_sql(run, name):
    assert_same_rows(run.result, run_sql(get_job_sql(name), run.folder))


@parametrize_runs([name for name in TABLE_JOBS if not get_job_sql(name)], "empty")
def test_job_without_sql_handles_empty_input(run, name):
    fixed_row_counts = {
        "refine_lambda": 1,
        "bootstrap_rmse": 1,
        "blend_effect_weights": 5,
    }
    assert len(run.result) == fixed_row_counts.get(name, 0)
    for row in run.result.to_pylist():
        assert all(
            value in (0, None) or isinstance(value, str) for value in row.values()
        )
