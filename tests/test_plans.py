"""Plan shape: every job stays in the JVM and reads only the columns it uses."""

import contextlib
import inspect
import io

import pytest

from aulametrics.plans import jobs

JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in {"write_clean_records", "clean_records_table"}
]
WHOLE_ROW = {"column_quality", "redelivered_records", "dataset_overview"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]
CROSS_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_has_no_python_and_prunes_columns(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]
    assert not [node for node in CROSS_JOINS if node in plan]
    if "school_records" in plan and name not in WHOLE_ROW:
        schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
        assert schemas and all("habilidades" not in s or "tipo_apoyo" not in s for s in schemas)


def test_filters_reach_the_scan(spark, data_dir):
    plan = plan_text(jobs.recurrent_absences(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(id_estudiante)" in plan
