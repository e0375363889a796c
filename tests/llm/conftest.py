import re

import pytest

from tabloop.operators import frames


@pytest.fixture
def only_native_steps(monkeypatch):
    """Fail if the physical plan of any materialized step has a Python UDF, Cartesian product or nested loop join."""
    original_write, plans = frames._write_step, []

    def check_plan_and_write(df, folder):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans[-1])
        return original_write(df, folder)

    monkeypatch.setattr(frames, "_write_step", check_plan_and_write)
    yield
    assert plans
