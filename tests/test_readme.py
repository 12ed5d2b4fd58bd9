"""Test that the README stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from millrace.plans.catalog import JOBS
from millrace.settings import DEFAULTS
from tests.comparing import rows_of

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_and_setting_is_documented():
    assert [name for name in (*JOBS, *DEFAULTS) if f"`{name}`" not in README] == []


def test_example_runs_and_current_table_matches_history(spark, small_source, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "source": small_source, "target": str(tmp_path)}
    exec(example, namespace)
    current_df = namespace["current"].read()
    assert (
        rows_of(
            namespace["history"]
            .read()
            .filter("__is_current")
            .select(current_df.columns)
        )
        == rows_of(current_df)
        != []
    )
