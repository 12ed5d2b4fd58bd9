"""Tests for the code example in the package README."""

from __future__ import annotations

import os
import re
from pathlib import Path

from millrace.llm import jobs
from millrace.sources.tables import read_table


def test_readme_example_packs_all_tokens_and_separates_near_duplicates(
    spark, small_source
):
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    namespace = {
        "docs": read_table(spark, small_source, "documents"),
        "model_file": model_file,
    }
    exec(example, namespace)
    assert (
        len(
            {
                namespace[name].groupBy().sum("n_tokens").first()[0]
                for name in ("described", "sequences")
            }
        )
        == 1
    )
    assert (
        namespace["sequences"]
        .groupBy("sequence_id", "cluster")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
