"""Tests that every job in the catalog is documented and has the standard signature."""

import inspect
from pathlib import Path

from wattsieve.catalog import JOBS

README = Path(__file__).parents[1] / "README.md"


def test_readme_lists_every_job_with_its_docstring_summary():
    for name, job in JOBS.items():
        assert (
            f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |"
            in README.read_text()
        )


def test_every_job_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        inspect.signature(job).bind(spark=None, data_dir="data")
