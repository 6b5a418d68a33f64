"""Shared corpus fixture for the LLM tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read, write_corpus
from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Write the sample text tables with additional edge-case documents and benchmark items."""
    table_names = ("documents", "benchmark", "labels")
    tables = {
        name: read(sample_dir("sf0.01"), name).to_dict("records")
        for name in table_names
    }
    tables["documents"] += [
        (-index - 1, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables["benchmark"] += [
        (900, None),
        (901, "?!"),
        (902, "SAME, line"),
        (1000, "word"),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
