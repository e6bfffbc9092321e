from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import write_edge_case_tables


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def repeats_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("repeats"), repeats=True)


@pytest.fixture(scope="session")
def no_rows_dir(awkward_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no-rows")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
