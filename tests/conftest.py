import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchframe import get_session, queries
from tests.support.dataset import Dataset, collect_as_dicts
from tests.support.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the provided sample dataset at a small scale factor."""
    return Dataset(
        os.path.join(
            os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Generate a small adversarial dataset made up mostly of edge cases."""
    return Dataset.write(
        tmp_path_factory.mktemp("hostile"),
        **generate_adversarial_tables(int(os.environ.get("TEST_SEED", "1")))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def outcomes(request, spark):
    """Return a future of (columns, rows) for each query and dataset pair that the selected tests need.

    On small tables, query time is dominated by single-threaded planning, so the queries run concurrently.
    """

    def run_query(query: str, path: str) -> tuple[list[str], list[dict]]:
        df = queries.get_query_registry()[query](spark, path)
        return df.columns, collect_as_dicts(df)

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    query_keys = dict.fromkeys(
        (params["query"], request.getfixturevalue(params["dataset"]).path)
        for params in test_params
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {key: pool.submit(run_query, *key) for key in query_keys}


@pytest.fixture
def columns(outcomes, dataset, query):
    return outcomes[query, dataset.path].result()[0]


@pytest.fixture
def result(outcomes, dataset, query):
    return outcomes[query, dataset.path].result()[1]
