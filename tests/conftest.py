import os
from pathlib import Path

import pytest

from tallymart.session import build_session
from tallymart.sources.feeds import Feed
from tests.awkward import write_edge_case_feeds
from tests.feedfiles import write_feeds

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Provide a function that instruments a feed and returns an accumulator counting the rows read from it."""

    def instrument_feed(target_feed: Feed):
        counter = spark.sparkContext.accumulator(0)
        original_read = Feed.read

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        def read_and_count(feed, *args):
            df = original_read(feed, *args)
            return df.mapInArrow(count_rows, df.schema) if feed == target_feed else df

        monkeypatch.setattr(Feed, "read", read_and_count)
        return counter

    return instrument_feed


@pytest.fixture
def nothing_fits(settings):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=1, size=200)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))
