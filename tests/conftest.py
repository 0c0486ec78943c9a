import os
from contextlib import contextmanager

import hypothesis
import pytest

from placekin.session import build_session
from placekin.sources.tables import SCHEMAS
from tests.wiki import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

# Generate deterministic examples, and disable timing checks that would be flaky on a busy machine.
hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_wiki():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_wiki(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_wiki(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
