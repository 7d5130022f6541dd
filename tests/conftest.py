import pytest

from raceform.operators.ordered import SMALL_GROUP_SETTING
from raceform.session import build_session
from tests.messy_tables import messy_tables
from tests.support import sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def cut_small_groups(configure):
    """Lower the skew threshold so that even a tiny table's largest groups are split as hot keys."""
    configure(SMALL_GROUP_SETTING, "8")


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy_tables(seed=1))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
