import os

import pytest

from auscult.plans.inputs import ALL_MODELS, saved_models
from auscult.tuning import session_builder
from tests import datasets

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        # Test queries are too short to benefit from the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A large UTC offset with daylight saving time exposes time-zone-dependent results.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def regular_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tiny_dir, tmp_path_factory):
    return datasets.create_adversarial_dataset(
        tiny_dir, tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture
def hostile_dir(hostile_tables, large_data_paths):
    return hostile_tables


@pytest.fixture
def large_data_paths(settings):
    for key, value in datasets.LOW_LIMITS_CONFIG.items():
        settings(key, value)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return datasets.create_truncated_dataset(
        tiny_dir, tmp_path_factory.mktemp("empty"), rows=0
    )


@pytest.fixture(scope="session")
def sparse_dir(tiny_dir, tmp_path_factory):
    return datasets.create_truncated_dataset(
        tiny_dir, tmp_path_factory.mktemp("sparse"), rows=3
    )


@pytest.fixture(params=["regular_dir", "hostile_dir", "sparse_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def models(spark, tiny_dir):
    return {model.name: model for model in saved_models(spark, tiny_dir, *ALL_MODELS)}


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the current test."""
    original_settings = {}

    def set_config(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
