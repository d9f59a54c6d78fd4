import os

import pytest

from farelake.operators.lookups import BROADCAST_LIMIT_SETTING
from farelake.session import build_session
from tests.plan_checks import recorded_plans, find_scaling_hazards
from tests.samples import write_messy_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def only_scalable_plans(spark):
    """Fail any test that executes a query plan that would not scale to large data."""
    with recorded_plans(spark) as plans:
        yield
    for plan in plans:
        assert not find_scaling_hazards(plan), plan


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["data_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths by disabling broadcast joins and shuffle partition coalescing."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
