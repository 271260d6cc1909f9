import logging

import pytest

from histomill.operators import bag_parts, ordering, staining, training
from histomill.sources.tables import StudyTables
from tests import odd_study, planted_study
from tests.support import local_session, session_settings, shared_data_dir, write_study


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> StudyTables:
    """A small study in which most rows are edge cases."""
    return StudyTables(
        spark, write_study(tmp_path_factory.mktemp("odd"), odd_study.TABLES)
    )


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory) -> StudyTables:
    """The edge-case study, extended with a synthetic signal and enough patients for training."""
    study_dir = write_study(tmp_path_factory.mktemp("planted"), planted_study.tables())
    return StudyTables(spark, study_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> StudyTables:
    """A study with registries and project configs but no data."""
    metadata = {
        name: odd_study.TABLES[name]
        for name in ("extractors", "mil_models", "project_configs")
    }
    return StudyTables(spark, write_study(tmp_path_factory.mktemp("empty"), metadata))


@pytest.fixture(scope="session")
def shared(spark) -> StudyTables:
    """The shared tables, at a scale factor with enough patients for training."""
    return StudyTables(spark, shared_data_dir("sf0.01"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 7)
    monkeypatch.setattr(staining, "SHARD_COLOURS", 20)
    monkeypatch.setattr(staining, "HELD_COLOURS", 300)
    monkeypatch.setattr(bag_parts, "WHOLE_BAG_PART_BYTES", 1)
    monkeypatch.setattr(training, "SUM_FAN_IN", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, logger="histomill")
    return caplog
