import json

import pytest

from histomill.jobs.project import select_datasets, set_up_study
from histomill.sources.configs import StudyConfig
from tests.odd_study import SPECIAL_CHARS_SLIDE
from tests.support import collect_by_key, collect_rows, table


def read_json_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.json")
    }


def test_study_setup_is_idempotent_and_config_round_trips(odd, tmp_path):
    folder = tmp_path / "my [study] +1"
    folder.mkdir()
    (folder / "notes.txt").write_text("keep me")
    set_up_study(odd.config(), odd["slide_listing"], str(folder))
    initial_files = read_json_files(folder)
    reloaded_config = StudyConfig.from_folder(odd.spark, str(folder))
    set_up_study(reloaded_config, odd["slide_listing"], str(folder))

    assert set(initial_files) == {
        "settings.json",
        "datasets.json",
        "datasets/primary.json",
    }
    assert json.loads(initial_files["settings.json"])["name"] == "étude"
    assert read_json_files(folder) == initial_files
    assert (folder / "notes.txt").read_text() == "keep me"
    assert reloaded_config.sources() == odd.config().sources()


def test_missing_primary_dataset_is_created_from_defaults(odd, tmp_path):
    config = StudyConfig(
        odd["project_configs"].where("file_path NOT LIKE 'datasets/%'")
    )
    assert select_datasets(config, odd.annotations()).count() == 0
    set_up_study(config, odd["slide_listing"], str(tmp_path))
    [primary], _ = StudyConfig.from_folder(odd.spark, str(tmp_path)).datasets()
    assert primary.filters == {"sample_type_code": ["01"], "driver": ["0", "1"]}


def test_missing_settings_file_raises(spark):
    with pytest.raises(FileNotFoundError, match="settings.json"):
        StudyConfig(table(spark, "project_configs", [])).sources()


def test_invalid_datasets_are_logged_and_values_are_not_parsed_as_sql(odd, log):
    selected = select_datasets(odd.config(), odd.annotations())
    for message in (
        "cut_short: not valid JSON",
        "['stain']",
        "unknown label column 'Driver'",
    ):
        assert message in log.text
    assert set(collect_by_key(selected.groupBy("dataset").count())) == {
        "primary",
        "everything",
        "quoted",
    }
    quoted = selected.where("dataset = 'quoted'")["slide", "class_name"]
    assert collect_rows(quoted) == [(SPECIAL_CHARS_SLIDE, "it's ${on}")]


@pytest.mark.parametrize(
    "body",
    ["[]", "null", '{"label_column": "driver", "filters": {"driver": 1}}', "{} {}"],
)
def test_malformed_dataset_configs_are_rejected(spark, body):
    configs = table(spark, "project_configs", [("datasets/x.json", body)])
    valid_datasets, errors = StudyConfig(configs).datasets()
    assert not valid_datasets and set(errors) == {"x"}
