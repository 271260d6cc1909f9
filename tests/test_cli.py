"""End-to-end tests of the CLI subcommands, each reading the output of the previous one."""

import json

import pytest

from histomill.cli import main
from histomill.sources.bag_store import BagStore
from histomill.sources.csv_files import read_annotations, write_csv
from histomill.sources.files import Folder
from histomill.sources.schemas import SHEET_TABLES
from tests import odd_study
from tests.odd_study import patient, slide
from tests.pictures import encode_png, encode_tiff, stained_scan
from tests.support import collect_by_key, write_table


@pytest.fixture(scope="module")
def run(odd):
    def run_command(command, *args):
        main([command, "--tables", odd.folder, *map(str, args)])

    return run_command


@pytest.fixture(scope="module")
def annotations(run, tmp_path_factory):
    folder = tmp_path_factory.mktemp("annotated")
    run("annotate", "--output", folder)
    return "--annotations", folder / "annotations.csv"


def test_pipeline_from_annotations_to_evaluation(odd, run, annotations, tmp_path, log):
    store_args = ("--store", tmp_path / "store")
    runs_dir = tmp_path / "runs"
    run("plan", *annotations, "--extractor", "vit_giant", "--slides-per-batch", 10)
    assert "in 3 batches" in log.text
    run("import-vectors", *store_args)
    imported_bags = set(
        collect_by_key(BagStore(odd.spark, str(store_args[1])).manifest(), 2)
    )
    run("extract", *annotations, *store_args, "--normaliser", "reinhard")
    all_bags = set(
        collect_by_key(BagStore(odd.spark, str(store_args[1])).manifest(), 2)
    )
    # Of the slides without an imported bag, only slide 14 has a tile that reaches 50% tissue.
    assert all_bags - imported_bags == {("vit_large", slide(14))}

    options = "--architecture clam_sb --epochs 1 --folds 2 --dx-only --all-cancer-types".split()
    run(
        "train",
        *annotations,
        *store_args,
        "--output",
        runs_dir,
        "--run-name",
        "mine",
        *options,
    )
    [summary_path] = runs_dir.glob("*_clam_sb_mine/summary.json")
    summary = json.loads(summary_path.read_text())
    assert summary["model"] == "clam_sb-driver"
    assert (summary["n_folds"], summary["n_patients"]) == (2, len([*range(1, 12), 14]))
    summary_path.write_text("")
    main(["evaluate", "--output", str(runs_dir), "--model-tag", "clam_sb-driver"])
    assert json.loads(summary_path.read_text()) == summary


@pytest.mark.parametrize(
    ("command", "result"),
    [
        (
            "sweep --peak-rates 0.1 0.2 --weight-decays 0",
            "*_rate0.2_decay0.0/summary.json",
        ),
        ("fine-tune --model giant_a", "*_giant_a_tuned/model.parquet"),
    ],
)
def test_sweep_and_fine_tune_write_outputs(run, annotations, tmp_path, command, result):
    run(*command.split(), *annotations, "--output", tmp_path, "--epochs", 1)
    assert len(list(tmp_path.glob(result))) == 1


def test_saved_model_scores_unlabelled_patients(odd, run, annotations, tmp_path):
    common_args = *annotations, "--output", tmp_path, "--architecture", "transmil"
    run("train-final", *common_args, "--epochs", 2, "--peak-rate", 0.1)
    [model_dir] = tmp_path.glob("*_transmil")
    run("predict", *common_args, "--model-folder", model_dir)
    scores = collect_by_key(odd.spark.read.parquet(str(tmp_path / "scores.parquet")))
    assert scores[patient(1)][:2] == (1, 152) and scores[patient(17)][:2] == (None, 3)
    assert len({score for _, _, score in scores.values() if 0 < score < 1}) == len(
        scores
    )


def test_pipeline_from_archive_and_sheet_exports_to_tiles(odd, run, tmp_path):
    for name in SHEET_TABLES:
        write_csv(odd[name], str(tmp_path), name)
    source_args = []
    for tag in ("z_best", "a_worse"):
        (tmp_path / tag).mkdir()
        (tmp_path / tag / f"{slide(1)}.svs").write_bytes(
            encode_tiff(stained_scan(0, 64), 8, 24)
        )
        source_args += ["--source", tag, tmp_path / tag]
    run("annotate", "--output", tmp_path, "--sheets", tmp_path, *source_args)
    path = tmp_path / "annotations.csv"
    annotations_df = read_annotations(odd.spark, str(path))[
        "slide", "source_bucket", "driver"
    ]
    assert collect_by_key(annotations_df) == {slide(1): ("z_best", 1)}

    run("cut", "--annotations", path, "--output", tmp_path, "--tile-px", 8)
    tiles_df = odd.spark.read.parquet(str(tmp_path / "slide_tiles.parquet"))
    assert tiles_df.where("length(pixels) = 192").count() == 16
    run(
        "extract",
        "--annotations",
        path,
        "--store",
        tmp_path / "store",
        "--files",
        "archive",
    )
    assert BagStore(odd.spark, str(tmp_path / "store")).vectors().count() == 8


def test_extract_from_tile_images_leaves_no_orphaned_files(
    odd, run, annotations, tmp_path, capsys
):
    images_dir = tmp_path / "images"
    store_dir = str(tmp_path / "store")
    (images_dir / slide(1)).mkdir(parents=True)
    (images_dir / slide(1) / "2_3.png").write_bytes(
        encode_png(stained_scan(0, 16)[:10, :10])
    )
    run("extract", *annotations, "--store", store_dir, "--tile-images", images_dir)
    assert list(collect_by_key(BagStore(odd.spark, store_dir).vectors(), 4)) == [
        ("vit_large", slide(1), 2, 3)
    ]
    main(["leftovers", "--store", store_dir])
    assert capsys.readouterr().out == ""


def test_stages_run_from_study_folder_with_default_settings(planted, tmp_path):
    for command in ("setup", "annotate", "train"):
        main([command, "--tables", planted.folder, "--study-folder", str(tmp_path)])
        settings = {
            "sources": ["lung_main"],
            "annotations": "in/slides.txt",
            "models_dir": "./m",
        }
        Folder(planted.spark, tmp_path).write_json("settings.json", settings)
    sources_df = read_annotations(planted.spark, str(tmp_path / "in/slides.txt"))[
        "source_bucket",
    ]
    assert sources_df.distinct().collect() == [("lung_main",)]
    [summary_path] = tmp_path.glob("m/*/summary.json")
    oof_df = planted.spark.read.parquet(
        str(summary_path.parent / "oof_predictions.parquet")
    )
    min_score, max_score = oof_df.selectExpr("min(y_pred1)", "max(y_pred1)").first()
    summary = json.loads(summary_path.read_text())
    assert max_score - min_score > 0.25 and summary["oof_auc"] >= 0.85

    summary_path.write_text("")
    main(["evaluate", "--output", str(summary_path.parent)])
    assert json.loads(summary_path.read_text()) == summary


@pytest.mark.parametrize("content", ["notes", "fold1"])
def test_evaluate_raises_when_folder_has_no_predictions(spark, tmp_path, content):
    (tmp_path / content).mkdir()
    with pytest.raises(FileNotFoundError, match="holds no predictions"):
        main(["evaluate", "--output", str(tmp_path)])
    assert not list(tmp_path.rglob("summary.json"))


def test_utility_commands_write_outputs(odd, run, tmp_path, log):
    run("setup", "--study-folder", tmp_path / "study")
    assert (tmp_path / "study/datasets/primary.json").exists()
    run("merge", "--output", tmp_path)
    assert "'inserted': 31" in log.text
    run("clean", "--annotations", tmp_path / "annotations.csv", "--output", tmp_path)
    assert (
        odd.spark.read.parquet(str(tmp_path / "removed_records.parquet")).count() == 2
    )
    run("query", "mutation_sheet_counts", "--output", tmp_path / "counts")
    assert odd.spark.read.parquet(str(tmp_path / "counts")).count() == 4

    write_table(
        tmp_path / "inbox/0.parquet", "slide_listing", odd_study.TABLES["slide_listing"]
    )
    run("stream", "slide-intake", "--inbox", tmp_path / "inbox", "--output", tmp_path)
    assert odd.spark.read.parquet(str(tmp_path / "slide_intake")).count() == 31


def test_study_command_runs_full_pipeline(run, tmp_path, capsys, log):
    options = "--epochs 1 --normaliser none --all-cancer-types --dx-only".split()
    run("study", "--output", tmp_path, *options)
    assert "oof_auc" in capsys.readouterr().out and list(
        tmp_path.glob("runs/*/summary.json")
    )
    assert "The cohort has 16 patients" in log.text
