"""Command-line interface with one subcommand per job. Run ``python -m histomill --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from histomill import commands, defaults
from histomill.jobs.extract import ExtractionOptions
from histomill.jobs.maintain import MAX_DEAD_SHARE, MIN_WRITE_GB
from histomill.models.optimiser import ARCHITECTURES, TrainingSettings
from histomill.operators.staining import NORMALISERS
from histomill.plans.catalogue import QUERIES
from histomill.session import get_session

Option = tuple[str, dict[str, Any]]


def _make_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    suffix = "" if kwargs.get("default") is None else " (default: %(default)s)"
    return flag, {"help": help_text + suffix, **kwargs}


def _dataclass_option(
    settings_cls: type, name: str, arg_type: type, help_text: str, **kwargs: Any
) -> Option:
    """Build an option from the name and default of a settings dataclass field."""
    default = next(
        field.default for field in fields(settings_cls) if field.name == name
    )
    return _make_option(
        f"--{name.replace('_', '-')}",
        help_text,
        type=arg_type,
        default=default,
        **kwargs,
    )


def _flag_option(flag: str, help_text: str) -> Option:
    return _make_option(flag, help_text, action="store_true")


def _with_study_fallback(*options: Option) -> list[Option]:
    """Make the given options optional and add ``--study-folder`` as their fallback."""
    return [
        _STUDY_FOLDER,
        *((flag, kwargs | {"required": False}) for flag, kwargs in options),
    ]


_TABLES = _make_option(
    "--tables", "folder of the study's Parquet tables", required=True
)
_OUTPUT = _make_option("--output", "folder to write to", required=True)
_ANNOTATIONS = _make_option(
    "--annotations", "the CSV that annotate wrote", required=True
)
_STORE = _make_option("--store", "folder of the bag store", required=True)
_STUDY_FOLDER = _make_option(
    "--study-folder", "study whose settings give the places not named here"
)
_FILES = _make_option(
    "--files", "where the slide files are", choices=commands.FILES, default="archive"
)
_MOUNT = _make_option(
    "--mount", "where executors see the archive", nargs=2, metavar=("URI", "FOLDER")
)
_DRY_RUN = _flag_option("--dry-run", "only report what would be done")
_SEED = _make_option(
    "--seed", "seed of samples, folds and weights", type=int, default=defaults.SEED
)
_FOLDS = _make_option(
    "--folds", "cross-validation folds", type=int, default=defaults.FOLDS
)
_RUN_NAME = _make_option("--run-name", "ending of the run folder's name")
_MODEL = _make_option(
    "--model", "name of a model in mil_models", default=defaults.MODEL
)
_MODEL_FOLDER = _make_option(
    "--model-folder", "folder of a run's model.parquet, instead of --model"
)
_SHEETS = _make_option(
    "--sheets", "folder of CSV exports to use instead of the sheet tables"
)
_EXTRACTOR = [
    _make_option(
        "--extractor", "name of the feature extractor", default=defaults.EXTRACTOR
    ),
    _make_option(
        "--onnx",
        "weights of that pretrained extractor, instead of the extractors table",
    ),
]
_BAGS = [
    _TABLES,
    _make_option("--store", "bag store to use instead of the study's or tile_features"),
]
_COHORT = [
    _flag_option(
        "--all-cancer-types",
        f"do not restrict the cohort to {defaults.MAIN_CANCER_TYPE}",
    ),
    _flag_option("--dx-only", "use diagnostic slides only"),
]
_SLIDES_PER_BATCH = _dataclass_option(
    ExtractionOptions, "slides_per_batch", int, "slides in a batch"
)
_SAMPLE = _dataclass_option(
    ExtractionOptions, "sample", int, "extract only this many slides per class"
)
_EXTRACTION = [
    _dataclass_option(
        ExtractionOptions, "normaliser", str, "stain normalisation", choices=NORMALISERS
    ),
    _SLIDES_PER_BATCH,
    _dataclass_option(
        ExtractionOptions,
        "commit_gb",
        float,
        "most raw tiles to work on at once, in GB",
    ),
    _dataclass_option(
        ExtractionOptions, "batches_per_commit", int, "most batches to work on at once"
    ),
]
_SCHEDULE = [
    _dataclass_option(TrainingSettings, "epochs", int, "passes over the patients"),
    _make_option(
        "--steps-per-epoch",
        "take so many exact steps instead of mini-batches",
        type=int,
    ),
    _SEED,
]
_RATES = [
    _dataclass_option(
        TrainingSettings, "peak_rate", float, "top of the one-cycle learning rate"
    ),
    _dataclass_option(TrainingSettings, "weight_decay", float, "AdamW weight decay"),
]
_BATCHES = [
    _make_option(
        "--patients-per-step", "patients in a mini-batch", type=int, default=1
    ),
    _dataclass_option(
        TrainingSettings,
        "patients_per_task",
        int,
        "patients that one replica steps through",
    ),
    _dataclass_option(
        TrainingSettings, "merge_momentum", float, "share of a move that carries over"
    ),
    _make_option(
        "--warm-start",
        "set the head by a linear probe before the first step",
        action=argparse.BooleanOptionalAction,
        default=True,
    ),
]
_FROM_SCRATCH_OPTIONS = [*_RATES, *_BATCHES]
_NETWORK = [
    _dataclass_option(
        TrainingSettings, "architecture", str, "bag model", choices=ARCHITECTURES
    ),
    _dataclass_option(
        TrainingSettings,
        "hidden",
        int,
        "hidden width; by default it follows the vectors",
    ),
    _dataclass_option(
        TrainingSettings, "bag_size", int, "most tiles of one bag in a step"
    ),
    *_EXTRACTOR,
]
_TRAINING = [*_BAGS, *_with_study_fallback(_ANNOTATIONS, _OUTPUT), *_COHORT, *_SCHEDULE]

_COMMANDS: dict[Callable, list[Option]] = {
    commands.setup: [
        _TABLES,
        _make_option("--study-folder", "folder to set up", required=True),
    ],
    commands.annotate: [
        _TABLES,
        *_with_study_fallback(_OUTPUT),
        _SHEETS,
        _make_option(
            "--source",
            "archive folder to list instead of reading slide_listing; repeat, best first",
            nargs=2,
            action="append",
            metavar=("TAG", "FOLDER"),
        ),
    ],
    commands.merge: [_TABLES, _OUTPUT, _SHEETS],
    commands.audit_files: [_TABLES, _OUTPUT, _FILES, _MOUNT],
    commands.cut: [
        _TABLES,
        *_with_study_fallback(_ANNOTATIONS),
        _OUTPUT,
        _FILES,
        _MOUNT,
        _make_option(
            "--tile-px", "side of a tile in pixels", type=int, default=defaults.TILE_PX
        ),
        _make_option(
            "--tile-um",
            "side of a tile in microns",
            type=float,
            default=defaults.TILE_UM,
        ),
    ],
    commands.plan: [
        _TABLES,
        *_with_study_fallback(_ANNOTATIONS),
        _EXTRACTOR[0],
        _SLIDES_PER_BATCH,
    ],
    commands.extract: [
        _TABLES,
        *_with_study_fallback(_ANNOTATIONS, _STORE),
        _make_option(
            "--files",
            "slide files to cut instead of slide_tiles",
            choices=commands.FILES,
        ),
        _MOUNT,
        _make_option(
            "--tile-images", "folder of SLIDE/X_Y images to use instead of slide_tiles"
        ),
        *_EXTRACTOR,
        *_EXTRACTION,
        _SAMPLE,
        _SEED,
        _DRY_RUN,
    ],
    commands.leftovers: [_STORE],
    commands.import_vectors: [_TABLES, _STORE],
    commands.compact: [
        _STORE,
        _OUTPUT,
        _make_option(
            "--tables", "also leave out the bags of slides that the listing here lacks"
        ),
    ],
    commands.repack: [
        _STORE,
        _make_option(
            "--max-dead-share",
            "waste a write may keep",
            type=float,
            default=MAX_DEAD_SHARE,
        ),
        _make_option(
            "--min-write-gb",
            "smaller writes are merged",
            type=float,
            default=MIN_WRITE_GB,
        ),
    ],
    commands.repair: [_STORE, _DRY_RUN],
    commands.clean: [_TABLES, _ANNOTATIONS, _OUTPUT, _EXTRACTOR[0], _DRY_RUN],
    commands.train: [
        *_TRAINING,
        *_FROM_SCRATCH_OPTIONS,
        *_NETWORK,
        _FOLDS,
        _RUN_NAME,
        _flag_option(
            "--learning-curves", "save each fold's training and held-out loss per epoch"
        ),
    ],
    commands.sweep: [
        *_TRAINING,
        *_BATCHES,
        *_NETWORK,
        _FOLDS,
        _make_option(
            "--peak-rates", "rates to try", type=float, nargs="+", required=True
        ),
        _make_option(
            "--weight-decays", "decays to try", type=float, nargs="+", required=True
        ),
    ],
    commands.train_final: [*_TRAINING, *_FROM_SCRATCH_OPTIONS, *_NETWORK, _RUN_NAME],
    commands.fine_tune: [*_TRAINING, *_RATES, _MODEL],
    commands.predict: [
        *_BAGS,
        *_with_study_fallback(_ANNOTATIONS),
        _OUTPUT,
        *_COHORT,
        _make_option(
            "--model-folder", "folder that holds the model.parquet", required=True
        ),
        *_NETWORK,
    ],
    commands.rescore: [
        _TABLES,
        _STORE,
        _ANNOTATIONS,
        _OUTPUT,
        *_COHORT,
        _MODEL,
        _MODEL_FOLDER,
        *_EXTRACTOR,
    ],
    commands.predict_files: [
        _TABLES,
        _OUTPUT,
        _FILES,
        _MOUNT,
        _MODEL,
        _MODEL_FOLDER,
        _NETWORK[0],
        *_EXTRACTOR,
        *_EXTRACTION,
    ],
    commands.evaluate: [
        *_with_study_fallback(
            _make_option("--output", "folder of one run, or one that holds runs")
        ),
        _make_option(
            "--model-tag", "preferred folder within a fold", default=defaults.MODEL_TAG
        ),
        _make_option(
            "--tables", "take the fold rows from fold_predictions here, not from files"
        ),
    ],
    commands.study: [
        _TABLES,
        _OUTPUT,
        *_EXTRACTION,
        _SAMPLE,
        *_COHORT,
        *_SCHEDULE,
        *_FROM_SCRATCH_OPTIONS,
        *_NETWORK,
        _FOLDS,
    ],
    commands.stream: [
        _make_option("name", "what to keep current", choices=commands.STREAMS),
        _TABLES,
        _OUTPUT,
        _make_option(
            "--inbox", "folder in which Parquet deliveries appear", required=True
        ),
        _make_option(
            "--interval", "keep running, e.g. '1 minute'; by default catch up and end"
        ),
        _make_option(
            "--files-per-batch", "most delivery files in a micro-batch", type=int
        ),
        *_EXTRACTOR,
        _MODEL,
    ],
    commands.query: [
        _make_option("name", "one of those below", choices=QUERIES, metavar="NAME"),
        _TABLES,
        _make_option(
            "--output", "new Parquet dataset for the result; by default show its start"
        ),
    ],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand description."""
    parser = argparse.ArgumentParser(
        prog="histomill", description="Whole-slide studies on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    query_parser = subcommands.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, enable logging of job reports, and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("histomill").setLevel(logging.INFO)
    args.command(get_session(args.command.__name__), args)
