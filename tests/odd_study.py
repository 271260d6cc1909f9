"""A complete study dataset of edge cases. All patients, paths and mutations are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np

from tests.pictures import encode_png, encode_tiff, stained_scan, stained_tile

NAN, INF = float("nan"), float("inf")
ARCHIVE = "gs://wsi-archive.example"
WIDTHS = {"vit_large": 4, "vit_giant": 6}

_rng = np.random.default_rng(7)


def patient(number: int) -> str:
    return f"TCGA-{'AB'[number % 2]}1-{number:04d}"


def slide(number: int, code: str = "01Z", kind: str = "DX1") -> str:
    return f"{patient(number)}-{code}-00-{kind}.F00D"


def day(number: float) -> datetime:
    return datetime(2025, 3, 25, tzinfo=UTC) + timedelta(days=number)


def listing_row(
    slide_name: str, folder: str = "lung_main", size: int | None = 10, on: float = 0
) -> tuple:
    return f"{ARCHIVE}/{folder}/{slide_name}.svs", folder.split("/")[0], size, day(on)


SPECIAL_CHARS_SLIDE = f' "é,\\ \n{slide(2, kind="TS1")}.svs'
BIG_SLIDE = slide(1)

_LISTING = [
    *(listing_row(slide(n), on=n) for n in range(1, 19)),
    *(listing_row(slide(1, kind=f"BS{n}"), on=n + 0.999) for n in range(1, 5)),
    listing_row(slide(3, "11A")),
    listing_row(slide(4, "07B"), size=None),
    listing_row(slide(5, "06A"), "exon_cases"),
    listing_row(slide(18, "11A")),
    listing_row(SPECIAL_CHARS_SLIDE),
    listing_row(slide(6).lower()),
    listing_row(slide(7, kind="TS2"), f"lung_main/{patient(7)}"),
    listing_row(f"{slide(8).lower()}.{slide(9)}"),
    # Duplicates: the same slide in several folders, and the same path listed more than once.
    listing_row(slide(1), "mutant_scans", on=-9),
    listing_row(slide(1), "exon_cases", size=None),
    listing_row(slide(1), "lung_main/b", size=3),
    listing_row(slide(1), "lung_main/b", size=5),
    listing_row(slide(12), "inbox", on=-3),
    listing_row(slide(19), "zoo"),
    listing_row(slide(19), "attic", on=20),
    (listing_row(slide(19), "attic")[0], "annex", 1, day(21)),
    (f" \t{listing_row(slide(2))[0]}\r\n", "lung_main", 99, day(0)),
    listing_row(slide(2), on=30),
    # Invalid rows whose path does not identify a study slide.
    (None, "lung_main", None, day(0)),
    ("", "only_rejects", 1, day(0)),
    (" \n", "only_rejects", 1, day(0)),
    (f"{ARCHIVE}/lung_main/{slide(3)}.SVS", "lung_main", 1, day(1)),
    (f"{ARCHIVE}/lung_main/{slide(3)}.svs ", "lung_main", 1, day(1)),
    (f"{ARCHIVE}/lung_main/{slide(3)}/notes.svs", "lung_main", 1, day(1)),
    (f"{ARCHIVE}/lung_main_old/TCGA-É1-0003-01Z-00-DX1.svs", "lung_main", 1, day(1)),
    (f"{ARCHIVE}/lung_main/TCGA-A1-0003-01Z-00-DX١.svs", "lung_main", 1, day(1)),
    (".svs", "lung_main", 1, day(1)),
]

_DRIVER = [
    (9, patient(1), "LUSC", "L1R", "Point", None),
    (2, patient(1), None, "", "Deletion", "a note"),
    (5, patient(1), "LUAD", "Δ9", None, None),
    (6, patient(1), "LUAD", "L1R", "Point", None),
    (10, patient(2), "LUAD", 'a,"b"\\\r\nc ', " Point", 'two\nlines "quoted"'),
    (11, patient(3), None, None, None, None),
    (12, patient(4), "LUAD", "\U0001f9ec", "x", None),
    (13, patient(4), "LUAD", "￮", "X", None),
    (14, patient(5), "LUAD", "G7S", "Point", None),
    (15, patient(13), "luad", "G7S", "Point", None),
    (16, patient(99), "LUAD", "G7S", "Point", None),
    (17, None, "LUAD", "G7S", "Point", None),
    (18, "", "LUAD", "G7S", "Point", None),
    (19, patient(17).lower(), "LUAD", "G7S", "Point", None),
]
_OTHER = [
    (1, patient(3), "LUAD", "A2V", "Missense", None),
    (2, patient(6), "LUAD", "A2V", "Splice", None),
    (3, patient(6), "", None, "Missense", None),
    (4, patient(14), "LUSC", "A2V", None, None),
    (5, None, None, None, None, None),
]
_WILD_TYPE = list(
    enumerate(
        [
            *map(patient, (1, 6, 7, 7, 8, 9, 10, 11, 12, 15, 16)),
            f" {patient(18)}",
            None,
            "",
        ]
    )
)

THUMBNAIL = _rng.integers(0, 256, (5, 4, 3), dtype=np.uint8)
_SCANS = [
    (slide(1), 1024, 800, 0.5, encode_png(THUMBNAIL, filters=(0, 1, 2, 3, 4))),
    (slide(2), 519, 1038, 0.2463, encode_png(THUMBNAIL)[:-20]),
    (slide(3), 255, 900, 0.5, b""),
    (slide(4), None, 900, 0.5, b"no image"),
    *(
        (slide(n), 900, 900, mpp, None)
        for n, mpp in enumerate([None, NAN, 0.0, -1.0], 5)
    ),
    *((slide(n), 900, 900, mpp, None) for n, mpp in enumerate([INF, 1e-310, 129.0], 9)),
    ("wide", 300, 2, 128.0, None),
    ("edge of int", 2**31 - 1, 2**31 - 1, 2**-23, None),
]

_FILES = [
    *(
        (s, encode_tiff(stained_scan(1, 64), 4.0, 24))
        for s in (slide(1), slide(3), "unlisted")
    ),
    (slide(2), encode_tiff(stained_scan(2, 64), 4.0, 24, damaged=(0,))),
    # Solid colour; smaller than a tile; missing MPP; zero MPP; not an image; null content.
    (slide(5), encode_tiff(np.full((40, 40, 3), 200, np.uint8), 4.0, 24)),
    *(
        (slide(n), encode_tiff(THUMBNAIL, mpp, 16))
        for n, mpp in enumerate([4.0, None, 0], 9)
    ),
    (slide(12), b"no image"),
    (slide(14), None),
]

_TILES = [
    *(
        (BIG_SLIDE, x, y, 8, stained_tile(_rng, 8, tissue=_rng.random()))
        for x, y in product(range(5), range(4))
    ),
    (BIG_SLIDE, 9, 9, 16, stained_tile(_rng, 16, 0.9)),
    (BIG_SLIDE, -1, 2**31 - 1, 1, bytes([9, 9, 9])),
    *(
        (slide(n), x, 0, 8, stained_tile(_rng, 8, 0.8, n / 99))
        for n in (2, 5, 9)
        for x in range(4)
    ),
    *((SPECIAL_CHARS_SLIDE, x, 0, 3, stained_tile(_rng, 3, 0.7)) for x in range(3)),
    # Solid colour; two colours; three equally frequent greys; a tile that is exactly half tissue.
    (slide(10), 0, 0, 16, bytes([120, 60, 140]) * 256),
    (slide(11), 0, 0, 16, bytes([120, 60, 140, 90, 80, 170]) * 128),
    (slide(12), 0, 0, 3, bytes([10] * 9 + [20] * 9 + [30] * 9)),
    (slide(14), 0, 0, 2, bytes([0] * 6 + [255] * 6)),
    # Nearly all stained pixels share one colour, so the two estimated stain vectors are equal.
    (
        "one stain",
        0,
        0,
        16,
        bytes([120, 60, 140]) * 254 + bytes([90, 80, 170, 30, 90, 40]),
    ),
    (slide(2), 0, 1, 8, None),
    (slide(2), 7, 7, 8, b"short"),
    (slide(15), 0, 0, 0, b""),
    (slide(15), 1, 0, -1, bytes(3)),
    (slide(15), 2, 0, 2**31 - 1, bytes(3)),
]
_TILES += _TILES[:3] + _TILES[:1] * 20 + _TILES[-4:-2]


def _vector(extractor: str) -> list[float]:
    return _rng.normal(0, 1, WIDTHS[extractor]).astype(np.float32).tolist()


_DUPLICATE_VECTOR = _vector("vit_large")
_FEATURES = [
    *(
        (BIG_SLIDE, "vit_large", i % 40, i // 40, _vector("vit_large"))
        for i in range(150)
    ),
    *(
        (slide(n), extractor, x, n, _vector(extractor))
        for extractor, patient_numbers in (
            ("vit_large", range(2, 12)),
            ("vit_giant", range(1, 9)),
        )
        for n in patient_numbers
        for x in range(1 + n % 4)
    ),
    *(
        (slide(n), "vit_large", x, 0, _vector("vit_large"))
        for n in (17, 18)
        for x in range(3)
    ),
    *(
        (slide(1, kind=f"BS{n}"), "vit_large", 0, 0, _vector("vit_large"))
        for n in (1, 2)
    ),
    *(
        (name, "vit_large", 9 - x, x, _DUPLICATE_VECTOR)
        for name in (slide(2), SPECIAL_CHARS_SLIDE)
        for x in range(3)
    ),
    ("unlisted", "vit_large", -1, -(2**31), [0.0] * 4),
    ("unlisted", "vit_large", 7, 0, [3e38, -0.0, 1.0, 1e-40]),
    *(
        (slide(4), "vit_large", x, 50, invalid_vector)
        for x, invalid_vector in enumerate(
            [None, [], [1.0], [1.0] * 5, [1.0, None, 1.0, 1.0]]
        )
    ),
    *(
        (slide(12), "vit_large", x, 0, [1.0, 1.0, v, 1.0])
        for x, v in enumerate([NAN, INF, -INF])
    ),
    (slide(5), "retired/net=1", 0, 0, [1.0] * 4),
]
_FEATURES += _FEATURES[:5] + _FEATURES[:1] * 30 + _FEATURES[-4:]


def bag_path(slide_name: str, extractor: str = "vit_large") -> str:
    return f"features/{extractor}/{slide_name}.pt"


def record_path(slide_name: str) -> str:
    return f"tfrecords/256px_128um/{slide_name}.tfrecords"


_STORE = [
    *((bag_path(slide(n)), 100 + n, day(1)) for n in (3, 4, 6, 7, 8, 17)),
    *((record_path(slide(n)), 50 * (n - 3), day(0)) for n in (3, 4, 5, 9, 17)),
    # Latest version empty; earlier version empty; two sizes at one timestamp; negative size.
    (bag_path(slide(5)), 70, day(1)),
    (bag_path(slide(5)), 0, day(2)),
    (bag_path(slide(6)), 0, day(0)),
    (bag_path(slide(7)), 0, day(1)),
    (bag_path(slide(11)), -1, day(1)),
    (bag_path(slide(9), "vit_giant"), 9, day(1)),
    (bag_path(slide(9)) + ".tmp", 9, day(1)),
    (bag_path(slide(9)) + "\n", 9, day(1)),
    (bag_path(f"old/{slide(9)}"), 9, day(1)),
    (bag_path(""), 9, day(1)),
    (bag_path("orphan"), 9, day(1)),
    (record_path(SPECIAL_CHARS_SLIDE), 9, day(1)),
    (record_path(slide(8)).replace("256px", "512px"), 9, day(1)),
]


def _fold(
    run: str, path: str, label_score_pairs: list[tuple], first: int = 1
) -> list[tuple]:
    return [
        (run, path, patient(number), label, None if score is None else 1 - score, score)
        for number, (label, score) in enumerate(label_score_pairs, first)
    ]


def _random_pairs(n: int, decimals: int) -> list[tuple[int, float]]:
    labels = _rng.integers(0, 2, n)
    return list(
        zip(
            labels.tolist(),
            (0.2 * labels + 0.8 * _rng.random(n)).round(decimals).tolist(),
        )
    )


_TAGGED_PREDICTIONS_PATH = "0-attention_mil-driver/predictions.parquet"
_INVALID_PAIRS = [
    (None, 0.5),
    (-1, 0.5),
    (2, 0.5),
    (1, None),
    (1, NAN),
    (0, 1.5),
    (0, -INF),
]
_PREDICTIONS = [
    *_fold("plain", f"fold1/{_TAGGED_PREDICTIONS_PATH}", _random_pairs(20, 9)),
    *_fold(
        "plain",
        f"fold02/deep/{_TAGGED_PREDICTIONS_PATH}",
        _random_pairs(20, 1) + _INVALID_PAIRS,
        first=18,
    ),
    *_fold(
        "plain", "fold10/predictions.parquet", [(0, 0.0), (0, -0.0), (0, 1.0)], first=70
    ),
    *_fold("plain", "fold1/0-aaa/predictions.parquet", [(1, 0.1)]),
    *_fold("plain", f"fold2/{_TAGGED_PREDICTIONS_PATH}", [(1, 0.1)]),
    *_fold(
        "plain", "fold10/z-attention_mil-driver/debug/predictions.parquet", [(1, 0.1)]
    ),
    *_fold(
        "../été '$x'", "fold0/predictions.parquet", [(n % 2, 0.5) for n in range(5)]
    ),
    *_fold(
        "../été '$x'",
        "fold3/predictions.parquet",
        [(1, 0.5 + n * 1e-15) for n in range(9)],
    ),
    *_fold("negatives", "fold1/predictions.parquet", [(0, 0.3), (0, 0.6)]),
    *_fold("negatives", "fold2/predictions.parquet", [(0, 0.1), (0, 0.7)]),
    *_fold(
        "tied f1",
        "fold1/predictions.parquet",
        [(1, 0.9), (0, 0.7), (0, 0.6), (1, 0.2)] * 2,
    ),
    *_fold("all bad", f"fold1/{_TAGGED_PREDICTIONS_PATH}", _INVALID_PAIRS),
    *_fold("all bad", "fold1/predictions.parquet", [(1, 0.9)]),
    *(
        ("no folds", path, patient(1), 1, 0.5, 0.5)
        for path in (
            "",
            "fold1",
            "fold1/my_predictions.parquet",
            f"fold1234567890/{_TAGGED_PREDICTIONS_PATH}",
        )
    ),
    *(
        ("plain", f"fold1/{_TAGGED_PREDICTIONS_PATH}", name, 1, NAN, 0.8)
        for name in (None, None, "", "TCGA-short")
    ),
]


def _extractor(name: str, input_px: int) -> tuple:
    weights = _rng.normal(0, 0.1, (WIDTHS[name], 3 * input_px**2)).tolist()
    bias = _rng.normal(0, 0.1, WIDTHS[name]).tolist()
    return (
        name,
        WIDTHS[name],
        input_px,
        [0.5, 0.4, 0.6],
        [0.2, 0.3, 0.25],
        weights,
        bias,
    )


def _model(name: str, extractor: str, hidden_dim: int, sharpness: float = 1.0) -> tuple:
    feature_dim = WIDTHS[extractor]
    shapes = [(hidden_dim, feature_dim), hidden_dim, hidden_dim, (2, feature_dim), 2]
    scales = [1, 1, sharpness, 1, 1]
    return (
        name,
        extractor,
        *(_rng.normal(0, s, shape).tolist() for s, shape in zip(scales, shapes)),
    )


def _dataset(name: str, label_column: str = "driver", **overrides) -> tuple[str, str]:
    config = {
        "label_column": label_column,
        "class_names": {"0": "Wildtype", "1": "it's ${on}"},
    }
    return f"datasets/{name}.json", json.dumps(config | overrides, indent=1)


_SOURCES = {
    "lung_main": {"slides": f"{ARCHIVE}/lung_main", "roi": "roi", "tiles": None},
    "exon_cases": {"slides": f"{ARCHIVE}/exon_cases/", "tfrecords": "records"},
    "lung": {"slides": f"{ARCHIVE}/lung"},
    "planned": {},
}
_CONFIGS = [
    ("settings.json", json.dumps({"name": "étude", "sources": ["lung_main", "gone"]})),
    ("datasets.json", json.dumps(_SOURCES)),
    _dataset("primary", filters={"sample_type_code": [1, "01"], "driver": [0, "1"]}),
    _dataset("everything", "cancer_type"),
    _dataset("nothing", filters={"slide_type": []}),
    _dataset("quoted", filters={"slide": [SPECIAL_CHARS_SLIDE, "') OR true --", None]}),
    _dataset("unknown_filter", filters={"stain": ["HE"]}),
    _dataset("unknown_label", "Driver"),
    ("datasets/cut_short.json", '{"label_column": "driver", "filters": {'),
    ("datasets/single_quotes.json", "{'label_column': 'driver'}"),
    ("notes.txt", "not a document"),
]

TABLES = {
    "slide_listing": _LISTING,
    "driver_mutations": _DRIVER,
    "other_mutations": _OTHER,
    "wild_type_patients": _WILD_TYPE,
    "slide_scans": _SCANS,
    "slide_files": _FILES,
    "slide_tiles": _TILES,
    "tile_features": _FEATURES,
    "store_files": _STORE,
    "fold_predictions": _PREDICTIONS,
    "extractors": [_extractor("vit_large", 7), _extractor("vit_giant", 3)],
    "mil_models": [
        _model("large_a", "vit_large", 3),
        _model("large_sharp", "vit_large", 5, sharpness=2000.0),
        _model("giant_a", "vit_giant", 2),
    ],
    "project_configs": _CONFIGS,
}
