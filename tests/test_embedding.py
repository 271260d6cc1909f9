from dataclasses import replace

import numpy as np
import pytest

from histomill.functions.numerics import project
from histomill.models.extractors import (
    ExtractorRegistry,
    OnnxNetwork,
    build_pretrained_extractor,
)
from histomill.operators.embedding import embed_tiles, extractor_inputs
from histomill.operators.tiles import bad_tiles, get_valid_tiles
from tests import brute_force
from tests.support import collect_by_key, collect_rows

# Serialised single-node ONNX model, y = Flatten(x), that accepts float tensors of any shape.
FLATTEN_MODEL = (
    b'\x08\x08:*\n\x0f\n\x01x\x12\x01y"\x07Flatten\x12\x01g'
    b"Z\x09\n\x01x\x12\x04\n\x02\x08\x01b\x09\n\x01y\x12\x04\n\x02\x08\x01B\x02\x10\x11"
)


@pytest.mark.parametrize("study", ["shared", "odd"])
@pytest.mark.parametrize(
    ("operator", "slowly"),
    [(extractor_inputs, brute_force.network_input), (embed_tiles, brute_force.embed)],
)
def test_processes_each_valid_tile_once_per_extractor(request, study, operator, slowly):
    tables = request.getfixturevalue(study)
    expected = {
        (extractor.name, *key): slowly(tile, extractor)
        for key, tile in brute_force.good_tiles(
            collect_rows(tables["slide_tiles"])
        ).items()
        for extractor in tables.extractors
    }
    actual = collect_by_key(
        operator(get_valid_tiles(tables["slide_tiles"]), tables.extractors), 4
    )
    brute_force.assert_same_arrays(actual, expected, tolerance=3e-7)


def test_invalid_tiles_have_defect_reason(odd):
    counts = collect_by_key(
        bad_tiles(odd["slide_tiles"]).distinct().groupBy("defect").count()
    )
    assert counts == {"missing": 1, "wrong_length": 2, "bad_size": 2}


@pytest.mark.parametrize(("width", "n_out"), [(4, 3), (32, 8), (147, 48), (1024, 1)])
def test_projection_is_bit_identical_across_row_positions_and_batch_sizes(width, n_out):
    rng = np.random.default_rng(0)
    row = rng.normal(size=(1, width))
    weights = rng.normal(size=(n_out, width))
    results = [
        project(row.repeat(n_rows, axis=0), weights) for n_rows in (1, 7, 193, 1001)
    ]
    assert len(np.unique(np.concatenate(results), axis=0)) == 1


def test_registry_accepts_new_extractors_and_rejects_unknown_names(odd):
    registry = ExtractorRegistry(odd.extractors)
    with pytest.raises(KeyError, match="vit_large"):
        registry["mine"]
    registry.register(
        replace(build_pretrained_extractor("vit_giant", "giant.onnx"), name="mine")
    )
    assert registry["mine"].settings()["num_features"] == 1536
    assert [extractor.name for extractor in registry] == [
        "mine",
        "vit_giant",
        "vit_large",
    ]


def test_onnx_network_receives_preprocessed_input(odd, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "flatten.onnx").write_bytes(FLATTEN_MODEL)
    network = OnnxNetwork(f"file://{tmp_path}/flatten.onnx")
    extractor = replace(odd.extractors["vit_giant"], num_features=27, network=network)
    tiles_df = get_valid_tiles(odd["slide_tiles"])
    expected = collect_by_key(extractor_inputs(tiles_df, [extractor]), 4)
    brute_force.assert_same_arrays(
        collect_by_key(embed_tiles(tiles_df, [extractor]), 4), expected, 1e-5
    )


def test_embedding_dimension_mismatch_fails_job(odd):
    extractor = replace(odd.extractors["vit_large"], num_features=5)
    with pytest.raises(Exception, match="should give 5 values"):
        embed_tiles(get_valid_tiles(odd["slide_tiles"]), [extractor]).collect()
