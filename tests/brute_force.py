"""Brute-force, in-memory reference implementations of the tile and model computations."""

from collections import defaultdict
from fractions import Fraction

import numpy as np

Tiles = dict[tuple[str, int, int], np.ndarray]


def good_tiles(rows) -> Tiles:
    return {
        (slide, x, y): np.frombuffer(pixels, np.uint8).reshape(tile_px, tile_px, 3)
        for slide, x, y, tile_px, pixels in rows
        if tile_px > 0 and pixels is not None and len(pixels) == 3 * tile_px * tile_px
    }


def slide_pixels(tiles: Tiles) -> dict[str, np.ndarray]:
    pixels = defaultdict(list)
    for (slide, _, _), tile in tiles.items():
        pixels[slide].append(tile.reshape(-1, 3))
    return {slide: np.concatenate(parts) for slide, parts in pixels.items()}


def to_greyscale(pixels: np.ndarray) -> np.ndarray:
    return pixels.astype(int) @ [299, 587, 114] // 1000


def otsu_threshold(pixels: np.ndarray) -> int | None:
    levels = to_greyscale(pixels)

    def between_class_variance(level: int) -> Fraction:
        dark = levels[levels <= level].tolist()
        light = levels[levels > level].tolist()
        mean_diff = Fraction(sum(dark), len(dark)) - Fraction(sum(light), len(light))
        return len(dark) * len(light) * mean_diff**2

    return max(
        sorted(set(levels.tolist()))[:-1], key=between_class_variance, default=None
    )


def tissue_keys(tiles: Tiles) -> set:
    thresholds = {
        slide: otsu_threshold(pixels) for slide, pixels in slide_pixels(tiles).items()
    }
    return {
        key
        for key, tile in tiles.items()
        if thresholds[key[0]] is not None
        and (to_greyscale(tile) <= thresholds[key[0]]).mean() >= 0.5
    }


def optical_density(pixels: np.ndarray) -> np.ndarray:
    return -np.log((pixels.reshape(-1, 3) + 1.0) / 256)


def macenko_fit(pixels: np.ndarray) -> tuple[int, np.ndarray | None, np.ndarray | None]:
    densities = optical_density(pixels)
    stained = densities[(densities >= 0.15).all(axis=1)]
    if len(stained) < 100:
        return len(stained), None, None
    eigvals, eigvecs = np.linalg.eigh(np.cov(stained.T))
    if eigvals[1] < 1e-9:
        return len(stained), None, None
    points = stained @ eigvecs[:, 2] + 1j * (stained @ eigvecs[:, 1])
    angle_bounds = np.percentile(np.angle(points / points.mean()), [1, 99]) + np.angle(
        points.mean()
    )
    if np.isclose(*angle_bounds, rtol=0, atol=1e-12):
        return len(stained), None, None
    vectors = [
        np.cos(angle) * eigvecs[:, 2] + np.sin(angle) * eigvecs[:, 1]
        for angle in angle_bounds
    ]
    stains = np.array(sorted(vectors, key=lambda vector: -vector[0]))
    max_conc = np.percentile(np.linalg.lstsq(stains.T, densities.T)[0], 99, axis=1)
    return (
        (len(stained), stains, max_conc)
        if max_conc.min() > 0
        else (len(stained), None, None)
    )


def macenko(tiles: Tiles) -> Tiles:
    fits = {slide: macenko_fit(pixels) for slide, pixels in slide_pixels(tiles).items()}
    target = np.array([[0.5626, 0.7201, 0.4062], [0.2159, 0.8012, 0.5581]])
    normalised = dict(tiles)
    for key, tile in tiles.items():
        _, stains, max_conc = fits[key[0]]
        if stains is not None:
            conc = (
                np.linalg.lstsq(stains.T, optical_density(tile).T)[0].T
                * [1.9705, 1.0308]
                / max_conc
            )
            normalised[key] = _bytes(256 * np.exp(-conc @ target) - 1).reshape(
                tile.shape
            )
    return normalised


def reinhard(tiles: Tiles) -> Tiles:
    rgb_to_lms = np.array(
        [[0.3811, 0.5783, 0.0402], [0.1967, 0.7244, 0.0782], [0.0241, 0.1288, 0.8444]]
    )
    lms_to_lab = np.diag([3**-0.5, 6**-0.5, 2**-0.5]) @ [
        [1, 1, 1],
        [1, 1, -2],
        [1, -1, 0],
    ]

    def to_lab(pixels: np.ndarray) -> np.ndarray:
        return np.log10((pixels + 1.0) @ rgb_to_lms.T) @ lms_to_lab.T

    lab_by_slide = {
        slide: to_lab(pixels) for slide, pixels in slide_pixels(tiles).items()
    }
    normalised = {}
    for key, tile in tiles.items():
        slide_lab = lab_by_slide[key[0]]
        std_pairs = zip([0.23, 0.045, 0.014], slide_lab.std(axis=0))
        scales = [
            target_std / std if std >= 1e-5 else 1 for target_std, std in std_pairs
        ]
        lab = (to_lab(tile) - slide_lab.mean(axis=0)) * scales + [3.84, -0.04, 0.015]
        normalised[key] = _bytes(
            10 ** (lab @ np.linalg.inv(lms_to_lab).T) @ np.linalg.inv(rgb_to_lms).T - 1
        )
    return normalised


NORMALISERS = {"macenko": macenko, "reinhard": reinhard, "none": dict}


def network_input(tile: np.ndarray, extractor) -> np.ndarray:
    tile_px = len(tile)
    scale = len(tile) / extractor.input_px
    weights = np.array(
        [
            [
                max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(scale, 1))
                for j in range(tile_px)
            ]
            for i in range(extractor.input_px)
        ]
    )
    weights /= weights.sum(axis=1, keepdims=True)
    channels = [
        (weights @ tile[:, :, channel] @ weights.T / 255 - mean) / std
        for channel, (mean, std) in enumerate(
            zip(extractor.norm_mean, extractor.norm_std)
        )
    ]
    return np.ravel(channels)


def embed(tile: np.ndarray, extractor) -> np.ndarray:
    network = extractor.network
    return np.tanh(network.weights @ network_input(tile, extractor) + network.bias)


def extract(rows, slides: set[str], extractor, normaliser: str) -> dict:
    tiles = {key: tile for key, tile in good_tiles(rows).items() if key[0] in slides}
    normalised = NORMALISERS[normaliser](tiles)
    return {key: embed(normalised[key], extractor) for key in tissue_keys(tiles)}


def patient_bags(cohort_rows, vector_rows, extractor) -> dict[str, tuple[int, dict]]:
    """Return each patient's label and valid feature vectors, with the vectors keyed by tile."""
    patient_by_slide = {
        slide: (patient, label) for slide, patient, _, label in cohort_rows
    }
    bags = {}
    for slide, name, x, y, values in vector_rows:
        vector = np.array(values or [], dtype=float)
        is_valid = len(vector) == extractor.num_features and np.isfinite(vector).all()
        if slide in patient_by_slide and name == extractor.name and is_valid:
            patient, label = patient_by_slide[slide]
            bags.setdefault(patient, (label, {}))[1][slide, x, y] = vector
    return bags


def class_probabilities(weights: dict, vectors: np.ndarray) -> np.ndarray:
    """Return a bag's class probabilities. Accepts complex weights for `complex_step_gradient`."""
    logits = (
        np.tanh(vectors @ weights["attn_v"].T + weights["attn_b"]) @ weights["attn_w"]
    )
    return _softmax(
        weights["head_w"] @ (_softmax(logits) @ vectors) + weights["head_b"]
    )


def weighted_loss(weights: dict, bags: dict):
    losses = defaultdict(list)
    for label, tiles in bags.values():
        losses[label].append(
            -np.log(class_probabilities(weights, np.array([*tiles.values()]))[label])
        )
    return np.mean([np.mean(class_losses) for class_losses in losses.values()])


def complex_step_gradient(weights: dict, bags: dict) -> dict:
    """Compute the loss gradient to machine precision, independently of backpropagation."""
    gradient = {name: np.zeros(values.shape) for name, values in weights.items()}
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            perturbed = values.astype(complex)
            perturbed[index] += 1e-30j
            gradient[name][index] = (
                weighted_loss(weights | {name: perturbed}, bags).imag / 1e-30
            )
    return gradient


def fine_tune(
    weights: dict, bags: dict, learning_rates: list[float]
) -> tuple[list[float], dict]:
    weights = dict(weights)
    first_moment = defaultdict(float)
    second_moment = defaultdict(float)
    losses = [weighted_loss(weights, bags)]
    for step, lr in enumerate(learning_rates, 1):
        for name, grad in complex_step_gradient(weights, bags).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            m_hat = first_moment[name] / (1 - 0.9**step)
            v_hat = second_moment[name] / (1 - 0.99**step)
            weights[name] = weights[name] * (1 - lr * 1e-5) - lr * m_hat / (
                v_hat**0.5 + 1e-5
            )
        losses.append(weighted_loss(weights, bags))
    return losses, weights


def auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def assert_same_arrays(actual: dict, expected: dict, tolerance: float = 1e-6) -> None:
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        np.testing.assert_allclose(
            actual[key], values, rtol=0, atol=tolerance, err_msg=str(key)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.real.max())
    return weights / weights.sum()


def _bytes(values: np.ndarray) -> np.ndarray:
    return np.round(values).clip(0, 255).astype(np.uint8)
