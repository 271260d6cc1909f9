"""Feature extractors: frozen networks that map tiles to feature vectors, registered by name."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
from pyspark import TaskContext

from histomill.functions.numerics import project, resampling_weights
from histomill.functions.storage import mounted_path, read_bytes

Forward = Callable[[np.ndarray], np.ndarray]


class TileNetwork(Protocol):
    """A network specification that is cheap to serialise and send to tasks.

    Feature stores identify a network by its ``identity`` if present, and otherwise by its class.
    """

    precision: type[np.floating]

    def load(self) -> Forward:
        """Return a function mapping ``(n, 3, px, px)`` to ``(n, width)``. Called once per worker."""


@dataclass(frozen=True)
class DenseNetwork:
    """A single tanh layer over the flattened input."""

    weights: np.ndarray
    bias: np.ndarray
    precision = np.float64

    @property
    def identity(self) -> str:
        digest = hashlib.sha256(self.weights.tobytes() + self.bias.tobytes())
        return f"dense-{digest.hexdigest()[:16]}"

    def load(self) -> Forward:
        return lambda x: np.tanh(
            project(x.reshape(len(x), -1), self.weights) + self.bias
        )


@dataclass(frozen=True)
class OnnxNetwork:
    """A pretrained network in an ONNX file at a path or URI that every executor can read.

    For transformers that output all tokens, the first (the class token) is the feature vector.
    """

    path: str
    providers: tuple[str, ...] = ("CUDAExecutionProvider", "CPUExecutionProvider")
    precision = np.float32

    @property
    def identity(self) -> str:
        return self.path

    def load(self) -> Forward:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        task_context = TaskContext.get()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        providers = [
            name
            for name in self.providers
            if name in onnxruntime.get_available_providers()
        ]
        model = mounted_path(self.path) or read_bytes(self.path)
        session = onnxruntime.InferenceSession(model, options, providers)
        input_name = session.get_inputs()[0].name

        def forward(inputs: np.ndarray) -> np.ndarray:
            output = session.run(None, {input_name: inputs})[0]
            return output[:, 0] if output.ndim == 3 else output

        return forward


@dataclass(frozen=True)
class Extractor:
    """A network with the input size and channel statistics that it was trained on."""

    name: str
    num_features: int
    input_px: int
    norm_mean: Sequence[float]
    norm_std: Sequence[float]
    network: TileNetwork

    def inputs(self, tiles: np.ndarray) -> np.ndarray:
        """Resize and standardise ``(n, px, px, 3)`` RGB bytes into channels-first inputs."""
        tile_px = tiles.shape[1]
        dtype = self.network.precision
        weights = resampling_weights(
            tile_px, self.input_px, start=0, length=tile_px
        ).astype(dtype)
        channels = np.ascontiguousarray(tiles.transpose(0, 3, 1, 2), dtype=dtype)
        # Resampling weights sum to one, so standardising before resizing gives the same result.
        channels -= 255 * np.array(self.norm_mean, dtype)[:, None, None]
        channels /= 255 * np.array(self.norm_std, dtype)[:, None, None]
        resized_rows = channels.reshape(-1, 3 * tile_px, tile_px) @ weights.T
        return weights @ resized_rows.reshape(-1, 3, tile_px, self.input_px)

    def settings(self) -> dict[str, Any]:
        """Return the metadata to store with feature vectors so that they can be reproduced."""
        return {
            "extractor": self.name,
            "num_features": self.num_features,
            "input_px": self.input_px,
            "norm_mean": list(self.norm_mean),
            "norm_std": list(self.norm_std),
            "network": getattr(self.network, "identity", type(self.network).__name__),
        }


class ExtractorRegistry:
    """A registry of a study's extractors. Registered extractors are available to every job."""

    def __init__(self, extractors: Iterable[Extractor] = ()):
        self._by_name = {extractor.name: extractor for extractor in extractors}

    def register(self, extractor: Extractor) -> None:
        """Add an extractor, replacing any existing one with the same name."""
        self._by_name[extractor.name] = extractor

    def __getitem__(self, name: str) -> Extractor:
        if name not in self._by_name:
            raise KeyError(
                f"Unknown extractor {name!r}; registered are {sorted(self._by_name)}"
            )
        return self._by_name[name]

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def __iter__(self) -> Iterator[Extractor]:
        return (self._by_name[name] for name in sorted(self._by_name))


# Feature dimension, input size, and RGB means and standard deviations of the supported vision
# transformers: a ViT-L/14 trained on natural images and a ViT-g/14 trained on pathology tiles.
PRETRAINED_SPECS = {
    "vit_large": (1024, 224, (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)),
    "vit_giant": (
        1536,
        224,
        (0.707223, 0.578729, 0.703617),
        (0.211883, 0.230117, 0.177517),
    ),
}


def build_pretrained_extractor(name: str, onnx_path: str) -> Extractor:
    """Build an extractor from `PRETRAINED_SPECS`, using weights you have exported to ONNX."""
    if name not in PRETRAINED_SPECS:
        raise KeyError(
            f"Unknown pretrained extractor {name!r}; choose from {list(PRETRAINED_SPECS)}"
        )
    return Extractor(name, *PRETRAINED_SPECS[name], OnnxNetwork(onnx_path))
