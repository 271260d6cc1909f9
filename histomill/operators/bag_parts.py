"""Prepare patient bags for training by shuffling them once into random parts of bounded size."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import (
    Batches,
    Columns,
    from_matrix,
    flatten_binary,
    map_batches,
    to_matrix,
)
from histomill.functions.sql import literal, named_columns, seeded_hash
from histomill.models.bags import BagNetwork, Bags, Weights
from histomill.models.extractors import Extractor
from histomill.models.optimiser import TrainingSettings
from histomill.operators.bags import with_patient_columns
from histomill.operators.joins import Lookup
from histomill.operators.part_packing import pack_parts
from histomill.operators.softmax import class_probabilities_sql, pool_terms
from histomill.operators.splits import with_folds
from histomill.operators.tiles import TILE_KEY
from histomill.operators.vectors import count_tiles, good_vectors
from histomill.workspace import observe_metrics, temporary_table

NO_FOLD = 0

# Part size when training on whole bags. At realistic feature dimensions, most bags fit in one part.
WHOLE_BAG_PART_BYTES = 8 << 20

# At this expected size, random assignment in practice leaves no part empty, so no bag skips an epoch.
MIN_PART_TILES = 64

# Task startup costs more than a small replica's epoch, so each task runs many replicas. Target
# this many tasks per core, while limiting each task to roughly this many bytes of vectors.
TASKS_PER_CORE = 2
TASK_BYTES = 128 << 20

# Tiles per NumPy call: enough to amortise call overhead, few enough to fit in the CPU cache.
_TILES_PER_CALL = 4096

_SCORED_PART_SCHEMA = "scorer int, patient string, fold int, y_true int, n_tiles long"


class ClassSize(NamedTuple):
    """Patient bag and tile counts for one class in one fold."""

    fold: int
    y_true: int
    n_patients: int
    n_tiles: int


@dataclass(frozen=True)
class BagParts:
    """The tiles of all bags, packed as one row per part, with the metadata needed for training.

    Each row has ``patient``, ``y_true``, ``fold``, ``part``, ``n_parts``, ``n_tiles`` and the
    concatenated float32 ``vectors``, which tasks can read in every epoch without conversion.
    `in_training` is the subset of `rows` used by at least one epoch, in `n_partitions` partitions.
    For mini-batch training it also has each patient's ``replica``, and no replica spans
    partitions. The `checksum` covers all values of all rows and is independent of row order.
    """

    rows: DataFrame
    in_training: DataFrame
    class_sizes: list[ClassSize]
    n_split_bags: int
    n_partitions: int
    checksum: int | None

    @property
    def n_patients(self) -> int:
        """The number of bags."""
        return sum(size.n_patients for size in self.class_sizes)

    @property
    def n_driver(self) -> int:
        """The number of bags with the label 1."""
        return sum(size.n_patients for size in self.class_sizes if size.y_true == 1)

    @property
    def n_tiles(self) -> int:
        """The number of vectors in all bags."""
        return sum(size.n_tiles for size in self.class_sizes)


class Scorer(NamedTuple):
    """A network, its weights and the folds to score with it."""

    network: BagNetwork
    weights: Weights
    folds: Sequence[int]


def build_bag_parts(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    settings: TrainingSettings,
    folds: int | None = None,
) -> DataFrame:
    """Build the rows of `BagParts` with a single shuffle of the cohort's vectors.

    Each bag is randomly split into one part per multiple of the bag size, so a part is both an
    unbiased sample of its bag and a bounded unit of work. All valid vectors are kept and invalid
    ones are ignored. If the slide lookup is too large to broadcast, the join adds one more
    shuffle, before which vectors of non-cohort slides are filtered out.
    """
    extractor_vectors = vectors.where(f"extractor = {literal(extractor.name)}")
    valid_vectors = good_vectors(extractor_vectors, [extractor])
    tile_counts = cohort.join(
        count_tiles(valid_vectors, ["slide"], n_tiles="true"), "slide", "left"
    )
    slides = Lookup.of(
        tile_counts.select("slide", "patient", "driver", "n_tiles"), "slide"
    )
    vector_bytes = 4 * extractor.num_features
    part_size = max(
        settings.bag_size or WHOLE_BAG_PART_BYTES // vector_bytes, MIN_PART_TILES
    )
    patient_lookup = with_patient_columns(
        slides, _build_patient_metadata(slides.rows, part_size, folds, settings.seed)
    )
    candidates = (
        valid_vectors
        if patient_lookup.fits_in_memory
        else slides.prefilter(valid_vectors)
    )
    return pack_parts(
        patient_lookup.attach(candidates, keys_from=extractor_vectors)
        .selectExpr("*", f"{seeded_hash(settings.seed, *TILE_KEY)} AS draw")
        .selectExpr("*", "pmod(draw, n_parts) AS part")
    )


@contextmanager
def stored_bag_parts(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    settings: TrainingSettings,
    folds: int | None = None,
) -> Iterator[BagParts]:
    """Store `build_bag_parts` output in a temporary table and cache the training parts until exit.

    Partitions lost with an executor are re-read from the table, without repeating the shuffle.
    """
    parts = build_bag_parts(cohort, vectors, extractor, settings, folds)
    parts, observation = observe_metrics(
        parts, checksum=f"bit_xor(xxhash64({', '.join(parts.columns)}))"
    )
    with temporary_table(parts) as rows:
        training_rows = rows.where(
            f"part < {settings.epochs}" if settings.bag_size else "true"
        )
        stored_parts = _summarise_parts(
            rows, training_rows, observation.get["checksum"]
        )
        if settings.patients_per_step:
            stored_parts = _assign_replicas(
                stored_parts,
                _count_replicas(cohort, settings),
                extractor,
                settings.seed,
            )
        stored_parts.in_training.persist()
        try:
            yield stored_parts
        finally:
            stored_parts.in_training.unpersist()


def pool_branches(rows: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Pool the terms over the whole bag for each ``scorer`` index, patient and ``branch``."""

    def pool_parts(batches: Batches) -> Iterator[Columns]:
        for *metadata, logits, means in _score_parts(batches, scorers):
            yield *metadata, from_matrix(logits), from_matrix(means)

    schema = f"{_SCORED_PART_SCHEMA}, logits array<double>, means array<double>"
    if any(scorer.network.n_landmarks for scorer in scorers):
        rows = Lookup.of(_pool_bag_landmarks(rows, scorers), "patient").attach(rows)
    terms = (
        map_batches(rows, pool_parts, schema)
        .selectExpr("*", "posexplode(logits) AS (branch, logit)")
        .selectExpr("*", "means[branch] AS value")
    )
    return pool_terms(terms, ["scorer", "patient", "y_true", "fold", "branch"])


def predict_bag_probabilities(rows: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return bag ``log_odds`` and class probabilities per ``scorer`` and patient in its folds."""
    return (
        pool_branches(rows, scorers)
        .groupBy("scorer", "patient", "fold", "y_true")
        .agg(
            *named_columns(
                n_tiles="max(n_tiles)",
                log_odds="sum(value)",
                **class_probabilities_sql("sum(value)"),
            )
        )
    )


def predict_stored_bags(parts: BagParts, scorers: Sequence[Scorer]) -> DataFrame:
    """Score stored parts as in `predict_bag_probabilities`. Single-part bags need no shuffle."""

    def score_bags(batches: Batches) -> Iterator[Columns]:
        for *metadata, _, means in _score_parts(batches, scorers):
            yield *metadata, means.sum(axis=1)

    single_part_bags = parts.rows.where("n_parts = 1")
    schema = f"{_SCORED_PART_SCHEMA}, log_odds double"
    scores = map_batches(single_part_bags, score_bags, schema).select(
        "*", *named_columns(**class_probabilities_sql("log_odds"))
    )
    if not parts.n_split_bags:
        return scores
    return scores.unionByName(
        predict_bag_probabilities(parts.rows.where("n_parts > 1"), scorers)
    )


class PartBatch:
    """A task-local NumPy view of an Arrow batch of parts."""

    def __init__(self, batch: pa.RecordBatch):
        self.folds = batch["fold"].to_numpy()
        self.labels = batch["y_true"].to_numpy()
        self.sizes = batch["n_tiles"].to_numpy()
        data, _ = flatten_binary(batch["vectors"])
        self.vectors = data.view("<f4").reshape(self.sizes.sum(), -1)

    def cap(self, bag_size: int, turns: np.ndarray) -> None:
        """Limit each part to `bag_size` tiles, using a circular window advanced by `turns`."""
        if self.sizes.max() <= bag_size:
            return
        starts = self.sizes.cumsum() - self.sizes + turns * bag_size
        offsets = np.arange(len(self.vectors)) - starts.repeat(self.sizes)
        self.vectors = self.vectors[offsets % self.sizes.repeat(self.sizes) < bag_size]
        self.sizes = np.minimum(self.sizes, bag_size)

    def bags(self, mask: np.ndarray, class_weights: np.ndarray | None = None) -> Bags:
        """Return the parts selected by `mask` in float64, each with its class's loss weight."""
        vectors = self.vectors.compress(mask.repeat(self.sizes), axis=0).astype(
            np.float64
        )
        labels = self.labels[mask]
        loss_weights = None if class_weights is None else class_weights[labels]
        return Bags(vectors, self.sizes[mask], labels, loss_weights)


def slice_batches(batches: Batches) -> Batches:
    """Slice batches of parts so that each holds only a few thousand tiles."""
    for batch in batches:
        chunk_ids = batch["n_tiles"].to_numpy().cumsum() // _TILES_PER_CALL
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, length in zip(starts.tolist(), lengths.tolist()):
            yield batch.slice(start, length)


def _score_parts(batches: Batches, scorers: Sequence[Scorer]) -> Iterator[Columns]:
    """Yield the `_SCORED_PART_SCHEMA` columns and matrices of per-part pooled logits and means."""
    scorer_groups = defaultdict(list)
    for index, scorer in enumerate(scorers):
        scorer_groups[tuple(scorer.folds), scorer.network.n_branches].append(index)
    for batch in slice_batches(batches):
        parts = PartBatch(batch)
        keys = batch.select(["patient", "fold", "y_true", "n_tiles"])
        for (folds, _), indexes in scorer_groups.items():
            if not (fold_mask := np.isin(parts.folds, folds)).any():
                continue
            bags, pooled = parts.bags(fold_mask), []
            for index in indexes:
                network, weights, _ = scorers[index]
                if network.n_landmarks and "landmarks" in batch.column_names:
                    bags = replace(
                        bags, landmarks=_get_landmarks(batch, fold_mask, index)
                    )
                pooled.append(bags.pool(*network.forward(weights, bags)[:2]))
            metadata = keys.take(np.tile(np.flatnonzero(fold_mask), len(indexes)))
            yield np.int32(indexes).repeat(
                fold_mask.sum()
            ), *metadata.columns, *np.hstack(pooled)


def _pool_bag_landmarks(rows: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Pool each scorer's ``landmarks`` across all parts of each patient's bag."""

    def compute_landmark_terms(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            parts = PartBatch(batch)
            for index, (network, weights, folds) in enumerate(scorers):
                if (
                    network.n_landmarks
                    and (fold_mask := np.isin(parts.folds, folds)).any()
                ):
                    logits, means = network.landmark_terms(
                        weights, parts.bags(fold_mask)
                    )
                    part_indexes, landmark_indexes = np.indices(logits.shape).reshape(
                        2, -1
                    )
                    metadata = (
                        batch.select(["patient", "n_tiles"])
                        .filter(fold_mask)
                        .take(part_indexes)
                    )
                    terms = logits.ravel(), from_matrix(means.reshape(logits.size, -1))
                    yield *metadata.columns, np.full(
                        logits.size, index
                    ), landmark_indexes, *terms

    schema = """
        patient string, n_tiles int, scorer long, landmark long, logit double, value array<double>
    """
    pooled = pool_terms(
        map_batches(rows, compute_landmark_terms, schema),
        ["patient", "scorer", "landmark"],
    )
    sorted_landmarks = "sort_array(collect_list(struct(scorer, landmark, value)))"
    return pooled.groupBy("patient").agg(*named_columns(landmarks=sorted_landmarks))


def _get_landmarks(
    batch: pa.RecordBatch, mask: np.ndarray, scorer_index: int
) -> np.ndarray:
    entries = batch["landmarks"].filter(mask).flatten()
    values = to_matrix(
        entries.field("value").filter(
            entries.field("scorer").to_numpy() == scorer_index
        )
    )
    return values.reshape(mask.sum(), -1, values.shape[1])


def _build_patient_metadata(
    slides: DataFrame, part_size: int, folds: int | None, seed: int
) -> DataFrame:
    """Return the label, part count and fold of every cohort patient, with or without a bag."""
    patients = slides.groupBy("patient").agg(
        *named_columns(
            y_true="max(driver)", n_parts=f"greatest(sum(n_tiles) DIV {part_size}, 1)"
        )
    )
    if folds is None:
        return patients.selectExpr("*", f"{NO_FOLD} AS fold")
    return with_folds(patients, folds, seed)


def _count_replicas(cohort: DataFrame, settings: TrainingSettings) -> int:
    """Derive the replica count from the cohort size, independent of cluster and held-out bags."""
    patients_per_replica = max(settings.patients_per_task, settings.patients_per_step)
    return max(
        math.ceil(cohort.select("patient").distinct().count() / patients_per_replica), 1
    )


def _assign_replicas(
    parts: BagParts, n_replicas: int, extractor: Extractor, seed: int
) -> BagParts:
    """Assign patients to replicas and replicas to partitions. Only the former affects results."""
    tasks_per_wave = (
        TASKS_PER_CORE * parts.rows.sparkSession.sparkContext.defaultParallelism
    )
    n_waves = 1 + 4 * extractor.num_features * parts.n_tiles // (
        tasks_per_wave * TASK_BYTES
    )
    n_tasks = min(n_waves * tasks_per_wave, n_replicas)
    patient_hash = seeded_hash(seed, "'task'", "patient")
    rows = parts.in_training.select(
        "*", *named_columns(replica=f"int(pmod({patient_hash}, {n_replicas}))")
    )
    rows = rows.repartitionById(n_tasks, F.expr(f"replica % {n_tasks}"))
    return replace(parts, in_training=rows, n_partitions=n_tasks)


def _summarise_parts(
    rows: DataFrame, training_rows: DataFrame, checksum: int | None
) -> BagParts:
    class_stats = (
        rows.selectExpr("*", "spark_partition_id() AS partition_id")
        .groupBy("fold", "y_true")
        .agg(
            *named_columns(
                n_patients="count(DISTINCT patient)",
                n_tiles="sum(n_tiles)",
                n_entire="count_if(n_parts = 1)",
                last_partition="max(partition_id)",
            )
        )
        .collect()
    )
    return BagParts(
        rows,
        training_rows,
        [ClassSize(*row[:4]) for row in class_stats],
        n_split_bags=sum(row.n_patients - row.n_entire for row in class_stats),
        n_partitions=max((row.last_partition + 1 for row in class_stats), default=0),
        checksum=checksum,
    )
