"""Store a tokenised corpus as Arrow files of fixed-length sequences that a trainer can memory-map.

A folder contains Arrow IPC files (record batches with a footer that indexes them) and
``manifest.parquet``, which lists the files in order. Documents are packed contiguously across rows:

    input_ids         fixed_size_list<uint16 or uint32>
    attention_mask    fixed_size_list<bool>, false only for padding at the end of a file
    doc_ids           list<int64>, the documents that start in this sequence
    doc_starts        list<int32>, their start offsets within the sequence

No document spans two files. The manifest is written last and readers use only the files it lists,
so failed or duplicate task attempts do not affect the result.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.functions.arrow import Batches, Columns, map_batches, unflatten_binary
from histomill.functions.storage import mounted_path, open_storage
from histomill.llm.frames import iter_bounded_slices, column, sanitise_text
from histomill.llm.id_ranges import repartition_by_id_range
from histomill.llm.piece_cache import Encoded
from histomill.llm.text_encoder import TextEncoder, WordEncoder
from histomill.llm.words import lengths_to_offsets
from histomill.sources.files import Folder

MANIFEST = "manifest.parquet"
_FILE_METADATA_SCHEMA = (
    "part int, file string, n_tokens long, n_sequences long, batch_sequences int"
)
_MANIFEST_SCHEMA = f"{_FILE_METADATA_SCHEMA}, first_token long, first_sequence long"


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings: end-of-document id, padding id, sequence length and batch size."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.end_id, self.pad_id) < 0
            or min(self.sequence_length, self.batch_sequences) < 1
        ):
            raise ValueError(
                "Ids must not be negative, and sequences and batches not empty"
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: SequenceLayout,
    drops_white_space: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    input_bytes_per_file: int = 32 << 20,
) -> DataFrame:
    """Encode each text in full, append the end id, and write in ascending order of document id.

    Texts are read once and shuffled once into id ranges with a stored size of about
    `input_bytes_per_file`. Each task then encodes and writes one file, a batch at a time. Set
    `drops_white_space` if the tokenizer treats whitespace only as a separator, to use the much
    faster `WordEncoder`. Returns the manifest.

    A null or empty text produces only the end id, and a long text spans as many sequences as
    needed. Null ids sort first. Rows with the same id are all written, ordered within a file by a
    hash of the text. Empty input produces an empty manifest, and other columns are ignored. Raises
    `FileExistsError` if the folder already has a manifest.
    """
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_type = WordEncoder if drops_white_space else TextEncoder
    vocabulary = encoder_type(spec).tokenizer.get_vocab()
    max_id = max(*vocabulary.values(), layout.end_id, layout.pad_id)
    id_type = np.uint16 if max_id < 1 << 16 else np.uint32
    target = Folder(docs.sparkSession, folder)
    location = target.path
    if target.exists(MANIFEST):
        raise FileExistsError(f"{target / MANIFEST} already exists")
    # Each worker reuses its copy of a broadcast value across tasks, so cache the encoder there.
    worker_cache = docs.sparkSession.sparkContext.broadcast({"spec": spec})

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in iter_bounded_slices(batch)
        )
        if (first_slice := next(slices, None)) is not None:
            cache = worker_cache.value
            if "encode" not in cache:
                cache["encode"] = encoder_type(cache["spec"]).encode
            encode = cache["encode"]
            encoded = (
                (s["doc_id"], encode(s["text"]))
                for s in itertools.chain([first_slice], slices)
            )
            metadata = _write_file(location, _pack_sequences(encoded, layout, id_type))
            yield [[value] for value in (*metadata, layout.batch_sequences)]

    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
    )
    partitioned = repartition_by_id_range(texts, input_bytes_per_file)
    ordered = partitioned.sortWithinPartitions("doc_id", F.xxhash64("text"))
    # This window covers only one row per task.
    cumulative_window = "OVER (PARTITION BY batch_sequences ORDER BY part)"
    map_batches(ordered, write_partition, _FILE_METADATA_SCHEMA).selectExpr(
        "*",
        f"sum(n_tokens) {cumulative_window} - n_tokens AS first_token",
        f"sum(n_sequences) {cumulative_window} - n_sequences AS first_sequence",
    ).write.parquet(target / MANIFEST)
    return target.read_parquet([MANIFEST], _MANIFEST_SCHEMA)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start`` (the global token offset) and ``ids``.

    The ids include the end id but no padding. With `as_bytes`, they are returned as one binary
    value of little-endian unsigned 32-bit integers instead of an array.
    """
    source = Folder(spark, folder)
    manifest = source.read_parquet([MANIFEST], _MANIFEST_SCHEMA)
    location = source.path

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_offset = entry["first_token"]
            for doc_ids, (ids, offsets) in _unpack_documents(
                _open_file(f"{location}/{entry['file']}")
            ):
                if as_bytes:
                    doc_tokens = unflatten_binary(ids.astype("<u4"), 4 * offsets)
                else:
                    doc_tokens = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int64)
                    )
                yield doc_ids, token_offset + offsets[:-1], doc_tokens
                token_offset += len(ids)

    files = manifest.repartition(max(manifest.count(), 1))
    ids_type = "binary" if as_bytes else "array<long>"
    return map_batches(
        files, read_partition, f"doc_id long, start long, ids {ids_type}"
    )


class TokenSequences:
    """Random access to a folder's sequences from one process, such as a trainer's data loader."""

    def __init__(self, folder: str):
        storage, path = open_storage(f"{folder}/{MANIFEST}")
        manifest = pq.read_table(path, filesystem=storage).sort_by("part")
        self._locations = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._batch_sequences = manifest["batch_sequences"].to_pylist()
        self._readers: dict[int, pa.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, as zero-copy views for mounted files."""
        index = range(len(self))[index]
        file_index = int(self._firsts.searchsorted(index, side="right")) - 1
        if file_index not in self._readers:
            self._readers[file_index] = _open_file(self._locations[file_index])
        batch_index, row = divmod(
            index - int(self._firsts[file_index]), self._batch_sequences[file_index]
        )
        batch = self._readers[file_index].get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, Encoded]], layout: SequenceLayout, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Concatenate documents and split them into batches of sequences, padding the final sequence."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for new_doc_ids, (new_ids, offsets) in encoded:
        starts = np.append(
            starts, len(ids) + offsets[:-1] + np.arange(len(new_doc_ids))
        )
        ids = np.append(
            ids, np.insert(new_ids.astype(id_type), offsets[1:], layout.end_id)
        )
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= tokens_per_batch:
            n_docs = starts.searchsorted(tokens_per_batch)
            yield _to_record_batch(
                ids[:tokens_per_batch], doc_ids[:n_docs], starts[:n_docs], layout
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - tokens_per_batch
    if len(ids):
        yield _to_record_batch(ids, doc_ids, starts, layout)


def _to_record_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, layout: SequenceLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding, constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    doc_offsets = starts.searchsorted(np.arange(0, len(padded) + 1, length)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                doc_offsets, (starts % length).astype(np.int32)
            ),
        }
    )


def _write_file(
    location: str, batches: Iterator[pa.RecordBatch]
) -> tuple[int, str, int, int]:
    """Write the batches to a file whose name is unique to this task attempt.

    Returns the first four fields of `_FILE_METADATA_SCHEMA`.
    """
    partition_id = TaskContext.get().partitionId()
    first_batch = next(batches)
    filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.arrow"
    n_tokens = 0
    n_sequences = 0
    storage, path = open_storage(location)
    storage.create_dir(path)
    with (
        storage.open_output_stream(f"{path}/{filename}") as stream,
        pa.ipc.new_file(stream, first_batch.schema) as writer,
    ):
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += len(batch)
    return partition_id, filename, n_tokens, n_sequences


def _open_file(location: str) -> pa.RecordBatchFileReader:
    if path := mounted_path(location):
        return pa.ipc.open_file(pa.memory_map(path))
    storage, path = open_storage(location)
    return pa.ipc.open_file(storage.open_input_file(path))


def _unpack_documents(
    reader: pa.RecordBatchFileReader,
) -> Iterator[tuple[pa.Array, Encoded]]:
    """Yield a file's documents, buffering the last one in each batch until the next document starts."""
    pending_chunks = []
    n_pending = 0
    pending_doc_ids = pa.array([], pa.int64())
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        sequences = batch["input_ids"]
        doc_starts = batch["doc_starts"]
        ids = sequences.flatten().to_numpy()[
            : batch["attention_mask"].flatten().true_count
        ]
        row_indices = pc.list_parent_indices(doc_starts).to_numpy()
        starts = (
            n_pending
            + row_indices * sequences.type.list_size
            + doc_starts.flatten().to_numpy()
        )
        pending_chunks.append(ids)
        n_pending += len(ids)
        if len(starts):
            ids = np.concatenate(pending_chunks)
            offsets = np.pad(starts, (len(pending_doc_ids), 0))
            doc_ids = pa.concat_arrays([pending_doc_ids, batch["doc_ids"].flatten()])
            yield doc_ids[:-1], (ids[: starts[-1]], offsets)
            pending_chunks = [ids[starts[-1] :]]
            n_pending = n_pending - starts[-1]
            pending_doc_ids = doc_ids[-1:]
    yield pending_doc_ids, (np.concatenate(pending_chunks), np.array([0, n_pending]))
