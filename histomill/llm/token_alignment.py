"""Token alignment between two vocabularies for cross-tokenizer distillation.

A is a byte-level BPE and B is a SentencePiece model. Both encode the text with a leading space.
Their shared token boundaries split the tokens into *groups*, and within a group every A token is
*linked* to every B token.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns, flatten_binary
from histomill.functions.sql import named_columns
from histomill.llm.bpe import ByteBpe, split_at_whitespace
from histomill.llm.frames import (
    READ_AHEAD_BYTES,
    column,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.merge_path import find_overlaps
from histomill.llm.piece_cache import Encoded, PieceCache
from histomill.llm.sentence_pieces import (
    CACHE_SLOT_BITS,
    SPACE_MARK,
    PieceBpe,
    with_leading_space,
)
from histomill.llm.words import (
    as_strings,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)
from histomill.operators.joins import Lookup
from histomill.sources.files import escape_glob
from histomill.workspace import scratch_folder

GROUPS_TYPE = "array<struct<a_ids: array<int>, b_ids: array<int>>>"
LINKS_TYPE = "array<struct<a_id: int, b_id: int, n_links: long>>"

# In a run of one character, A and B may never share a boundary. If one side of a group has more
# tokens than this, it is pre-aggregated by id to avoid enumerating the full cross product.
_MAX_SMALL_GROUP_TOKENS = 8

# Separator after an id in the text format: within a side, after A, after B, and at the end of a text.
_SEPARATORS = ",", "|", ";", ""

# Rows contain large arrays, so keep row groups small and check their size early.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class _TokenGroups(NamedTuple):
    """One vocabulary's concatenated token ids for a batch of texts, with their group offsets."""

    ids: np.ndarray
    offsets: np.ndarray


def align_tokens(
    docs: DataFrame,
    a_tokenizer: ByteBpe,
    b_tokenizer: PieceBpe,
    text_column: str = "text",
    as_text: bool = False,
) -> DataFrame:
    """Align each text's tokens, adding ``groups``, ``links``, ``n_a``, ``n_b`` and ``n_groups``.

    ``groups`` holds the ids of both sides as `GROUPS_TYPE` or, with `as_text`, in the compact format
    "a1,a2|b1;a3|b2,b3". ``links`` holds the distinct linked id pairs in sorted order, each with its
    link count in the text. No shuffle is needed. Special token names are treated as plain text.

    A text produces no tokens if it is null, empty or contains U+2581, which B cannot represent.
    Texts and groups may have any length. Duplicate rows get identical results, empty input produces
    empty output, and existing columns with the same names as the added ones are replaced.
    """
    a_tokenizer = a_tokenizer.without_added_tokens()
    token_ids = (
        range(max(len(a_tokenizer.byte_lengths), b_tokenizer.n_ids)) if as_text else ()
    )
    id_strings = pa.array(
        [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS],
        pa.string(),
    )
    # Each worker reuses its copy of a broadcast value across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def align_batch(texts: pa.Array) -> Columns:
        a_cache = worker_cache.value.setdefault(
            "a", PieceCache(a_tokenizer.encode, CACHE_SLOT_BITS)
        )
        b_cache = worker_cache.value.setdefault(
            "b", PieceCache(b_tokenizer.encode_words, CACHE_SLOT_BITS)
        )
        texts = pc.if_else(pc.match_substring(texts, SPACE_MARK), "", texts)
        a_tokens = a_cache.encode(*split_at_whitespace(with_leading_space(texts)))
        b_tokens = b_tokenizer.encode(texts, b_cache)
        *sides, text_offsets = _split_aligned_groups(
            a_tokens, a_tokenizer.byte_lengths, b_tokens, b_tokenizer.byte_lengths
        )
        groups = (
            _format_groups(*sides, text_offsets, id_strings)
            if as_text
            else _build_groups_array(sides, text_offsets)
        )
        counts = map(np.diff, (a_tokens[1], b_tokens[1], text_offsets))
        return [*counts, groups, _build_links_array(*sides, text_offsets)]

    groups_type = "string" if as_text else GROUPS_TYPE
    schema = (
        f"n_a long, n_b long, n_groups long, groups {groups_type}, links {LINKS_TYPE}"
    )
    return with_computed_columns(
        docs, sanitise_text(text_column), align_batch, schema, READ_AHEAD_BYTES
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate the ``links`` of all rows into a mapping between the two vocabularies.

    For each (``a_id``, ``b_id``) pair, ``n_docs`` counts the rows that link it, including duplicate
    rows. ``is_best`` flags the highest count per ``a_id``, including ties. The result is empty if
    there are no links.
    """
    pairs = aligned.selectExpr("explode(arrays_zip(links.a_id, links.b_id)) AS pair")
    counts = (
        pairs.select("pair.*")
        .groupBy("a_id", "b_id")
        .agg(*named_columns(n_docs="count(*)"))
    )
    return counts.selectExpr(
        "*", "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with frequency scores based on `count_links` over all rows.

    ``n_links`` is the row's link count, ``n_best`` counts links from an A id to its best match, and
    ``count_sum`` sums the document frequencies of all its links. Rows are written once to the
    shared scratch folder so that no text is encoded twice. They are shuffled without their links;
    drop other wide columns first.

    Rows with null or empty links get zeros. No id column is required. Duplicate rows get identical
    results, empty input produces empty output, and existing columns with the same names as the
    three scores are replaced.
    """
    score_exprs = {
        "n_links": "sum(n_links)",
        "n_best": "sum(if(is_best, n_links, 0))",
        "count_sum": "sum(n_links * n_docs)",
    }
    passthrough = F.struct(
        F.lit(0).alias("links"),
        *map(column, aligned.drop("links", *score_exprs).columns),
    )
    with_row_ids = aligned.select(passthrough, "links", F.monotonically_increasing_id())
    materialised = _materialise_to_parquet(with_row_ids.toDF("row", "links", "number"))

    # Pack both ids into one join key: Spark joins much faster on one long than on two integers.
    join_key = named_columns(pair="shiftleft(bigint(a_id), 32) + b_id")
    count_lookup = Lookup.of(
        count_links(materialised).select(*join_key, "n_docs", "is_best"), "pair"
    )
    links = materialised.selectExpr("number", "inline(links)").select(
        "number", *join_key, "n_links"
    )
    totals = (
        count_lookup.attach(links).groupBy("number").agg(*named_columns(**score_exprs))
    )
    scored = materialised.drop("links").join(
        totals.hint("shuffle_hash"), "number", "left"
    )
    return scored.select(
        "row.*",
        *named_columns(**{name: f"coalesce({name}, 0)" for name in score_exprs}),
    ).drop("links")


def _materialise_to_parquet(df: DataFrame) -> DataFrame:
    path = scratch_folder(df.sparkSession, "token-links")
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _split_aligned_groups(
    a_tokens: Encoded, a_lengths: np.ndarray, b_tokens: Encoded, b_lengths: np.ndarray
) -> tuple[_TokenGroups, _TokenGroups, np.ndarray]:
    """Split both sides into aligned groups, and return them with each text's group offset.

    Both sides share a boundary at the end of every text, so the batch is merged as one sequence.
    """
    (a_ids, a_text_offsets), (b_ids, _) = a_tokens, b_tokens
    overlaps = find_overlaps(a_lengths[a_ids].cumsum(), b_lengths[b_ids].cumsum())
    group_starts = np.flatnonzero(np.diff(overlaps.group, prepend=-1))
    a = _TokenGroups(a_ids, np.append(overlaps.a[group_starts], len(a_ids)))
    b = _TokenGroups(b_ids, np.append(overlaps.b[group_starts], len(b_ids)))
    return a, b, a.offsets.searchsorted(a_text_offsets)


def _build_groups_array(
    sides: list[_TokenGroups], text_offsets: np.ndarray
) -> pa.ListArray:
    id_lists = [pa.ListArray.from_arrays(side.offsets, side.ids) for side in sides]
    groups = pa.StructArray.from_arrays(id_lists, ["a_ids", "b_ids"])
    return pa.ListArray.from_arrays(text_offsets, groups)


def _format_groups(
    a: _TokenGroups, b: _TokenGroups, text_offsets: np.ndarray, id_strings: pa.Array
) -> pa.StringArray:
    """Format groups as text using `id_strings`, a table of every id with each of the `_SEPARATORS`."""
    lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    for side, other_offsets in ((a, b.offsets[:-1]), (b, a.offsets[1:])):
        positions = np.arange(len(side.ids)) + other_offsets.repeat(
            np.diff(side.offsets)
        )
        lookup_indices[positions] = side.ids * len(_SEPARATORS)
    group_offsets = a.offsets + b.offsets
    lookup_indices[a.offsets[1:] + b.offsets[:-1] - 1] += 1
    lookup_indices[group_offsets[1:] - 1] += 2
    lookup_indices[group_offsets[np.unique(text_offsets)[1:]] - 1] += 1
    data, offsets = flatten_binary(id_strings.take(lookup_indices))
    return as_strings(data, offsets[group_offsets[text_offsets]])


def _build_links_array(
    a: _TokenGroups, b: _TokenGroups, text_offsets: np.ndarray
) -> pa.ListArray:
    (a, a_weights), (b, b_weights) = _compact_large_groups(a), _compact_large_groups(b)
    a_group_ids = get_segment_ids(np.diff(a.offsets))
    fanout = np.diff(b.offsets)[a_group_ids]
    a_indices = get_segment_ids(fanout)
    b_indices = b.offsets[a_group_ids][a_indices] + get_segment_positions(fanout)

    id_bits = int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length()
    text_ids = get_segment_ids(np.diff(text_offsets))[a_group_ids]
    keys = ((text_ids << id_bits | a.ids) << id_bits)[a_indices] | b.ids[b_indices]
    distinct_keys, n_links = np.unique(keys, return_counts=True)
    weights = a_weights[a_indices] * b_weights[b_indices]
    weighted_indices = np.flatnonzero(weights > 1)
    np.add.at(
        n_links,
        distinct_keys.searchsorted(keys[weighted_indices]),
        weights[weighted_indices] - 1,
    )

    ids = [
        (distinct_keys >> shift & (1 << id_bits) - 1).astype(np.int32)
        for shift in (id_bits, 0)
    ]
    links = pa.StructArray.from_arrays([*ids, n_links], ["a_id", "b_id", "n_links"])
    offsets = distinct_keys.searchsorted(np.arange(len(text_offsets)) << 2 * id_bits)
    return pa.ListArray.from_arrays(offsets, links)


def _compact_large_groups(side: _TokenGroups) -> tuple[_TokenGroups, np.ndarray]:
    """Deduplicate ids within large groups, returning the groups and each entry's token count."""
    sizes = np.diff(side.offsets)
    weights = np.ones(len(side.ids), np.int64)
    large_groups = np.flatnonzero(sizes > _MAX_SMALL_GROUP_TOKENS)
    token_indices = side.offsets[large_groups].repeat(
        sizes[large_groups]
    ) + get_segment_positions(sizes[large_groups])
    keys = get_segment_ids(sizes[large_groups]) << 32 | side.ids[token_indices]
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    weights[token_indices] = 0
    weights[token_indices[first_indices]] = counts
    keep_mask = weights > 0
    return (
        _TokenGroups(side.ids[keep_mask], lengths_to_offsets(keep_mask)[side.offsets]),
        weights[keep_mask],
    )
