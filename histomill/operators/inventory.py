"""Parse the raw archive listing and deduplicate it to one file per slide.

Listings contain duplicate lines, and a file may appear in several folders. Deduplication uses
aggregation rather than a window, so heavily duplicated slides are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from histomill.defaults import SOURCE_PRIORITY
from histomill.functions import barcodes
from histomill.functions.sql import pushdown_barrier, decode, named_columns, total
from histomill.operators.joins import Lookup

INVENTORY_COLUMNS = (
    "patient",
    "slide",
    "gcs_path",
    "source_bucket",
    "sample_id",
    "sample_type_code",
    "sample_type",
    "slide_type",
)

# 2^14 entries per sketch: exact below that, and a standard error of 0.8% above.
_SKETCH_BITS = 14

_PATH = barcodes.strip_whitespace("gcs_path")

REJECTION_REASON = f"""
    CASE
        WHEN coalesce({_PATH}, '') = '' THEN 'blank'
        WHEN NOT {barcodes.is_slide_file(_PATH)} THEN 'wrong_suffix'
        WHEN NOT {barcodes.has_barcode(_PATH)} THEN 'no_barcode'
    END
"""


def parse_slide_lines(listing: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to study slide lines and parse ``slide`` and ``barcode``, keeping duplicates."""
    raw_barcode_sql = pushdown_barrier(found=barcodes.extract_barcode("gcs_path"))
    identifiers_sql = pushdown_barrier(
        slide=barcodes.slide_name("gcs_path"), barcode=barcodes.ascii_upper("found")
    )
    passthrough_columns = ["source_bucket", *extra_columns]
    return (
        listing.selectExpr(f"{_PATH} AS gcs_path", *passthrough_columns)
        .where(barcodes.is_slide_file("gcs_path"))
        .selectExpr("*", raw_barcode_sql)
        .where("found != ''")
        .selectExpr("gcs_path", *passthrough_columns, identifiers_sql)
    )


def find_rejected_lines(listing: DataFrame) -> DataFrame:
    """Return the raw lines that are not study slides, each with a rejection ``reason``."""
    return listing.select("*", *named_columns(reason=REJECTION_REASON)).where(
        "reason IS NOT NULL"
    )


def expand_barcodes(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the barcodes from `parse_slide_lines` into the inventory columns."""
    fields = barcodes.parse_barcode_fields("barcode", "gcs_path")
    columns = named_columns(
        **{name: fields.get(name, name) for name in INVENTORY_COLUMNS}
    )
    return lines.select(*columns, *extra_columns)


def slide_inventory(listing: DataFrame) -> DataFrame:
    """Return one parsed row per distinct slide file and source folder."""
    return expand_barcodes(parse_slide_lines(listing).distinct())


def deduplicate_slides(
    listing: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY, **aggregates: str
) -> DataFrame:
    """Keep one row per slide by source priority, breaking ties by smallest path and source bucket.

    `aggregates` adds columns defined as SQL aggregates over all of a slide's lines. Also supports
    streaming, where update mode emits the slides affected by each micro-batch.
    """
    ranks = {source: rank for rank, source in enumerate(priority)}
    rank = decode("source_bucket", ranks, default=str(len(ranks)))
    deduplicated = (
        parse_slide_lines(listing)
        .groupBy("slide", "barcode")
        .agg(
            *named_columns(
                best=f"min(struct({rank} AS rank, gcs_path, source_bucket))",
                **aggregates,
            )
        )
    )
    return expand_barcodes(
        deduplicated.selectExpr("slide", "barcode", "best.*", *aggregates), *aggregates
    )


def find_redundant_copies(
    listing: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Return the files dropped by deduplication, each with the retained copy's path and bucket."""
    files = (
        parse_slide_lines(listing, "size_bytes")
        .groupBy("gcs_path", "source_bucket", "slide")
        .agg(*named_columns(size_bytes="max(size_bytes)"))
    )
    retained_files = deduplicate_slides(listing, priority).selectExpr(
        "slide", "gcs_path AS kept_path", "source_bucket AS kept_bucket"
    )
    return (
        Lookup.of(retained_files, "slide")
        .attach(files)
        .where("gcs_path != kept_path OR source_bucket != kept_bucket")
        .select(
            "gcs_path",
            "source_bucket",
            "slide",
            "size_bytes",
            "kept_path",
            "kept_bucket",
        )
    )


def build_ingestion_report(
    listing: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Count the rejected, duplicate, superseded and retained lines per source folder."""
    line_counts = (
        listing.select(
            "source_bucket", *named_columns(reason=REJECTION_REASON, path=_PATH)
        )
        .selectExpr("source_bucket", "reason", "if(reason IS NULL, path, NULL) AS path")
        .groupBy("source_bucket", "reason", "path")
        .agg(*named_columns(n_rows="count(*)"))
    )
    patient = barcodes.parse_barcode_fields(barcodes.ascii_upper("found"), "path")[
        "patient"
    ]
    source_stats = (
        line_counts.selectExpr(
            "*", pushdown_barrier(found=barcodes.extract_barcode("path"))
        )
        .groupBy("source_bucket", "reason", *named_columns(patient=patient))
        .agg(*named_columns(n_rows="sum(n_rows)", n_files="count(path)"))
        .groupBy("source_bucket")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                n_blank="sum(if(reason = 'blank', n_rows, 0))",
                n_wrong_suffix="sum(if(reason = 'wrong_suffix', n_rows, 0))",
                n_no_barcode="sum(if(reason = 'no_barcode', n_rows, 0))",
                n_repeated="sum(if(reason IS NULL, n_rows - n_files, 0))",
                n_files="sum(n_files)",
                n_patients="count(patient)",
            )
        )
    )
    retained_counts = (
        deduplicate_slides(listing, priority)
        .groupBy("source_bucket")
        .agg(*named_columns(kept="count(*)"))
    )
    return source_stats.join(retained_counts, "source_bucket", "left").selectExpr(
        "source_bucket",
        "n_rows",
        "n_blank",
        "n_wrong_suffix",
        "n_no_barcode",
        "n_repeated",
        "n_files - coalesce(kept, 0) AS n_superseded",
        "coalesce(kept, 0) AS n_kept",
        "n_patients",
    )


def daily_intake(listing: DataFrame) -> DataFrame:
    """Count lines, slide lines and slide bytes per UTC day and folder. Also supports streaming."""
    utc_day = "date_from_unix_date(int(floor(unix_seconds(listed_at) / 86400)))"
    lines = listing.select(
        "*", *named_columns(listed_day=utc_day, is_slide=f"{REJECTION_REASON} IS NULL")
    )
    return lines.groupBy("listed_day", "source_bucket").agg(
        *named_columns(
            n_lines="count(*)",
            n_slide_lines="count_if(is_slide)",
            slide_bytes=total("if(is_slide, size_bytes, NULL)"),
        )
    )


def approximate_counts(listing: DataFrame) -> DataFrame:
    """Estimate distinct slide and patient counts by folder and slide type, with subtotals.

    Only sketches are shuffled. Theta sketches keep the smallest hashes of a set, so estimates
    are unaffected by duplicates or row order.
    """
    sketches = (
        expand_barcodes(parse_slide_lines(listing))
        .groupBy("source_bucket", "slide_type")
        .agg(
            *named_columns(
                slides=f"theta_sketch_agg(slide, {_SKETCH_BITS})",
                patients=f"theta_sketch_agg(patient, {_SKETCH_BITS})",
            )
        )
    )
    return sketches.rollup("source_bucket", "slide_type").agg(
        *named_columns(
            approx_slides=f"theta_sketch_estimate(theta_union_agg(slides, {_SKETCH_BITS}))",
            approx_patients=f"theta_sketch_estimate(theta_union_agg(patients, {_SKETCH_BITS}))",
        )
    )
