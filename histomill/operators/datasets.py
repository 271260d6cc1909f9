"""Match a study's slides against all of its configured sources and datasets in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from histomill.functions import barcodes
from histomill.functions.sql import decode, literal, literals, named_columns
from histomill.sources.configs import Dataset, SlideSource

_MEMBERSHIPS_TYPE = (
    "array<struct<dataset string, label_value string, class_name string>>"
)
_SOURCE_LINES_TYPE = """array<struct<
    source_name string, slides_dir string, roi_dir string, tiles_dir string, records_dir string,
    active boolean, n_files long
>>"""


def build_filter_sql(filters: dict[str, list[str]]) -> str:
    """Build a SQL predicate requiring each column, cast to string, to have an allowed value."""
    predicates = [
        f"string({column}) IN ({literals(values)})" if values else "false"
        for column, values in filters.items()
    ]
    return " AND ".join(predicates) or "true"


def select_dataset_slides(
    annotations: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return one row per dataset and slide matching its filters, with label and class name."""
    memberships = []
    for dataset in datasets:
        label = f"string({dataset.label_column})"
        membership_struct = f"struct({literal(dataset.name)}, {label}, {decode(label, dataset.class_names)})"
        memberships.append(
            f"if({build_filter_sql(dataset.filters)}, {membership_struct}, NULL)"
        )
    memberships_sql = (
        f"inline(CAST(array({', '.join(memberships)}) AS {_MEMBERSHIPS_TYPE}))"
    )
    return (
        annotations.selectExpr("slide", "patient", memberships_sql)
        .where("dataset IS NOT NULL")
        .select("dataset", "slide", "patient", "label_value", "class_name")
    )


def filter_lines_by_source(
    listing: DataFrame, sources: Sequence[SlideSource]
) -> DataFrame:
    """Filter the listing to paths under any source's slide directory, at any depth."""
    predicates = [
        _is_under_source_sql(barcodes.strip_whitespace("gcs_path"), source)
        for source in sources
    ]
    return listing.where(" OR ".join(predicates) or "false")


def count_source_files(listing: DataFrame, sources: Sequence[SlideSource]) -> DataFrame:
    """Return one row per source with its distinct slide file count, including subdirectories."""
    source_structs = []
    for source in sources:
        source_fields = [
            source.name,
            source.slides,
            source.roi,
            source.tiles,
            source.records,
        ]
        n_files = f"count_if({_is_under_source_sql('path', source)})"
        source_structs.append(
            f"struct({literals(source_fields)}, {source.active}, {n_files})"
        )
    return (
        listing.select(*named_columns(path=barcodes.strip_whitespace("gcs_path")))
        .where(barcodes.is_slide_file("path"))
        .distinct()
        .agg(
            *named_columns(
                lines=f"CAST(array({', '.join(source_structs)}) AS {_SOURCE_LINES_TYPE})"
            )
        )
        .selectExpr("inline(lines)")
    )


def _is_under_source_sql(path: str, source: SlideSource) -> str:
    prefix = None if source.slides is None else source.slides.rstrip("/") + "/"
    return f"startswith({path}, {literal(prefix)})"
