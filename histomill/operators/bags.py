"""Patient bags: all valid vectors from one extractor across a patient's cohort slides."""

from pyspark.sql import DataFrame

from histomill.defaults import BAG_SIZE, SEED
from histomill.functions.sql import named_columns, seeded_hash, total
from histomill.models.extractors import Extractor
from histomill.operators.joins import Lookup
from histomill.operators.tiles import TILE_KEY
from histomill.operators.vectors import count_tiles, deduplicate_vectors, good_vectors
from histomill.workspace import materialise


def compute_bag_sizes(
    cohort: DataFrame, vectors: DataFrame, extractor: Extractor
) -> DataFrame:
    """Return each cohort patient's label, slide counts and tile count; 0 tiles means no bag."""
    tile_counts = count_tiles(
        good_vectors(vectors, [extractor]), ["slide"], n_tiles="true"
    )
    return (
        cohort.join(tile_counts, "slide", "left")
        .groupBy("patient")
        .agg(
            *named_columns(
                y_true="max(driver)",
                n_slides="count(n_tiles)",
                n_slides_missing="count_if(n_tiles IS NULL)",
                n_tiles=total("n_tiles"),
            )
        )
    )


def filter_slides_with_all_extractors(
    cohort: DataFrame, vectors: DataFrame, extractors: list[Extractor]
) -> DataFrame:
    """Keep the cohort slides that have a valid vector from every given extractor."""
    covered_slides = (
        good_vectors(vectors, extractors)
        .groupBy("slide")
        .agg(*named_columns(n_extractors="count(DISTINCT extractor)"))
        .where(f"n_extractors = {len(extractors)}")
    )
    return cohort.join(covered_slides, "slide", "left_semi")


def with_patient_columns(slides: Lookup, patients: DataFrame) -> Lookup:
    """Extend a slide-to-patient lookup with a table derived from it that has one row per patient.

    Both joins' size bounds assume the added columns are no larger than the original slide row.
    """
    patient_lookup = Lookup.at_most(slides.n_bytes, patients, "patient")
    enriched_slides = patient_lookup.attach(
        slides.rows.select("slide", "patient"), "left"
    )
    return Lookup.at_most(2 * slides.n_bytes, enriched_slides, "slide")


def capped_bags(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    bag_size: int = BAG_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Take a seeded uniform sample of `bag_size` tiles per bag, keeping smaller bags in full.

    Sampling uses only the tile keys and yields one cut-off per large bag. Only vectors within the
    cut-off are shuffled, so an oversized bag costs no more than one of `bag_size` tiles.
    """
    tiles = good_vectors(vectors, [extractor])
    slides = Lookup.of(cohort.select("slide", "patient"), "slide")
    sort_key = f"struct({seeded_hash(seed, *TILE_KEY)} AS draw, {', '.join(TILE_KEY)})"
    cut_offs = (
        slides.attach(
            slides.prefilter(tiles).select(*TILE_KEY).distinct(), keys_from=vectors
        )
        .selectExpr("patient", f"{sort_key} AS cut_off")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY patient ORDER BY cut_off) AS place"
        )
        .where(f"place = {int(bag_size)}")
        .drop("place")
    )
    cut_off_lookup = with_patient_columns(slides, materialise(cut_offs))
    is_sampled = f"cut_off IS NULL OR {sort_key} <= cut_off"
    sampled = cut_off_lookup.attach(tiles, keys_from=vectors).where(is_sampled)
    return deduplicate_vectors(sampled, ["slide", "patient"]).select(
        *TILE_KEY, "patient", "features"
    )
