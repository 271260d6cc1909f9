"""Streaming jobs over the slide archive listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from histomill.defaults import SOURCE_PRIORITY
from histomill.operators import inventory
from histomill.operators.annotations import label_slides
from histomill.operators.joins import Lookup
from histomill.operators.labels import resolve_patient_labels
from histomill.sources import schemas
from histomill.streaming.feed import Feed, LiveTable, deduplicate_stream


def queue_new_slides(feed: Feed) -> LiveTable:
    """Append each slide to the intake table exactly once, when it is first listed."""
    slides = inventory.expand_barcodes(
        inventory.parse_slide_lines(feed.read("slide_listing"))
    )
    intake_df = slides.select("slide", "patient", "sample_type_code", "slide_type")
    return feed.append(deduplicate_stream(intake_df, ["slide"]), "slide_intake")


def maintain_annotations(
    feed: Feed, reports: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> LiveTable:
    """Upsert annotations as new slides or higher-priority copies are listed.

    Streaming state holds the preferred copy of each slide. Labels are read once, at stream start.
    """
    labels = Lookup.of(resolve_patient_labels(reports), "patient")
    return feed.upsert(
        inventory.deduplicate_slides(feed.read("slide_listing"), priority),
        "annotations",
        keys=["slide"],
        finish=lambda updates_df, existing_df: label_slides(updates_df, labels),
        schema=schemas.ANNOTATIONS,
    )


def track_daily_intake(feed: Feed) -> LiveTable:
    """Maintain totals of listing lines, slide files and bytes per day and source bucket."""
    totals = inventory.daily_intake(feed.read("slide_listing"))
    return feed.upsert(totals, "daily_intake", keys=["listed_day", "source_bucket"])
