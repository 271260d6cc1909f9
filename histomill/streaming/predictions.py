"""Streaming jobs over fold predictions."""

from histomill.operators.thresholds import confusion_by_file
from histomill.streaming.feed import Feed, LiveTable


def monitor_confusion(feed: Feed, threshold: float = 0.5) -> LiveTable:
    """Incrementally update confusion matrix counts and error rates for each prediction file."""
    counts = confusion_by_file(feed.read("fold_predictions"), threshold)
    return feed.upsert(counts, "fold_confusion", keys=["run", "file_path"])
