"""Quarantine tables that hold invalid input rows for later inspection."""

import logging

from pyspark.sql import DataFrame

from histomill.sources.files import Folder
from histomill.workspace import observe_metrics

log = logging.getLogger(__name__)


def read_quarantine(folder: Folder, kind: str, schema: str) -> DataFrame:
    """Read a folder's quarantined rows of the given kind, if any."""
    return folder.read_parquet(folder.glob(f"quarantine/{kind}.parquet"), schema)


def quarantine(df: DataFrame, output_folder: str, kind: str) -> int:
    """Append rows not already in ``quarantine/KIND.parquet`` and return the number written."""
    folder = Folder(df.sparkSession, output_folder)
    name = f"quarantine/{kind}.parquet"
    if folder.exists(name):
        existing_df = read_quarantine(folder, kind, df.schema.toDDL())
        df = df.distinct().subtract(existing_df.distinct())
        if df.isEmpty():
            return 0
    df, observation = observe_metrics(df, n_rows="count(*)")
    df.write.mode("append").parquet(folder / name)
    if n_rows := observation.get["n_rows"]:
        log.warning(
            "Set aside %d bad %s in %s", n_rows, kind.replace("_", " "), folder / name
        )
    return n_rows
