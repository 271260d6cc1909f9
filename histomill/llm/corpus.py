"""Table loading and tokenizer path resolution for the named corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from histomill.operators.joins import estimate_size_bytes
from histomill.workspace import task_slots

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``FOLDER/NAME.parquet``. A single small file may hold just one row group, which only
    one task can read, so it is repartitioned across all cores."""
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    if estimate_size_bytes(df) <= _ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(task_slots(spark))
    return df


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)
