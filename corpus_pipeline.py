"""Corpus pipeline: language filtering, near deduplication, PII masking, mixing and tokenization.

Every stage takes the session, the previous stage's output, and the input table directory. All
stages but the last preserve their input columns, whatever their names, and empty input produces
empty output. Texts are never truncated.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.llm.bpe import ByteBpe, encode_texts
from histomill.llm.corpus import BYTE_TOKENIZER, read_table, tokenizer_path
from histomill.llm.entropy_balancing import apply_mix
from histomill.llm.language_id import LanguageModel, filter_by_language_score
from histomill.llm.personal_data import PersonalDataTagger, mask_personal_data
from histomill.llm.personal_data_examples import generate_synthetic_examples
from histomill.llm.queries import plan_standard_mix
from histomill.llm.simhash import drop_near_duplicates
from histomill.session import get_session, use_small_batches
from histomill.sources.files import Folder, ManagedFolder
from histomill.workspace import shared_folder

log = logging.getLogger("histomill.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn the languages from the documents that have a ``lang``, and keep the texts that are in
    one or several of them, labelled or not. A class for noise competes with the languages, so
    gibberish goes however few they are; a text on the border stays. Null, empty and letterless
    texts go, and repeated rows stay or go together. If no document has a language, there is
    nothing to judge by: all texts with a letter stay, with a warning."""
    use_small_batches(spark)
    model = LanguageModel.fit(docs, with_noise=True)
    if not model.languages:
        log.warning(
            "No document has a language, so gibberish cannot be told apart and stays"
        )
        return docs.where(r"text RLIKE r'\p{L}'")
    return filter_by_language_score(docs, model, min_score=0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one row with the lowest id per near-duplicate group.
    Null and empty texts form one group. Rows with a null id are not grouped and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII spans with their entity type, and recompute ``n_chars`` if the column exists.
    All rows are kept, null texts stay null, and overlapping spans take the first span's type.
    Passwords and keys are not PII and are not masked: detect them first with `scan_secrets`.
    """
    use_small_batches(spark)
    masked = mask_personal_data(
        docs, PersonalDataTagger.fit(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Copies keep their id.
    Null is treated as its own source, duplicate rows all count, and texts without words are
    dropped. Ties in document size are broken by a seeded hash, so the result is deterministic.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``; ``round_trips`` flags whether the ids
    decode to the original text. Null text is treated as empty, and duplicate rows get the same
    ids. Input columns with these three names are overwritten, and ``decoded`` is dropped.
    """
    use_small_batches(spark)
    bpe = ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))
    encoded = encode_texts(docs, bpe, and_decode=True)
    round_trips = F.expr("decoded = coalesce(text, '')")
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("personal_data", mask_people),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is checkpointed to the shared folder, so losing an executor recomputes at
    most one stage. Each checkpoint is deleted as soon as the next one has been written.
    """
    checkpoint_dir = Folder(spark, shared_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = ManagedFolder(checkpoint_dir, name)
        result.write.parquet(checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint_dir.read_parquet([checkpoint.name], result.schema.toDDL())
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
