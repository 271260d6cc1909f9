"""Run each corpus operator with its production settings on a full table from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.functions.sql import named_columns
from histomill.llm.bpe import ByteBpe, encode_texts
from histomill.llm.compression_bands import apply_quality_rules
from histomill.llm.corpus import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from histomill.llm.embedding_dedup import find_near_duplicates
from histomill.llm.entropy_balancing import plan_mix, round_robin_weights
from histomill.llm.language_id import LanguageModel, identify_languages
from histomill.llm.personal_data import (
    BASE_PATTERNS,
    PersonalDataTagger,
    find_personal_data,
)
from histomill.llm.personal_data_examples import generate_synthetic_examples
from histomill.llm.secret_examples import generate_synthetic_findings
from histomill.llm.secret_scan import (
    SecretForest,
    load_tokenizer_dictionary,
    scan_secrets,
)
from histomill.llm.sentence_pieces import PieceBpe, encode_pieces
from histomill.llm.simhash import group_near_duplicates
from histomill.llm.token_alignment import align_tokens, score_links
from histomill.llm.token_files import (
    SequenceLayout,
    read_token_files,
    write_token_files,
)
from histomill.llm.weak_labels import LabelModel, QualityScorer, score_quality
from histomill.operators.joins import Lookup
from histomill.session import use_small_batches
from histomill.workspace import scratch_folder


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, compression bands and quality filter result."""
    quality_df = apply_quality_rules(_documents(spark, folder, "text")).drop("text")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    first_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(
        *first_cols, *(name for name in quality_df.columns if name not in first_cols)
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with weights 5, 2, 1 and at most two copies."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), total_share=1.5, max_copies=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, and its source's target."""
    return plan_standard_mix(_documents(spark, folder, "text", "source")).drop(
        "n_rows", "key"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = _documents(spark, folder, "text")
    return score_quality(docs, QualityScorer.fit(docs, LabelModel.fit(docs))).drop(
        "text"
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "token-files")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    docs = _documents(spark, folder, "text")
    write_token_files(
        docs, output_dir, tokenizer, SequenceLayout(end_id=1), drops_white_space=True
    )
    return read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return near-duplicate links, groups and measured recall at a cosine threshold of 0.93."""
    result = find_near_duplicates(
        read_table(spark, folder, "embeddings"), min_cosine=0.93
    )
    return result.rows.withColumn(
        "measured_recall", F.round(F.lit(result.recall).cast("double"), 6)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash the ids and decoded text."""
    bpe = ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))
    return _hash_round_trips(
        encode_texts(_documents(spark, folder, "text"), bpe, and_decode=True)
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate count, and the count and spans of its predicted secrets."""
    docs = _documents(spark, folder, "text", "source")
    dictionary = load_tokenizer_dictionary(tokenizer_path(BYTE_TOKENIZER))
    forest = SecretForest.fit(
        generate_synthetic_findings(spark, dictionary), dictionary
    )
    spans_sql = (
        "array_sort(collect_set(if(is_secret, struct(start, end, rule AS kind), NULL)))"
    )
    agg_exprs = named_columns(
        n_candidates="count(*)",
        n_secrets="count_if(is_secret)",
        spans=_format_spans_sql(spans_sql),
    )
    summaries = scan_secrets(docs, forest).groupBy("doc_id").agg(*agg_exprs)
    joined = Lookup.of(summaries, "doc_id").attach(docs.select("doc_id"), "left")
    return joined.fillna({"n_candidates": 0, "n_secrets": 0, "spans": ""})


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out about 20% of documents from training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = _documents(spark, folder, "text", "lang").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group within Hamming distance 3."""
    groups = group_near_duplicates(_documents(spark, folder, "text"), 3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its base spans."""
    tagger = PersonalDataTagger.fit(generate_synthetic_examples(spark))
    base_sql = "filter(spans, s -> s.is_base)"
    return find_personal_data(_documents(spark, folder, "text"), tagger).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_sql}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in BASE_PATTERNS
        ),
        f"sha2({_format_spans_sql(base_sql)}, 256) AS base_sha256",
        f"{_format_spans_sql('spans')} AS spans",
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens, and score the links by frequency."""
    byte_bpe = ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))
    piece_bpe = PieceBpe.from_file(tokenizer_path(PIECE_TOKENIZER))
    aligned = align_tokens(
        _documents(spark, folder, "text"), byte_bpe, piece_bpe, as_text=True
    )
    base_cols = "doc_id", "n_a", "n_b", "n_groups"
    digest_sql = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    scored = score_links(aligned.selectExpr(*base_cols, digest_sql, "links"))
    return scored.select(*base_cols, "n_links", "n_best", "count_sum", "groups_sha256")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    model = PieceBpe.from_file(tokenizer_path(PIECE_TOKENIZER))
    return _hash_round_trips(
        encode_pieces(_documents(spark, folder, "text"), model, and_decode=True)
    )


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, folder, "documents").select("doc_id", *columns)


def _hash_round_trips(round_trips: DataFrame) -> DataFrame:
    return round_trips.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _format_spans_sql(spans: str) -> str:
    """Build SQL that formats an array of spans as comma-separated "kind:start:end" entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
