"""Test operators against batches with no words, task failures and executors without the package."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from histomill.llm import queries
from histomill.llm.language_id import LanguageModel, identify_languages
from tests.llm import odd_corpus
from tests.support import collect_by_key, collect_rows, shared_data_dir
from tests.test_definitions import check_concurrently
from tests.test_shipping import assert_pickled_by_value

# Each query's expected output for a null text, starting at the column after the document ID.
FOR_NULL_TEXT = {
    "quality_rules": (0, 0, 0, 0, 0, True, False),
    "source_mix": (0, 0, 0.0, 0),
    "quality_scores": (0.0, False),
    "token_file_round_trip": (0, 1),
    "bpe_round_trip": (0,),
    "secret_findings": (0, 0, ""),
    "simhash_duplicates": ("0" * 16, 1),
    "personal_data_spans": (0, 0, 0, 0),
    "token_alignments": (0, 0, 0, 0, 0, 0, ""),
    "sentencepiece_round_trip": (0,),
}


def test_handles_corpus_with_single_null_text(spark, tmp_path, subtests):
    docs = odd_corpus.documents(spark, [(1, None, None, None, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def check_query(name):
        [row] = collect_rows(getattr(queries, name)(spark, tmp_path))
        assert row[: len(FOR_NULL_TEXT[name]) + 1] == (1, *FOR_NULL_TEXT[name])

    check_concurrently(FOR_NULL_TEXT, check_query, subtests)
    model = LanguageModel.fit(
        odd_corpus.documents(spark, odd_corpus.ROWS[:5]), n_steps=1
    )
    assert identify_languages(docs, model).first()[-2:] == ("und", 0.0)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.simhash_duplicates,
        queries.quality_rules,
        queries.token_alignments,
        queries.sentencepiece_round_trip,
    ],
)
def test_results_are_unchanged_by_task_retries(spark, monkeypatch, query):
    expected = collect_by_key(query(spark, shared_data_dir("sf0.001")))
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def fail_once(func):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose, after all its output")

        return wrapper

    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, fail_once(func), schema),
    )
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(fail_once(func), return_type),
    )
    assert collect_by_key(query(spark, shared_data_dir("sf0.001"))) == expected


def test_operators_load_on_executors_without_package_installed():
    assert_pickled_by_value("histomill.llm")
