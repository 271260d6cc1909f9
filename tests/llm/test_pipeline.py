"""Validate the output of each pipeline stage against that stage's input."""

import string
from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from histomill.llm.corpus import BYTE_TOKENIZER, read_table, tokenizer_path
from histomill.workspace import materialise
from tests.llm import brute_force, odd_corpus
from tests.support import collect_by_key, collect_rows, shared_data_dir


def stage_results(spark, docs, folder: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], folder)))
    return results


@pytest.fixture(scope="module")
def folder() -> str:
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="module")
def results(spark, folder) -> list:
    return stage_results(spark, read_table(spark, folder, "documents"), folder)


def test_language_filter_keeps_high_quality_documents(spark, folder, results):
    high_quality_df = (
        read_table(spark, folder, "labels")
        .where("quality = 1")
        .join(results[0], "doc_id")
    )
    assert (
        high_quality_df.where("n_chars > 30")
        .join(results[1], "doc_id", "left_anti")
        .count()
        == 0
    )


@pytest.mark.parametrize("languages", [["en"], ["en", "de"], ["en", "de", "es", "fr"]])
def test_language_filter_drops_gibberish_for_any_language_count(
    spark, corpus, corpus_folder, languages
):
    docs = corpus.where(corpus.lang.isin(languages))
    high_quality_df = docs.join(
        read_table(spark, corpus_folder, "labels").where("quality = 1"), "doc_id"
    )
    text_by_lang = {
        row.lang: row.text
        for row in high_quality_df.where("n_chars > 1500").sort("doc_id").collect()
    }
    first = text_by_lang[languages[0]][:1500]
    last = text_by_lang[languages[-1]][:1500]
    rng = Random(0)
    # Generate synthetic gibberish for this test.
    gibberish = [
        " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(80))
        for alphabet in (string.ascii_lowercase, "asdfghjkl", "абвгдежзиклмно")
    ]
    valid_texts = [
        first,
        f"{first} {last}",
        " ".join(text[:1500] for text in text_by_lang.values()),
    ]
    texts = [*valid_texts, *gibberish, "".join(rng.sample(first, len(first)))]
    extra_docs = odd_corpus.documents(
        spark, [(~n, text, None, "", 1) for n, text in enumerate(texts)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.unionByName(extra_docs), corpus_folder
    )
    ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    assert [~n in ids for n in range(len(texts))] == [True] * 3 + [False] * 4
    assert ids >= {
        row.doc_id
        for row in high_quality_df.where("n_chars > 30").select("doc_id").collect()
    }


def test_language_filter_warns_and_keeps_texts_for_unlabelled_corpus(
    spark, folder, log
):
    docs = odd_corpus.docs_from_texts(spark, ["a text", "12", None]).selectExpr(
        "*", "string(NULL) lang"
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert (
        collect_rows(filtered_df) == [(0, "a text", None)]
        and "No document has a language" in log.text
    )
    assert (
        corpus_pipeline.mask_people(spark, filtered_df, folder).columns == docs.columns
    )


def test_deduplication_keeps_one_document_per_group(results):
    texts = collect_by_key(results[1]["doc_id", "text"])
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    roots = set(brute_force.fingerprint_components(fingerprints).values())
    assert (
        collect_by_key(results[2]["doc_id", "text"])
        == {n: texts[n] for n in roots}
        != texts
    )


def test_masking_removes_personal_data_and_recomputes_lengths(results):
    before, after = (
        collect_by_key(df["doc_id", "text", "n_chars"]) for df in results[2:4]
    )
    assert before.keys() == after.keys()
    assert any(brute_force.base_spans(text) for text, _ in before.values())
    assert all(
        n == len(text) and not brute_force.base_spans(text)
        for text, n in after.values()
    )


def test_mixing_upsamples_whole_documents_to_target_size(results):
    before, after = (Counter(collect_rows(df)) for df in results[3:5])
    assert after.keys() <= before.keys() and set(after.values()) == {1, 2}
    word_counts = [
        sum(len(brute_force.split_words(r[1])) for r in c.elements())
        for c in (before, after)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)


def test_end_to_end_run_tokenizes_output_of_preceding_stages(spark, folder, results):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = [
        (n, tokenizer.encode(t).ids, True)
        for n, t in collect_rows(results[4]["doc_id", "text"])
    ]
    actual = collect_rows(
        corpus_pipeline.run(spark, folder)["doc_id", "ids", "round_trips"]
    )
    assert sorted(actual) == sorted(expected)


def test_all_stages_handle_edge_case_and_duplicate_rows(spark, folder):
    rows = [
        *odd_corpus.ROWS,
        *odd_corpus.ROWS[:-1],
        (None,) * 5,
        (None, "no id", None, None, None),
    ]
    docs = odd_corpus.with_conflicting_columns(odd_corpus.documents(spark, rows))
    outputs = [
        materialise(stage(spark, docs, folder)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    filtered, deduplicated, masked, mixed = (
        collect_rows(df["doc_id", "text"]) for df in outputs[:-1]
    )
    assert all(any(map(str.isalpha, text)) for _, text in filtered) and filtered
    assert len(set(deduplicated)) == len(deduplicated) < len(odd_corpus.ROWS) + 2
    assert len(masked) == len(rows) == outputs[-1].where("round_trips").count()
    assert all(brute_force.split_words(text) for _, text in mixed) and mixed


def test_all_stages_handle_empty_input(spark, no_docs, folder):
    assert [df.count() for df in stage_results(spark, no_docs, folder)] == [0] * 6
