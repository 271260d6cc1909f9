"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histomill.llm.corpus import read_table
from histomill.llm.crf import OUTSIDE_TAG, PaddedSequence, WordCrf, viterbi
from histomill.llm.invented_text import generate_prose
from histomill.llm.personal_data import (
    PersonalDataTagger,
    find_personal_data,
    mask_personal_data,
)
from histomill.llm.personal_data_examples import (
    EXAMPLES_SCHEMA,
    generate_synthetic_examples,
)
from histomill.llm.queries import personal_data_spans
from histomill.llm.words import Words
from tests.llm import brute_force, odd_corpus
from tests.support import final_plan, collect_by_key, table

FRAGMENTS = [
    *"é .-+@_(0a",
    "1.2.",
    "255.",
    "256",
    "b.c",
    "4111 1111 ",
    "11111111",
    "+44 20 794",
]

# Hand-written, independent of the synthetic example generator. Brackets mark person names.
HAND_WRITTEN = [
    "The report was sent to [Kevin Murphy] yesterday.",
    "[Priya Raman] met [Wei Zhang] and [Olumide Adeyemi] in the lobby.",
    "Please forward the invoice to [Susan Whitfield] before Friday.",
    "According to [Tobias Weber], the samples arrived late.",
    "We thank [Fatima Benali] and [Gareth Jones] for their comments.",
    "The biopsy was reviewed by Dr. [Halvorsen] on Monday.",
    "Last week [Ingrid Solheim] moved to another ward.",
    "Hello, my name is [Thandiwe Mokoena] and I would like a refund.",
    "Kind Regards, [Bartholomew Ashdown]",
    "The tenant, [Miguel Arroyo], has not replied.",
    "Mrs. [Ottoline Featherstone] called twice.",
    "A photograph of [Siobhan Gallagher] hung in the hall.",
    "Der Antrag von [Stefan Brandhuber] liegt vor.",
    "Le dossier de [Claire Vasseur] est complet.",
    "Please contact Technical Support if the light stays red.",
    "The letter was signed by Human Resources.",
    "She flew from New York to Buenos Aires.",
    "This software is released under the Apache License.",
    "Dear Valued Customer, your parcel is on its way.",
    "The meeting with General Motors was cancelled.",
    "They walked from Central Park to Times Square.",
    "Results were sent to Quality Assurance and Internal Audit.",
]


@pytest.fixture(scope="module")
def tagger(spark) -> PersonalDataTagger:
    return PersonalDataTagger.fit(generate_synthetic_examples(spark))


def random_crf(words: Words, outside_lead: float = 0) -> WordCrf:
    crf = WordCrf.fit(words, 0 * words.ids, 3, n_steps=1, seed=0)
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape) for name, values in crf.weights.items()
    }
    weights["emission"][..., OUTSIDE_TAG] += outside_lead
    return WordCrf(crf.vocabularies, weights)


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(OUTSIDE_TAG, *path), (*path, OUTSIDE_TAG)].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(emissions))
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(tagger, text):
    spans = tagger.spans(pa.array([text])).get(0, [])
    assert [span[:3] for span in spans if span.is_base] == brute_force.base_spans(text)


def test_long_character_runs_do_not_take_quadratic_time(tagger):
    text = f"{'a' * 300_000} @ {'7' * 300_000} {'0' * 5000}1.2.3.4"
    assert [
        span.kind for span in tagger.spans(pa.array([text]))[0] if span.is_base
    ] == ["ip"]


def test_batched_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([1, 4, 10, 12])
    lengths = np.array([2, 5, 1, 3])
    path = viterbi(emissions, transitions, starts, lengths)
    for start, end in zip(starts, starts + lengths):
        score_by_path = path_scores(emissions[start:end], transitions)
        assert tuple(path[start:end]) == max(score_by_path, key=score_by_path.get)


def test_pruned_decoding_matches_full_viterbi():
    words = Words(
        pa.array([odd_corpus.PROSE.replace(". ", ".\n"), "", odd_corpus.PROSE])
    )
    crf = random_crf(words, outside_lead=0.3)
    sequence = PaddedSequence(words)
    emissions = crf.emissions(*crf.kinds_of_word(sequence))
    full_path = viterbi(
        emissions,
        crf.weights["transition"],
        sequence.line_starts,
        sequence.line_lengths,
    )
    assert (
        np.array_equal(crf.decode(words), full_path[sequence.positions])
        and full_path.any()
    )


def test_gradient_matches_finite_differences_of_exact_likelihood():
    crf = random_crf(Words(pa.array([odd_corpus.PROSE])))
    sequence = PaddedSequence(Words(pa.array(["Dear the of, a"])))
    gold_tags = (0, 1, 2, 0)
    features, word_types = crf.kinds_of_word(sequence)

    def loss(weights: dict) -> float:
        emissions = WordCrf(crf.vocabularies, weights).emissions(features, word_types)[
            sequence.positions
        ]
        score_by_path = path_scores(emissions, weights["transition"])
        return (
            np.logaddexp.reduce(list(score_by_path.values())) - score_by_path[gold_tags]
        )

    gradient = crf.gradient(
        features, word_types[:, None], sequence.spread(gold_tags, OUTSIDE_TAG)[:, None]
    )
    for name, values in crf.weights.items():
        step = 1e-3 * np.random.default_rng(1).normal(size=values.shape)
        loss_plus, loss_minus = (
            loss(crf.weights | {name: values + s}) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-2
        )


def test_held_out_precision_and_recall_meet_threshold(spark, tagger):
    examples = generate_synthetic_examples(spark, 1500, seed=9).selectExpr(
        "text", "spans AS labelled"
    )
    rows = list(enumerate(find_personal_data(examples, tagger).collect()))
    expected = {(n, span.start, span.end) for n, row in rows for span in row.labelled}
    predicted = {
        (n, s.start, s.end) for n, row in rows for s in row.spans if s.kind != "email"
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_detects_names_in_hand_written_examples(tagger):
    expected = {name for line in HAND_WRITTEN for name in re.findall(r"\[(.*?)]", line)}
    lines = [re.sub(r"[][]", "", line) for line in HAND_WRITTEN]
    line_spans = tagger.spans(pa.array(lines)).items()
    predicted = {
        lines[n][span.start : span.end] for n, spans in line_spans for span in spans
    }
    assert len(predicted & expected) >= 0.8 * max(len(predicted), len(expected))


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_tagger_learns_from_long_labelled_texts(spark, gap):
    rows, rng = [], Random(0)
    for n in range(40):
        prefix = f"{generate_prose(rng, 800)}{gap}the badge "
        badge_id = f"QX-{1000 + 37 * n}"
        span = "badge", len(prefix), len(prefix) + len(badge_id)
        rows.append((f"{prefix}{badge_id}{gap}{generate_prose(rng, 100)}", [span]))
    badge_tagger = PersonalDataTagger.fit(
        table(spark, EXAMPLES_SCHEMA, rows), max_examples=100, n_steps=60
    )
    assert span[1] > 5000
    assert badge_tagger.spans(pa.array([f"the badge QX-9021{gap}is lost"]))[0] == [
        ("badge", 10, 17, False)
    ]


def test_no_false_positives_in_clean_documents(spark, corpus, corpus_folder, tagger):
    high_quality_df = read_table(spark, corpus_folder, "labels").where("quality = 1")
    clean_df = corpus.join(high_quality_df, "doc_id").where(
        r"text NOT RLIKE r'@|\d{3}|\d\.\d+\.\d'"
    )
    assert (
        find_personal_data(clean_df, tagger).where("size(spans) > 0").count()
        == 0
        < clean_df.count()
    )


def test_masks_spans_by_entity_type(spark, tagger):
    cases = {
        "Café: ask Dr. Zoë Quenneville, or a@b.example.": "Café: ask Dr. [NAME], or [EMAIL].",
        "at 12 Orvane Street\nborn on 1984-03-12": "at [ADDRESS]\nborn on [BIRTH_DATE]",
        "from 10.1.2.254 4111111111111111 today": "from [IP] [PAYMENT_CARD] today",
        "to 10.0.0.1@mail.example with 4111111111111112": "to [EMAIL] with 4111111111111112",
        "Released in 2019 as Version 2.0.": "Released in 2019 as Version 2.0.",
        None: None,
    }
    docs = odd_corpus.with_conflicting_columns(
        odd_corpus.docs_from_texts(spark, list(cases))
    )
    masked_df = mask_personal_data(docs, tagger)
    assert collect_by_key(masked_df["doc_id", "text"]) == dict(
        enumerate(cases.values())
    )
    assert masked_df.dtypes == docs.dtypes and "Exchange" not in final_plan(masked_df)


def test_handles_edge_case_documents(spark, odd_folder):
    actual = collect_by_key(personal_data_spans(spark, odd_folder))
    for doc_id, text, *_ in odd_corpus.ROWS:
        base_spans = brute_force.base_spans(text)
        span_strings = [":".join(map(str, span)) for span in base_spans]
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in brute_force.BASE_PATTERNS
        ]
        assert actual[doc_id][:5] == (
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(actual[doc_id][5].split(","))


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("no spans", None), ("", [(None, 0, 1)])]]
)
def test_tagger_fitted_without_spans_returns_only_base_spans(
    spark, odd_docs, no_docs, rows
):
    untrained_tagger = PersonalDataTagger.fit(table(spark, EXAMPLES_SCHEMA, rows))
    spans_df = find_personal_data(odd_docs, untrained_tagger).selectExpr(
        "inline(spans)"
    )
    assert collect_by_key(spans_df["kind", "is_base"]) == dict.fromkeys(
        ["email", "ip", "phone"], True
    )
    assert find_personal_data(no_docs, untrained_tagger).collect() == []
