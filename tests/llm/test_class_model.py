from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from innledger.llm import class_model
from innledger.llm.class_model import fit_class_model, score_documents
from tests.llm.corpus import lower_ascii, generate_text, table, split_on_whitespace

PARTS_OF_SPEECH = (
    "the a this every",
    "red old tiny loud calm",
    "cat ship river clock Éclair",
    "sings falls waits",
)


def generate_sentences(seed, n_sentences=30):
    rng = Random(seed)
    return " ".join(
        rng.choice(words.split())
        for _ in range(n_sentences)
        for words in PARTS_OF_SPEECH
    )


def reference_tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), ""]


TRAINING_ROWS = [(seed, generate_sentences(seed)) for seed in range(60)] + [
    (70, generate_text(1, 900)),
    (71, None),
    (None, "The THE"),
] * 2


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(table(spark, TRAINING_ROWS), n_classes=12)


@pytest.mark.parametrize("broadcast_share", [0, 0.01])
def test_scores_match_reference_regardless_of_broadcast_threshold(
    spark, model, monkeypatch, broadcast_share
):
    monkeypatch.setattr(class_model, "_BROADCAST_SHARE", broadcast_share)
    texts = [
        generate_sentences("new"),
        None,
        "",
        "unseen\tWORDS the",
        generate_text(1, 40_000),
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    assert model.tokens == counts.total()
    transition_probs = model.transition_probabilities()
    emission_totals = model.emission_totals()
    scored = score_documents(table(spark, rows), model).collect()
    assert sorted(row.doc_id for row in scored) == [0, 0, 1, 2, 3, 4]
    for row in scored:
        tokens = reference_tokenize(texts[row.doc_id])
        classes = model.classes[
            model.units.of(pa.array([token.encode() for token in tokens]))
        ]
        log_count_sum = sum(log10(counts[token] + 0.5) for token in tokens)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            log_count_sum - len(tokens) * log10(counts.total() + (len(counts) + 1) / 2)
        )
        transition_score = sum(
            log10(transition_probs[prev, curr] / emission_totals[curr])
            for prev, curr in pairwise([0, *classes])
        )
        assert row.score == pytest.approx(log_count_sum + transition_score)


def test_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary.toArrow()
    classes = model.classes[model.units.of(vocabulary["word"].combine_chunks())]
    smoothed_counts = np.bincount(
        classes, vocabulary["n"].to_numpy() + 0.5, 12
    ) + 0.5 * (np.arange(12) > 0)
    assert np.allclose(
        model.transition_probabilities() @ (smoothed_counts / model.emission_totals()),
        1,
    )


def test_model_separates_parts_of_speech_and_scores_fluent_text_higher(spark, model):
    pos_classes = [
        set(model.classes[model.units.of(pa.array(words.encode().split()))])
        for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, pos_classes)) == len(set.union(*pos_classes))
    text = generate_sentences("held out")
    rows = [(1, text), (2, " ".join(sorted(text.split())))]
    fluent, reordered = (
        score_documents(table(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (
        fluent.score > 0.6 * fluent.base_score > reordered.base_score > reordered.score
    )


def test_words_with_twenty_occurrences_get_dedicated_units_in_large_corpus(
    spark, monkeypatch
):
    monkeypatch.setattr(class_model, "_BROADCAST_SHARE", 0.01)
    rows = [(seed, generate_sentences(seed, 1500)) for seed in range(100)]
    rows += [
        (
            100,
            "the charming cat sings " * 20
            + "a red duckling waits " * 20
            + "the old king falls " * 19,
        )
    ]
    model = fit_class_model(table(spark, rows), n_classes=12)
    units = model.units.of(pa.array(b"charming duckling king unseeing".split()))
    assert model.tokens > 600_000 and len(set(units)) == 3 and units[2] == units[3]
    frequent_words = {row.word.decode() for row in model.units.words.collect()}
    assert frequent_words == {
        "charming",
        "duckling",
        *" ".join(PARTS_OF_SPEECH).split(),
    }


def test_model_is_independent_of_broadcast_threshold(spark, model, monkeypatch):
    monkeypatch.setattr(class_model, "_BROADCAST_SHARE", 1)
    refit_model = fit_class_model(table(spark, TRAINING_ROWS), n_classes=12)
    assert np.array_equal(refit_model.classes, model.classes)
    tokens = pa.array(
        [
            token.encode()
            for _, text in TRAINING_ROWS
            for token in reference_tokenize(text)
        ]
    )
    bigrams = Counter(
        pairwise([0, *refit_model.classes[refit_model.units.of(tokens)].tolist()])
    )
    assert {
        class_pair: n for class_pair, n in np.ndenumerate(refit_model.transitions) if n
    } == bigrams


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = fit_class_model(table(spark, []))
    assert score_documents(table(spark, []), model).collect() == []
    (row,) = score_documents(table(spark, [(None, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
