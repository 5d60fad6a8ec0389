from random import Random

import pytest

from innledger.llm.lexicon import Lexicon, LexiconMatcher, normalise_text
from innledger.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import generate_text, table

# The toxic terms and their obfuscated spellings are synthetic test data.
LEXICON = Lexicon.of(
    {"dolt": 5, "nitwit*": 4, "waste of air": 6},
    exceptions=["dolt database", "nitwitches"],
)
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    "disguise",
    ["DOLT", "d0l7", "dоlт", "ｄｏｌｔ", "do\u200blt", "dolt!!!", "(dolt$$$)", "DΟLΤ"],
)
def test_normalises_obfuscated_spellings(disguise):
    assert normalise_text(f"you\n{disguise}") == " you dolt "


def test_terms_match_whole_words_stems_and_phrases_but_not_exceptions():
    text = (
        "Doltish n!twits, a w@$te of  air. The dolt database, nitwitches and one dolt"
    )
    assert [
        term for _, term in LexiconMatcher(LEXICON).matches(normalise_text(text))
    ] == [" nitwit", " waste of air ", " dolt "]


def test_match_scores_lower_in_longer_text():
    matcher = LexiconMatcher(LEXICON)
    assert (
        matcher.score("you dolt")
        > 0.5
        > matcher.score(f"{generate_text(1, 2000)} dolt")
        > matcher.score("")
    )


def test_scores_edge_cases_and_keeps_non_toxic_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "dolt"),
        (3, "dolt"),
        (4, generate_text(1, 50_000) + " dolt" * 2000),
    ]
    docs_df = table(spark, rows).withColumnRenamed("score", "toxicity")
    assert sorted(
        row.doc_id
        for row in score_toxicity(docs_df, LEXICON).collect()
        if row.toxicity >= 0.5
    ) == [3, 3, 4]
    non_toxic_rows = drop_toxic(docs_df, LEXICON).collect()
    assert {(row.doc_id, row.toxicity) for row in non_toxic_rows} == {
        (1, "mine"),
        (2, "mine"),
        (None, "mine"),
    }


def test_learn_lexicon_finds_stems_and_exceptions(spark):
    def make_example(doc_id):
        rng = Random(doc_id)
        words = generate_text(doc_id, rng.randint(20, 300)).split()
        toxic_terms = (
            ["grump"] * 2 + [f"zounder{rng.choice('abcdefghijklmnop')}"] * 2
            if doc_id % 5 == 0
            else []
        )
        for term in toxic_terms[doc_id % 3 :] + ["grump hill"] * (doc_id % 25 == 1):
            words.insert(rng.randrange(len(words)), term)
        return doc_id, " ".join(words)

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (5, 1),
    ]
    lexicon = learn_lexicon(
        table(spark, [*map(make_example, range(400)), (7, None)]),
        table(spark, labels, LABELS_SCHEMA),
    )
    matcher = LexiconMatcher(lexicon)
    assert " grump hill " in lexicon.exceptions
    assert (
        sum(
            (matcher.score(make_example(doc_id)[1]) >= 0.5) != (doc_id % 5 == 0)
            for doc_id in range(400, 700)
        )
        <= 3
    )
    assert matcher.score("z0underz, Zounderx!") > 0.5


def test_empty_training_set_drops_no_rows(spark):
    lexicon = learn_lexicon(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert drop_toxic(table(spark, [(1, "anything")]), lexicon).count() == 1
    assert drop_toxic(table(spark, []), lexicon).collect() == []
