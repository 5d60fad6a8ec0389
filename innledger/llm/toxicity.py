"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays
from innledger.llm.banding import build_shingle_sets
from innledger.llm.documents import limit_arrow_batch_size
from innledger.llm.lexicon import Lexicon, LexiconMatcher, normalise_text, pattern_of
from innledger.llm.parcels import Batches
from innledger.operators.grouping import aggregate
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

_TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
_STEM_LENGTHS = "array(4, 5, 6, 7, 8)"
# Term selection thresholds: minimum lift in toxic over clean texts, and minimum log-likelihood ratio against chance.
_MIN_LIFT, _MIN_EVIDENCE = 8, 9
# A phrase containing a term becomes an exception if it occurs in at least this many clean texts and no toxic ones.
_MIN_EXCEPTION_SUPPORT = 5


def toxicity(lexicon: Lexicon) -> Column:
    """Score the `text` column from 0 to 1. Null and empty texts score the same as a text with no matches."""

    def score_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in arrays.chunk_text_arrays(text_arrays):
            yield pa.array(
                [matcher.score(text) for text in texts.to_pylist()], pa.float64()
            )

    return F.arrow_udf(score_batches, "DOUBLE")(F.expr(_TEXT_EXPR))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace the `toxicity` column, computed from each row's text alone without a shuffle."""
    return limit_arrow_batch_size(docs).withColumn("toxicity", toxicity(lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return limit_arrow_batch_size(docs).where(toxicity(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Learn terms, exceptions and weights from the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_examples` labelled documents are sampled by a hash of doc_id, and most near-duplicates
    are dropped. The lexicon has at most `max_terms` words and stems, and at most `max_terms` learned
    exceptions in addition to `exceptions`. A document with both labels counts as toxic; null ids and other
    labels are ignored. Unless both classes have examples, the lexicon is empty and rejects nothing.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    terms = _select_discriminative_terms(examples, max_terms)
    lexicon = Lexicon(dict.fromkeys(terms, 0.0), frozenset(map(pattern_of, exceptions)))
    if not terms:
        return lexicon
    lexicon = replace(
        lexicon,
        exceptions=lexicon.exceptions
        | _find_exception_phrases(examples, lexicon, max_terms),
    )
    schema = (
        "sketch BIGINT, toxic INT, amount DOUBLE, terms ARRAY<INT>, counts ARRAY<INT>"
    )
    features = examples.mapInArrow(partial(_extract_features, lexicon=lexicon), schema)
    # Reapply the limit, since multiple texts can share one labelled doc_id.
    weights, bias = _fit_weights(
        features.orderBy("sketch").limit(max_examples).toArrow(), len(terms)
    )
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight > 0
    }
    return replace(lexicon, weights=term_weights, bias=bias)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `toxic` and normalised `text` for a sample deduplicated by `sketch`, the minimum shingle hash."""

    def normalise_and_sketch(batches: Batches) -> Batches:
        for chunk in arrays.chunk_text_batches(batches):
            normalised = pa.array(
                [normalise_text(text) for text in chunk["text"].to_pylist()],
                pa.string(),
            )
            sketches = np.array(
                [shingles[:1].sum() for shingles in build_shingle_sets(normalised, 5)]
            ).astype(np.int64)
            yield pa.record_batch(
                {"sketch": sketches, "toxic": chunk["toxic"], "text": normalised}
            )

    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS INT) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        aggregate(valid_labels, ["doc_id"], "max(toxic) AS toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = (
        limit_arrow_batch_size(docs)
        .selectExpr("doc_id", f"{_TEXT_EXPR} AS text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    normalised_docs = labelled_docs.mapInArrow(
        normalise_and_sketch, "sketch BIGINT, toxic INT, text STRING"
    )
    deduped_docs = aggregate(
        normalised_docs, ["sketch"], "min(struct(xxhash64(text), toxic, text)) AS one"
    )
    return materialize_and_free_shuffle(
        deduped_docs.select("sketch", "one.toxic", "one.text")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that are significantly over-represented in toxic texts."""
    doc_words = examples.selectExpr(
        "toxic", "explode(array_distinct(split(trim(text), ' '))) AS word"
    ).where("word <> ''")
    word_counts = materialize_to_parquet(
        aggregate(doc_words, ["word"], "sum(toxic) AS bad", "sum(1 - toxic) AS good")
    )
    toxic_total, clean_total = word_counts.selectExpr("sum(bad)", "sum(good)").first()
    if not toxic_total or not clean_total:
        return []
    stems_expr = f"transform(filter({_STEM_LENGTHS}, n -> n <= length(word)), n -> ' ' || left(word, n))"
    patterns = word_counts.selectExpr(
        "bad",
        "good",
        f"explode(array_append({stems_expr}, ' ' || word || ' ')) AS term",
    )
    term_counts = aggregate(
        patterns,
        ["term"],
        "sum(bad) AS bad",
        "sum(good) AS good",
        "count_if(bad > 0) AS spellings",
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = F.expr(
        f"bad * ln(bad / (bad + good) / {base_rate}D) + coalesce(good * ln(good / (bad + good) / {1 - base_rate}D), 0)"
    )
    candidates = term_counts.where(
        f"bad >= {_MIN_LIFT * toxic_total / clean_total}D * good AND (spellings > 2 OR endswith(term, ' '))"
    )
    top_terms = (
        candidates.where(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _find_exception_phrases(
    examples: DataFrame, lexicon: Lexicon, max_phrases: int
) -> frozenset[str]:
    """Return the matched words, alone or with an adjacent word, that occur only in clean texts."""

    def extract_phrases(batches: Batches) -> Batches:
        matcher = LexiconMatcher(lexicon)
        for chunk in arrays.chunk_text_batches(batches):
            texts = chunk["text"].to_pylist()
            phrases = [
                list(
                    {
                        p
                        for begin, _ in matcher.matches(text)
                        for p in _phrases_at(text, begin)
                    }
                )
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "phrases": pa.array(phrases, pa.list_(pa.string())),
                }
            )

    doc_phrases = examples.mapInArrow(
        extract_phrases, "toxic INT, phrases ARRAY<STRING>"
    )
    doc_phrases = doc_phrases.selectExpr("toxic", "explode(phrases) AS phrase")
    counts = aggregate(doc_phrases, ["phrase"], "count(*) AS n", "max(toxic) AS toxic")
    clean_phrases = (
        counts.where(f"toxic = 0 AND n >= {_MIN_EXCEPTION_SUPPORT}")
        .orderBy(F.desc("n"), "phrase")
        .limit(max_phrases)
    )
    return frozenset(row.phrase for row in clean_phrases.collect())


def _phrases_at(normalised: str, begin: int) -> tuple[str, str, str]:
    end = normalised.find(" ", begin + 1)
    prev_begin = max(normalised.rfind(" ", 0, begin), 0)
    next_end = max(normalised.find(" ", end + 1), end)
    return (
        normalised[begin : end + 1],
        normalised[prev_begin : end + 1],
        normalised[begin : next_end + 1],
    )


def _extract_features(batches: Batches, lexicon: Lexicon) -> Batches:
    matcher = LexiconMatcher(lexicon)
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}
    for chunk in arrays.chunk_text_batches(batches):
        texts = chunk["text"].to_pylist()
        matched_ids = (
            np.array([term_to_id[term] for _, term in matcher.matches(text)], np.int32)
            for text in texts
        )
        term_ids, counts = zip(
            *(np.unique(ids, return_counts=True) for ids in matched_ids), strict=True
        )
        yield pa.record_batch(
            {
                "sketch": chunk["sketch"],
                "toxic": chunk["toxic"],
                "amount": [matcher.per_hundred_words(text) for text in texts],
                "terms": pa.array(term_ids, pa.list_(pa.int32())),
                "counts": pa.array(counts, pa.list_(pa.int32())),
            }
        )


def _fit_weights(
    features: pa.Table, n_terms: int, l2_penalty: float = 0.02, n_steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with non-negative weights by adaptive projected gradient descent."""
    rows = np.repeat(
        np.arange(len(features)), pc.list_value_length(features["terms"]).to_numpy()
    )
    term_ids = pc.list_flatten(features["terms"]).to_numpy()
    values = (
        pc.list_flatten(features["counts"]).to_numpy()
        * features["amount"].to_numpy()[rows]
    )
    labels = features["toxic"].to_numpy()
    # The last coefficient is the bias, which is kept negative so that a text with no matches is classified as clean.
    coefficients = np.append(np.zeros(n_terms), -3.0)
    squared_gradients = np.full(n_terms + 1, 1e-12)
    for _ in range(n_steps):
        logits = (
            np.bincount(rows, values * coefficients[term_ids], len(labels))
            + coefficients[-1]
        )
        errors = 1 / (1 + np.exp(-logits)) - labels
        weight_gradient = (
            np.bincount(term_ids, values * errors[rows], n_terms)
            + l2_penalty * coefficients[:-1]
        )
        gradient = np.append(weight_gradient, errors.sum())
        squared_gradients = 0.98 * squared_gradients + gradient**2
        coefficients -= 0.5 * gradient / np.sqrt(squared_gradients)
        coefficients = np.append(
            np.maximum(coefficients[:-1], 0), min(coefficients[-1], -1)
        )
    return coefficients[:-1], float(coefficients[-1])
