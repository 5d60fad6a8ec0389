"""Test the full-table queries on the sample corpus against SQL, brute-force references and held-out data."""

import html
import re
from hashlib import sha256

import duckdb
import pytest

from innledger.definitions import build_query_sql
from innledger.llm import queries
from tests.llm.test_suffix_dedup import brute_force_dedup as bytes_kept
from tests.support.tables import assert_same_rows, read_rows


@pytest.mark.parametrize(
    "name", ["repeated_passages", "document_groups", "embedding_groups"]
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(build_query_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_repeated_bytes_matches_brute_force(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")}
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, spans in bytes_kept(list(texts.items()), 100)
    ]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, tiny_dir).collect())
    ) == sorted(expected)


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").collect()
    )
    gain_per_token = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert len(held_out) > 100 and gain_per_token > 0.1


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    held_out = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    labelled = [row for row in held_out if row.doc_id in labels]
    toxic_ids = {row.doc_id for row in labelled if labels[row.doc_id]}
    predicted_ids = {row.doc_id for row in labelled if row.predicted}
    assert (
        len(toxic_ids & predicted_ids)
        >= 0.9 * max(len(toxic_ids), len(predicted_ids))
        > 0
    )


def test_page_texts_extracts_article_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]+>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected
