"""Five-stage pipeline that converts raw documents to training tokens. Each stage consumes the previous stage's output.

A stage takes a SparkSession, the documents DataFrame and the directory containing the corpus tables.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm import bpe
from innledger.llm.decontamination import drop_contaminated
from innledger.llm.minhash_dedup import drop_near_duplicates
from innledger.llm.queries import learn_corpus_lexicon, read_table, word_tokenizer_path
from innledger.llm.substring_dedup import remove_repeated_passages
from innledger.llm.toxicity import drop_toxic
from innledger.scratch import materialize_and_free_shuffle


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id per near-duplicate cluster and one copy of identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    `n_chars` is recomputed for modified texts. All other rows, including those with null text, are unchanged.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    updated_row = F.col("given").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_removed") == 0, F.col("given")).when(
        F.col("n_removed") < F.col("n_words"), updated_row
    )
    # Drop null rows with a generator expression; a filter would make Spark evaluate the passage removal again.
    return deduplicated.select(F.inline(F.array_compact(F.array(output_row))))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token IDs, token count and SHA-256 of the decoded text. Null text has no tokens or hash."""
    return bpe.round_trip(docs, word_tokenizer_path()).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
