"""Table-level queries for the operators. Long texts are replaced with digests so that runs can be compared."""

import os

from pyspark.sql import DataFrame, SparkSession

from innledger.llm import bpe
from innledger.llm.class_model import fit_class_model, score_documents
from innledger.llm.decontamination import flag_contaminated
from innledger.llm.embedding_dedup import find_near_duplicate_vectors
from innledger.llm.html_extraction import extract_main_text, fit_extractor
from innledger.llm.lexicon import Lexicon
from innledger.llm.minhash_dedup import MinHashConfig, find_near_duplicate_groups
from innledger.llm.practice_pages import generate_synthetic_pages
from innledger.llm.substring_dedup import remove_repeated_passages
from innledger.llm.suffix_dedup import remove_repeated_bytes
from innledger.llm.toxicity import learn_lexicon, score_toxicity

_TOXICITY_FOLD, _LANGUAGE_MODEL_FOLD = 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the end-of-word BPE vocabulary in `tokenizer_dir`, which defaults to TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn the toxicity lexicon from the corpus's labels, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").where(
        f"NOT {_fold_predicate(_TOXICITY_FOLD)}"
    )
    return learn_lexicon(_read_texts(spark, data_dir), train_labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_predicate(fold: int) -> str:
    """Build the SQL predicate that selects one of five folds. Rows with a null doc_id belong to no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % 5 <=> {fold})"


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on four of five folds."""
    docs = _read_texts(spark, data_dir)
    holdout_predicate = _fold_predicate(_LANGUAGE_MODEL_FOLD)
    model = fit_class_model(docs.where(f"NOT {holdout_predicate}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{holdout_predicate} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, which items it matches, and how much overlaps."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_synthetic_pages(spark)),
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a similarity of at least 0.85."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), MinHashConfig(shingle_words=3, threshold=0.85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    path = word_tokenizer_path()
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), path).drop("text"), path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages across documents and return counts and a digest of each remaining text."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        r"sha2(trim(regexp_replace(kept_text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' ')), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the lexicon learned from the training labels."""
    return score_toxicity(
        _read_texts(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_fold_predicate(_TOXICITY_FOLD)} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
    )
