"""Main text extraction from web pages using boosted trees over DOM nodes.

The model predicts the log odds that each node contains main text. Decoding then selects the most likely
set of nodes in which every selected node has a selected parent and every selected element has a selected
child. This rules out keeping a paragraph from a rejected sidebar, or an article with no content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays
from innledger.llm.boosting import BoostedTrees, fit_trees
from innledger.llm.dom import Node, parse
from innledger.llm.dom_features import extract_node_features
from innledger.llm.parcels import Batches

_HTML_EXPR = "make_valid_utf8(coalesce(CAST(html AS STRING), ''))"
_HTML_BATCH_BYTES = 2**20


def fit_extractor(labelled_df: DataFrame, max_nodes: int = 60_000) -> BoostedTrees:
    """Train on at most `max_nodes` nodes from pages with `html` and their main `text` (one block per line)."""

    def build_examples(batches: Batches) -> Batches:
        for page in (row for batch in batches for row in batch.to_pylist()):
            nodes, main_blocks = parse(page["html"]), set(
                (page["text"] or "").split("\n")
            ) - {""}
            has_main_text = [node.text in main_blocks for node in nodes]
            for node_id in range(len(nodes) - 1, 0, -1):
                has_main_text[nodes[node_id].parent] |= has_main_text[node_id]
            node_ids, features = extract_node_features(nodes)
            if node_ids:
                yield pa.record_batch(
                    {
                        "features": arrays.matrix_to_binary(features),
                        "label": [has_main_text[i] for i in node_ids],
                    }
                )

    examples_df = labelled_df.selectExpr(f"{_HTML_EXPR} AS html", "text").mapInArrow(
        build_examples, "features BINARY, label BOOLEAN"
    )
    sample = (
        examples_df.orderBy(F.xxhash64("features"), "label").limit(max_nodes).toArrow()
    )
    if not len(sample):
        raise ValueError("there is no labelled text to learn from")
    return fit_trees(
        arrays.binary_to_matrix(sample["features"].combine_chunks(), np.float32),
        sample["label"].to_numpy(),
    )


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the `text` column with the main text of each row's full `html`, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Blocks are
    joined with newlines in document order; `<br>` also ends a block. A page that is null, empty or has no main
    text yields an empty string. Malformed markup is parsed best-effort, and rows are processed independently.
    """

    def extract(html_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_chunk in arrays.chunk_text_arrays(html_arrays, _HTML_BATCH_BYTES):
            yield pa.array(
                extract_text_batch(html_chunk.to_pylist(), model), pa.string()
            )

    return pages_df.withColumn(
        "text", F.arrow_udf(extract, "STRING")(F.expr(_HTML_EXPR))
    )


def extract_text_batch(html_pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text from a batch of pages, scoring all their nodes in one model call."""
    dom_trees = [parse(html) for html in html_pages]
    page_features = [extract_node_features(nodes) for nodes in dom_trees]
    feature_matrices = [features for node_ids, features in page_features if node_ids]
    log_odds = iter(
        model.log_odds(np.vstack(feature_matrices)).tolist() if feature_matrices else ()
    )
    texts = []
    for nodes, (node_ids, _) in zip(dom_trees, page_features, strict=True):
        selected_ids = select_content_nodes(
            nodes, {node_id: next(log_odds) for node_id in node_ids}
        )
        texts.append(
            "\n".join(
                nodes[node_id].text for node_id in selected_ids if nodes[node_id].text
            )
        )
    return texts


def select_content_nodes(nodes: list[Node], log_odds: dict[int, float]) -> list[int]:
    """Return the node IDs, in document order, that maximise total log odds under the parent-child constraints."""
    subtree_scores = dict(log_odds)

    def select_children(node_id: int) -> list[int]:
        children = nodes[node_id].children
        positive_children = [child for child in children if subtree_scores[child] > 0]
        return positive_children or (
            [max(children, key=subtree_scores.get)] if children and node_id else []
        )

    for node_id in sorted(log_odds, reverse=True):
        if nodes[node_id].children:
            subtree_scores[node_id] += sum(
                subtree_scores[child] for child in select_children(node_id)
            )
    selected_ids = select_children(0)
    for node_id in selected_ids:
        selected_ids += select_children(node_id)
    return sorted(selected_ids)
