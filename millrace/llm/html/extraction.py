"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from millrace.llm.arrays import slice_batches
from millrace.llm.html.boosting import Forest, fit_forest
from millrace.llm.html.dom import Nodes, parse_pages
from millrace.llm.html.features import node_features, subtree_sums

BLOCK_SEPARATOR = "\n\n"
PARSE_BATCH_BYTES = 1 << 19
EASY_NEGATIVE_FRACTION = 1 / 6


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 3000, nodes_per_page: int = 80
) -> Forest:
    """Train a classifier on ``(html, main_text)`` rows to predict whether a node contains any main text.

    Blocks in ``main_text`` are separated by blank lines. Training samples at most ``max_pages`` pages and at most
    ``nodes_per_page`` nodes from each. Raises ``ValueError`` if there are no pages.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", PARSE_BATCH_BYTES):
            nodes = parse_pages(batch["html"].to_pylist())
            pages, is_main = _page_slices(nodes), np.zeros(len(nodes.texts), bool)
            for page, main_text in zip(pages, batch["main_text"].to_pylist()):
                blocks = {
                    " ".join(block.split())
                    for block in (main_text or "").split(BLOCK_SEPARATOR)
                } - {""}
                is_main[page] = [text in blocks for text in nodes.texts[page]]
            labels = subtree_sums(nodes, is_main) > 0
            rows, parent_labels = (
                np.column_stack([labels, node_features(nodes)]),
                labels[nodes.parent],
            )
            serialized = [
                rows[page][
                    _sample_training_nodes(parent_labels[page])[:nodes_per_page]
                ].tobytes()
                for page in pages
            ]
            yield pa.record_batch(
                {"rows": serialized, "width": [rows.shape[1]] * len(serialized)}
            )

    sampled_pages = (
        labelled_pages.select("html", "main_text")
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    examples = sampled_pages.mapInArrow(
        build_examples, "rows binary, width long"
    ).toArrow()
    if not examples.num_rows:
        raise ValueError("there are no labelled pages to learn from")
    rows = np.frombuffer(b"".join(examples["rows"].to_pylist()), np.float32).reshape(
        -1, examples["width"][0].as_py()
    )
    return fit_forest(np.ascontiguousarray(rows[:, 1:]), rows[:, 0])


def extract_main_text(pages: DataFrame, forest: Forest) -> DataFrame:
    """Extract the article ``text`` and its length, ``n_chars``, from each ``(page_id, url, html)`` row.

    Blocks are joined in document order, separated by a blank line. The text is empty if the page is null, empty or
    has no article, or if its log-odds score is exactly zero. Malformed markup and pages of any length or depth are
    supported. Duplicate rows are preserved, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", PARSE_BATCH_BYTES):
            nodes = parse_pages(batch["html"].to_pylist())
            selected = select_content_nodes(
                nodes.parent.tolist(), forest.log_odds(node_features(nodes)).tolist()
            )
            texts = [
                BLOCK_SEPARATOR.join(
                    filter(None, compress(nodes.texts[page], selected[page]))
                )
                for page in _page_slices(nodes)
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    input_df = pages.select(col("page_id").cast("long"), "url", "html")
    extracted_df = input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def select_content_nodes(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely node set that includes each node's parent and a child of each element.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes each subtree's best
    score given that its root is selected, and a top-down pass recovers the selection.
    """
    scores = list(log_odds)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (scores[node] > 0 or best_child[parent] == node)
        )
    return selected


def _sample_training_nodes(parent_labels: np.ndarray) -> np.ndarray:
    """Return shuffled indices of nodes whose parent contains main text, plus a sample of the rest (easy negatives)."""
    rng = np.random.default_rng(len(parent_labels))
    return rng.permutation(
        np.flatnonzero(
            parent_labels | (rng.random(len(parent_labels)) < EASY_NEGATIVE_FRACTION)
        )
    )


def _page_slices(nodes: Nodes) -> list[slice]:
    return [
        slice(start, stop)
        for start, stop in pairwise(
            [*np.flatnonzero(nodes.depth == 0), len(nodes.texts)]
        )
    ]
