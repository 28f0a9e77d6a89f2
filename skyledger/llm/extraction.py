"""Extract the main text of web pages using a graphical model over the DOM tree, trained on labelled pages."""

from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from skyledger.llm.batches import map_text_batches
from skyledger.llm.dom import Node, parse_html
from skyledger.llm.page_features import build_forest
from skyledger.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    WRAPPER,
    compute_content_marginals,
    fit_weights,
)

SAMPLE_SIZE = 1500


class ExtractionModel(NamedTuple):
    """Learned weights of the parent-child potentials."""

    weights: np.ndarray


def fit_extraction_model(
    labelled_pages: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ExtractionModel:
    """Train on up to ``sample_size`` pseudo-random rows of ``html`` and its main ``text`` (one block per line).

    Rows with a null in either column are skipped. With no training rows, all states are equally likely
    and the model extracts almost nothing.
    """
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .limit(sample_size)
    )
    pages, states = [parse_html("")], [BOILERPLATE]
    for html, text in sample.collect():
        pages.append(parse_html(html))
        states += _label_node_states(pages[-1], text)
    return ExtractionModel(fit_weights(build_forest(pages), np.array(states)))


def with_main_text(
    pages: DataFrame, model: ExtractionModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``text`` (the ``html`` blocks whose content marginal exceeds ``threshold``) and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` also ends a block. Malformed HTML is parsed on a best-effort
    basis. Null pages and pages without main text yield an empty string. Duplicate rows are preserved.
    """
    text = map_text_batches(
        "html",
        partial(_extract_main_texts, weights=model.weights, threshold=threshold),
        "string",
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def _extract_main_texts(
    htmls: pa.Array, weights: np.ndarray, threshold: float
) -> pa.Array:
    pages = [parse_html(html) for html in htmls.to_pylist()]
    content_mask = iter(
        (compute_content_marginals(build_forest(pages), weights) > threshold).tolist()
    )
    return pa.array(
        [
            "\n".join(node.text for node in compress(page, content_mask) if node.text)
            for page in pages
        ]
    )


def _label_node_states(page: list[Node], main_text: str) -> list[int]:
    """Label nodes from the main text blocks up to their lowest common ancestor as content, those above as wrappers."""
    content_lines = set(main_text.split("\n"))
    block_counts = [
        int(bool(node.text) and node.text in content_lines) for node in page
    ]
    wrapper_indices = set()
    total_blocks = sum(block_counts)
    for index in range(len(page) - 1, 0, -1):
        block_counts[page[index].parent] += block_counts[index]
        if block_counts[index] == total_blocks and not page[index].text:
            wrapper_indices.add(page[index].parent)
    return [
        (
            BOILERPLATE
            if not block_count
            else WRAPPER if index in wrapper_indices else CONTENT
        )
        for index, block_count in enumerate(block_counts)
    ]
