"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The model predicts the log-odds that each node is, or contains, main text. Independent predictions can be inconsistent:
a long comment may look like main text even though its comment section does not. The nodes are therefore decoded
jointly, choosing the most likely labeling in which all ancestors of a selected node are also selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.arrays import iter_slice_bounds
from furrow.llm.boosting import Tree, fit_trees, predict_log_odds
from furrow.llm.dom import extract_node_features, parse_pages, subtree_sums
from furrow.llm.words import text_or_empty


@dataclass(frozen=True)
class Extractor:
    """A fitted tree ensemble for main text extraction, with a few thousand parameters in total."""

    trees: list[Tree]

    def extract(self, pages: list[str]) -> list[str]:
        """Return the main text of each page."""
        forest = parse_pages(pages)
        is_selected = decode(
            forest.parents.tolist(),
            predict_log_odds(self.trees, extract_node_features(forest)).tolist(),
        )
        blocks = (
            compress(forest.texts[start:end], is_selected[start:end])
            for start, end in pairwise(forest.offsets)
        )
        return ["\n".join(filter(None, texts)) for texts in blocks]

    def main_text(self, html: str | Column) -> Column:
        """Return a column with the full page's main text blocks in order, one per line. Nulls become empty strings."""

        @F.arrow_udf("string")
        def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in batches:
                for row_slice in iter_slice_bounds(pages, 2**19):
                    yield pa.array(
                        self.extract(pages[row_slice].to_pylist()), pa.string()
                    )

        return main_text(text_or_empty(html))


def fit_extractor(
    examples: DataFrame, max_pages: int = 2_000, max_bytes: int = 2**24
) -> Extractor:
    """Fit an extractor on ``html`` pages labeled with their ``main_text``, one block per line.

    Samples up to ``max_pages`` complete pages in hash order, with a total size of at most ``max_bytes``.
    Nulls are treated as empty strings. Raises ``ValueError`` if the sample is empty.
    """
    sample_key = F.xxhash64("html", "main_text")
    row_bytes = F.octet_length("html") + F.octet_length("main_text")
    sample = (
        examples.select(
            *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
        )
        .orderBy(sample_key)
        .limit(max_pages)
        .withColumn("bytes_so_far", F.sum(row_bytes).over(Window.orderBy(sample_key)))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .toArrow()
        .sort_by("bytes_so_far")
    )
    if not sample.num_rows:
        raise ValueError("There is no example page to fit the extractor to.")
    forest = parse_pages(sample["html"].to_pylist())
    is_main = []
    for (start, end), main_text in zip(
        pairwise(forest.offsets), sample["main_text"].to_pylist()
    ):
        lines = set(main_text.split("\n")) - {""}
        is_main += [text in lines for text in forest.texts[start:end]]
    return Extractor(
        fit_trees(
            extract_node_features(forest), subtree_sums(forest, np.array(is_main)) > 0
        )
    )


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html`` and its length ``n_chars``.

    Runs in a single pass without a shuffle. The text includes the article heading but never scripts, styles or markup,
    and ``<br>`` becomes a space. Each input row produces one output row, including duplicates, so empty input gives an
    empty result. Null pages, empty pages and pages without main text produce an empty string. Pages are never
    truncated, and other columns are ignored.
    """
    extracted = pages.select(
        "page_id", "url", extractor.main_text("html").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds, where selecting a node requires selecting its parent.

    Nodes with zero gain are excluded. Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected
