"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

Each node has a binary content label. Unary potentials score a node's text, links and surrounding markup, and pairwise
potentials couple it to its parent. An upward and a downward pass of sum-product message passing give exact marginals,
which are used both to select the content and to compute the training gradient.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.llm.html_tree import (
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    Region,
    marked_regions,
    parse_page,
)
from moonledger.llm.optimize import minimize, sigmoid
from moonledger.llm.sampling import collect_sample, sample_rows, limit_sample_bytes
from moonledger.llm.segments import lengths_to_offsets, run_offsets
from moonledger.llm.texts import apply_to_text, sanitize_text
from moonledger.sources.storage import truncate_lineage

MAX_TRAINING_PAGES = 500

# Maps each node feature to the mean of its weight's Gaussian prior. The model falls back on the prior for markup that
# does not appear in the training data.
_FEATURE_PRIORS = {
    "element": 0.0,
    "text_run": -1.0,
    "inside_marked_content": 8.0,
    "outside_marked_content": -8.0,
    "in_marked_boilerplate": -10.0,
    "in_densest_element": 2.0,
    "outside_densest_element": -1.0,
    "link_share": -3.0,
    "log_length": 0.5,
    "ends_a_sentence": 0.5,
    "in_paragraph": 0.5,
    "in_heading": 1.0,
}
# Prior edge log-potentials, indexed by child type (element, text run), parent state and child state.
_EDGE_PRIOR = np.array([np.eye(2), np.eye(2)]) * 1.5
_PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters: node feature weights, and edge log-potentials by child type, parent state and child state."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def from_vector(cls, weights: np.ndarray) -> ContentModel:
        """Split the optimiser's flat parameter vector into node and edge weights."""
        return cls(
            weights[: len(_FEATURE_PRIORS)],
            weights[len(_FEATURE_PRIORS) :].reshape(_EDGE_PRIOR.shape),
        )


class Forest:
    """A batch of page trees stored in flat arrays, so message passing is vectorised over all nodes at each depth."""

    def __init__(
        self, pages: Sequence[list[Node]], regions: Iterable[list[Region]]
    ) -> None:
        self.bounds = lengths_to_offsets([len(nodes) for nodes in pages])
        self.parents = np.array(
            [
                offset + node.parent
                for offset, nodes in zip(self.bounds, pages)
                for node in nodes
            ]
        )
        self.kinds = np.array(
            [node.tag == TEXT_TAG for nodes in pages for node in nodes], int
        )
        self.features = np.array(
            [
                row
                for nodes, page_regions in zip(pages, regions)
                for row in _extract_node_features(nodes, page_regions)
            ]
        )
        depths = np.array([node.depth for nodes in pages for node in nodes])
        order = np.argsort(depths, kind="stable")
        self.roots, *self._levels = np.split(order, run_offsets(depths[order])[1:-1])

    def sum_product(self, model: ContentModel) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each node's marginal content probability, its conditionals given each parent state, and log Z."""
        belief = self.features @ model.node_weights
        edge_potentials = model.edge_weights[self.kinds]
        log_partition = 0.0
        for level in reversed(self._levels):
            messages = np.logaddexp(
                edge_potentials[level, :, 0],
                edge_potentials[level, :, 1] + belief[level, None],
            )
            np.add.at(belief, self.parents[level], messages[:, 1] - messages[:, 0])
            log_partition += messages[:, 0].sum()

        marginals = sigmoid(belief)
        conditionals = sigmoid(
            edge_potentials[:, :, 1] - edge_potentials[:, :, 0] + belief[:, None]
        )
        for level in self._levels:
            parent_marginals = marginals[self.parents[level]]
            marginals[level] = (1 - parent_marginals) * conditionals[
                level, 0
            ] + parent_marginals * conditionals[level, 1]
        return (
            marginals,
            conditionals,
            log_partition + np.logaddexp(0, belief[self.roots]).sum(),
        )

    def expected_counts(
        self, marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        """Return the expected feature count for each weight under the given probabilities."""
        parent_marginals = np.column_stack([1 - marginals, marginals])[self.parents]
        parent_marginals[self.roots] = 0
        joint = parent_marginals[:, :, None] * np.stack(
            [1 - conditionals, conditionals], axis=2
        )
        return np.append(
            marginals @ self.features,
            [joint[self.kinds == kind].sum(axis=0) for kind in (0, 1)],
        )


def label_by_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, html_column: str = "html"
) -> DataFrame:
    """Build weakly labelled pages (``html``, ``main_text``) from a sample of ``max_pages`` unlabelled pages.

    The label is the text that the page's markup identifies as content, or null if the markup identifies none.
    """

    def extract_marked_text(html: str) -> str | None:
        nodes = parse_page(html)
        return (
            _join_node_text(
                nodes, (region == Region.INSIDE for region in marked_regions(nodes))
            )
            or None
        )

    sample = sample_rows(
        pages.select(sanitize_text(html_column).alias("html")), max_pages
    )
    label = apply_to_text(
        sample,
        lambda batch: pa.array(map(extract_marked_text, batch.to_pylist()), "str"),
        "html",
        "string",
    )
    return sample.select("html", label.alias("main_text"))


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = 16 << 20,
) -> ContentModel:
    """Fit the CRF by MAP estimation on at most ``max_pages`` pages (``html``, ``main_text``) and ``max_bytes`` bytes.

    Each page is used twice, once with its markup hints masked, so the model also learns to handle pages without hints.
    Pages with a null label are skipped and duplicates count once. With no training pages, the prior is returned.
    """
    prior = np.append(list(_FEATURE_PRIORS.values()), _EDGE_PRIOR)
    training_pages = truncate_lineage(
        labelled_pages.select(sanitize_text("html").alias("html"), "main_text")
    ).filter("main_text IS NOT NULL")
    size_bytes = F.octet_length(F.concat("html", "main_text"))
    sample = collect_sample(
        limit_sample_bytes(
            sample_rows(training_pages, max_pages), size_bytes, max_bytes
        ),
        "html",
        "main_text",
    )
    pages = [parse_page(html) for html in sample["html"].to_pylist()]
    if not pages:
        return ContentModel.from_vector(prior)

    forest = Forest(
        pages * 2,
        [
            *map(marked_regions, pages),
            *([Region.UNMARKED] * len(nodes) for nodes in pages),
        ],
    )
    labels = np.tile(
        np.concatenate(list(map(_label_nodes, pages, sample["main_text"].to_pylist()))),
        2,
    )
    observed_counts = forest.expected_counts(labels, np.column_stack([labels, labels]))
    # Pages from one site share a template, so scale the prior by the page count to keep its relative weight constant.
    prior_strength = _PRIOR_STRENGTH * len(pages)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, conditionals, log_partition = forest.sum_product(
            ContentModel.from_vector(weights)
        )
        deviation = weights - prior
        loss = (
            log_partition
            - weights @ observed_counts
            + prior_strength / 2 * deviation @ deviation
        )
        return (
            loss,
            forest.expected_counts(marginals, conditionals)
            - observed_counts
            + prior_strength * deviation,
        )

    return ContentModel.from_vector(minimize(objective, prior))


def with_main_text(
    pages: DataFrame, model: ContentModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the text runs with content probability >= 0.5, space-separated in document order.

    Character references are decoded and whitespace is collapsed. Pages are processed in full, regardless of length or
    depth, without a shuffle. Null, empty or boilerplate-only pages produce an empty string. Duplicate rows are
    preserved, empty input returns no rows, and an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_to_text(
            pages, lambda batch: extract_main_text(batch, model), html_column, "string"
        ),
    )


def extract_main_text(batch: pa.StringArray, model: ContentModel) -> pa.StringArray:
    """Extract the main text of each page in a batch."""
    pages = [parse_page(html) for html in batch.to_pylist()]
    forest = Forest(pages, map(marked_regions, pages))
    content_masks = np.split(forest.sum_product(model)[0] >= 0.5, forest.bounds[1:-1])
    return pa.array(map(_join_node_text, pages, content_masks), pa.string())


def _join_node_text(nodes: list[Node], kept: Iterable[bool]) -> str:
    return " ".join(node.text for node in compress(nodes, kept) if node.text)


def _extract_node_features(nodes: list[Node], regions: list[Region]) -> list[tuple]:
    """Return one feature vector per node, with features in ``_FEATURE_PRIORS`` order."""
    rows = []
    for node, region, in_densest in zip(
        nodes, regions, _in_densest_element(nodes, regions)
    ):
        is_text = node.tag == TEXT_TAG
        parent_tag = nodes[node.parent].tag
        region_features = (
            region == Region.INSIDE,
            region == Region.OUTSIDE,
            region == Region.BOILERPLATE,
            in_densest,
            not in_densest,
        )
        text_features = (0, 0, 0, 0)
        if is_text:
            text_features = (
                min(log1p(node.chars), 6) - 4,
                node.text[-1] in ".!?。",
                parent_tag == "p",
                parent_tag in HEADING_TAGS,
            )
        rows.append(
            (
                not is_text,
                is_text,
                *region_features,
                node.link_chars / max(node.chars, 1),
                *text_features,
            )
        )
    return rows


def _in_densest_element(nodes: list[Node], regions: list[Region]) -> list[bool]:
    """Flag the subtree of the element with the highest text density score.

    The score is a weighted count of non-link characters up to three levels down, doubled if the element has a headline.
    """
    scores = [0.0] * len(nodes)
    for node, region in zip(nodes, regions):
        if node.tag == TEXT_TAG and region != Region.BOILERPLATE:
            ancestor = node.parent
            for weight in (0.6, 1.0, 0.5)[: node.depth]:
                scores[ancestor] += (
                    weight
                    * (node.chars - node.link_chars)
                    * (2 if nodes[ancestor].has_headline else 1)
                )
                ancestor = nodes[ancestor].parent
    densest_index = scores.index(max(scores))
    in_densest = [densest_index == 0]
    for index, node in enumerate(nodes[1:], 1):
        in_densest.append(index == densest_index or in_densest[node.parent])
    return in_densest


def _label_nodes(nodes: list[Node], main_text: str) -> np.ndarray:
    """Assign label 1 to text runs found in ``main_text``, matched longest first, and to elements mostly made of them."""
    unmatched_text = f" {' '.join(main_text.split())} "
    content_chars = np.zeros(len(nodes))
    for index in sorted(range(len(nodes)), key=lambda index: -len(nodes[index].text)):
        if (
            nodes[index].text
            and (padded_text := f" {nodes[index].text} ") in unmatched_text
        ):
            unmatched_text, content_chars[index] = (
                unmatched_text.replace(padded_text, " \n ", 1),
                nodes[index].chars,
            )
    for index in range(len(nodes) - 1, 0, -1):
        content_chars[nodes[index].parent] += content_chars[index]
    return (2 * content_chars > [node.chars for node in nodes]).astype(float)
