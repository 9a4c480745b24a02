"""Main text extraction from web pages using maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
Each word is scored by its probability of being content, and each tag incurs a penalty that grows with its probability
of being boilerplate. A single linear scan finds the contiguous span with the highest total score.

Probabilities come from a logistic regression trained on labelled pages. Its features cover the names and roles of a
token's enclosing elements, the page's headline and densest text, and the length and link density of the token's line.
No single feature acts as a hard rule.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.layouts import labelled_page
from metrolens.llm.markup import Element, Token, tokenize_page
from metrolens.llm.support.arrays import lengths_to_offsets
from metrolens.llm.support.frames import column, deterministic_rand, with_kernel_columns

# Number of content words needed to offset one tag that is certain to be boilerplate.
TAG_COST = 3.25
# Words in the selected span with a content probability below this threshold are dropped (e.g. inline ads).
INTERRUPTION_COST = 0.3
MAX_EXAMPLES = 2_000_000
_WORD, _TAG = "word ", "tag "
_STEPS, _RIDGE = 150, 0.03


@dataclass(frozen=True)
class ContentModel:
    """Logistic regression weights: each word or tag feature's contribution to the log odds of being content."""

    weights: Mapping[str, float]


def fit_content_model(
    pages_df: DataFrame,
    *,
    id_col: str = "page_id",
    html_col: str = "html",
    label_col: str | None = None,
    max_pages: int = 2000,
    composed_pages: int = 3000,
) -> ContentModel:
    """Train on ``composed_pages`` synthetic pages from ``layouts`` and up to ``max_pages`` whole labelled pages.

    ``label_col`` holds each page's main text, one line per block. Labelled pages are sampled from ``pages_df`` by id.
    Rows with a null label or null HTML are skipped. If ``label_col`` is not set or the input is empty, the model is
    trained on synthetic pages only.
    """
    seeds_df = pages_df.sparkSession.range(composed_pages)
    training_df = seeds_df.mapInArrow(
        _generate_synthetic_pages, "html string, label string"
    )
    if label_col:
        labelled_df = pages_df.select(
            column(html_col).cast("string"),
            column(label_col).cast("string"),
            deterministic_rand(column(id_col)),
        )
        labelled_df = labelled_df.toDF("html", "label", "draw").dropna()
        sampled_df = labelled_df.filter(
            F.col("draw") * labelled_df.count() < 1.2 * max_pages
        )
        training_df = training_df.union(
            sampled_df.orderBy("draw", "html").limit(max_pages).drop("draw")
        )
    counts_df = training_df.mapInArrow(
        _count_examples, "features string, content long, seen long"
    )
    examples = (
        counts_df.groupBy("features")
        .sum("content", "seen")
        .limit(MAX_EXAMPLES + 1)
        .toArrow()
    )
    if examples.num_rows > MAX_EXAMPLES:
        raise ValueError(
            f"The sample has over {MAX_EXAMPLES} kinds of token; lower max_pages."
        )
    return ContentModel(
        _fit_logistic_regression(*examples.sort_by("features").columns)
        if examples.num_rows
        else {}
    )


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Text scored as boilerplate (menus, forms, ads, reader comments) is removed even within the selected span.

    Null or empty pages, and pages without content, produce an empty string. Pages are never truncated, and ties
    between spans resolve to the first. Rows are processed independently without a shuffle, so duplicate rows and
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    return with_kernel_columns(
        pages_df,
        column(html_col).cast("string"),
        lambda: _Extractor(model).extract,
        "text string",
    )


def find_max_scoring_span(scores: Sequence[float]) -> slice:
    """Return the first, shortest slice of ``scores`` with the highest positive sum, or an empty slice if none."""
    best_total = 0.0
    best_span = slice(0, 0)
    total = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        total += score
        if total > best_total:
            best_total, best_span = total, slice(start, end)
        elif total <= 0:
            total, start = 0.0, end
    return best_span


class _Extractor:
    def __init__(self, model: ContentModel) -> None:
        self._weights = model.weights
        self._known = {name.partition(" ")[2] for name in model.weights}
        self._chance = lru_cache(maxsize=1 << 14)(self._probability)

    def extract(self, pages: pa.Array) -> dict[str, pa.Array]:
        return {
            "text": pa.array(
                [self._main_text(page or "") for page in pages.to_pylist()]
            )
        }

    def _main_text(self, page: str) -> str:
        tokens = tokenize_page(page, self._known)
        scored_tokens = [
            (token, self._chance(token.setting, token.shape)) for token in tokens
        ]
        span = find_max_scoring_span(
            [
                prob * token.words if token.words else _token_cost(token, prob)
                for token, prob in scored_tokens
            ]
        )
        content_tokens = [
            token
            for token, prob in scored_tokens[span]
            if prob >= INTERRUPTION_COST or not token.words
        ]
        return "\n".join(text for _, text in _iter_lines(content_tokens) if text)

    def _probability(self, context: frozenset[str], shape: tuple[str, ...]) -> float:
        return (
            1
            + math.tanh(
                math.fsum(
                    self._weights.get(feature, 0)
                    for feature in _build_features(context, shape)
                )
                / 2
            )
        ) / 2


def _token_cost(token: Token, prob: float) -> float:
    """Return a tag's penalty as a negative score, or 0 for whitespace.

    Uncertain tags get a small penalty to avoid separating a short headline from its article.
    """
    return 0.0 if token.text else TAG_COST * (prob - 1) ** 3


def _build_features(context: frozenset[str], shape: tuple[str, ...]) -> list[str]:
    return [(_WORD if shape else _TAG) + name for name in ("#any", *context, *shape)]


def _iter_lines(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    """Yield (token count, text) for each line. The tags between two lines yield one entry with empty text."""
    for _, group in groupby(tokens, lambda token: token.text is None):
        texts = [token.text or "" for token in group]
        yield len(texts), " ".join("".join(texts).split())


def _label_tokens(tokens: Sequence[Token], main_text: str) -> list[bool]:
    """Label words as content if their line is in ``main_text``, and tags if in or around those words' container."""
    content_lines = {" ".join(line.split()) for line in main_text.splitlines()} - {""}
    in_content_line = [
        text in content_lines
        for num_tokens, text in _iter_lines(tokens)
        for _ in range(num_tokens)
    ]
    content_idx = [
        i for i, token in enumerate(tokens) if in_content_line[i] and token.words
    ]
    if not content_idx:
        return [False] * len(tokens)
    last_ancestors = set(_iter_ancestors(tokens[content_idx[-1]].element))
    container, *ancestors = [
        node
        for node in _iter_ancestors(tokens[content_idx[0]].element)
        if node in last_ancestors and node.name != "p"
    ]
    if container.name not in ("", "body"):
        content_idx += [
            i for i, token in enumerate(tokens) if token.element is container
        ]
    span = range(min(content_idx) - 1, max(content_idx) + 2)
    ancestor_set = set(ancestors)
    return [
        (
            in_content_line[i]
            if token.words
            else i in span or token.element in ancestor_set
        )
        for i, token in enumerate(tokens)
    ]


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _generate_synthetic_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, labels = zip(*map(labelled_page, batch["id"].to_pylist()), strict=True)
        yield pa.record_batch({"html": pages, "label": labels})


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count examples per feature set, deduplicating within each page so long pages do not outweigh short ones."""
    total_counts = Counter()
    content_counts = Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        tokens = tokenize_page(row["html"])
        for feature_key, is_content in set(
            zip(
                [token[:2] for token in tokens],
                _label_tokens(tokens, row["label"]),
                strict=True,
            )
        ):
            total_counts[feature_key] += 1
            content_counts[feature_key] += is_content
    if total_counts:
        features = [
            "\n".join(sorted(_build_features(*feature_key)))
            for feature_key in total_counts
        ]
        yield pa.record_batch(
            {
                "features": features,
                "content": list(map(content_counts.get, total_counts)),
                "seen": list(total_counts.values()),
            }
        )


def _fit_logistic_regression(
    features: pa.ChunkedArray,
    content_counts: pa.ChunkedArray,
    total_counts: pa.ChunkedArray,
) -> dict[str, float]:
    """Fit L2-regularized logistic regression with Adam-style updates, weighting examples by ``total_counts``."""
    feature_lists = pc.split_pattern(features.combine_chunks(), "\n")
    encoded = pc.list_flatten(feature_lists).dictionary_encode()
    sizes = pc.list_value_length(feature_lists).to_numpy()
    feature_idx = encoded.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(sizes)[:-1]
    content_counts = content_counts.to_numpy()
    total_counts = total_counts.to_numpy()
    weights, first_moment, second_moment = np.zeros((3, len(encoded.dictionary)))
    for step in range(_STEPS):
        probs = (1 + np.tanh(np.add.reduceat(weights[feature_idx], offsets) / 2)) / 2
        gradient = (
            np.bincount(
                feature_idx, np.repeat(probs * total_counts - content_counts, sizes)
            )
            + _RIDGE * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            0.6 * (1 - step / _STEPS) * first_moment / np.sqrt(second_moment + 1e-12)
        )
    return dict(zip(encoded.dictionary.to_pylist(), weights.tolist(), strict=True))
