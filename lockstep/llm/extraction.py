"""Main content extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

The probability p that a token is main content is estimated from labelled pages. A word scores -log(1 - p), which is
positive, and a tag scores log(p), which is negative. A single pass finds the token span with the highest sum.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.markup import (
    INLINE_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Token,
    find_marked_content,
    tokenize,
)
from lockstep.llm.training import collect_labelled_sample

# Prior probability that each token kind is main content. Each prior is weighted as one observation.
_PRIORS = {
    "word": 0.65,
    "link word": 0.1,
    "inline": 0.95,
    "paragraph": 0.85,
    "container": 0.05,
    "furniture": 0.2,
}

# Prior for any token outside the page's marked content element.
_PRIOR_OUTSIDE = 0.01

# (token kind, zone, element name, element label). The zone is inside or outside the marked content element, or
# unmarked if the page has none. Features not seen in training back off to the first two fields.
Feature = tuple[str, ...]


@dataclass(frozen=True)
class ContentModel:
    """Maps each token feature to the probability that the token is main content."""

    probabilities: dict[Feature, float] = field(default_factory=dict)

    def main_text(self, html: Column | str) -> Column:
        """Return a column with each page's main content, one block per line, with whitespace collapsed.

        The text is empty if the page is null or has no words outside its boilerplate.
        """

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.extract(page.as_py() or "") for page in pages),
                pa.string(),
                size=len(pages),
            )

        return extract_main_text(html)

    def extract(self, html: str) -> str:
        """Extract the main text of one page, expanding the highest-scoring span to block boundaries."""
        tokens = tokenize(html)
        features = _extract_features(tokens, find_marked_content(tokens))
        weights = {feature: self.weight(feature) for feature in set(features)}
        start, stop = max_sum_span(
            weights[feature] * size
            for feature, size in zip(features, _token_sizes(tokens))
        )
        if start == stop:
            return ""
        while start and not _ends_block(tokens[start - 1]):
            start -= 1
        while stop < len(tokens) and not _ends_block(tokens[stop]):
            stop += 1
        parts = (
            "\n" if _ends_block(token) else (token[1] or "").replace("\n", " ")
            for token in tokens[start:stop]
        )
        return "\n".join(
            " ".join(words)
            for words in map(str.split, "".join(parts).split("\n"))
            if words
        )

    def weight(self, feature: Feature) -> float:
        """Return the score of a single word or tag."""
        probability = (
            self.probabilities.get(feature)
            or self.probabilities.get(feature[:2])
            or _prior(feature)
        )
        return (
            -log(1 - probability) if feature[0].endswith("word") else log(probability)
        )


def train_content_model(
    pages: DataFrame, max_pages: int = 1000, max_bytes: int = 16 << 20
) -> ContentModel:
    """Train on a sample of distinct `pages` (html), limited to `max_pages` and `max_bytes`.

    Labels come from the markup: an element that marks the main content, such as `article`, identifies the content
    tokens. Each marked page is counted once as is and once with the marker masked, so that the weights generalise
    to unmarked pages. If no page is marked, the model falls back to the priors.
    """
    sample = collect_labelled_sample(
        pages.select(F.lit(0).alias("label"), F.col("html").alias("text")),
        max_pages,
        max_bytes,
    )
    total_counts = Counter()
    content_counts = Counter()
    for html in sample["text"].to_pylist():
        tokens = tokenize(html)
        if content := find_marked_content(tokens):
            marked_features = _extract_features(tokens, content)
            sizes = _token_sizes(tokens)
            content.name, content.label = "div", ""
            for position, (size, *variants) in enumerate(
                zip(sizes, marked_features, _extract_features(tokens, None))
            ):
                for feature in (*variants, *(feature[:2] for feature in variants)):
                    total_counts[feature] += size
                    content_counts[feature] += size * (
                        content.start <= position < content.stop
                    )
    probabilities = {}
    for feature in sorted(total_counts, key=len):
        prior = probabilities.get(feature[:2], _prior(feature))
        probabilities[feature] = min(
            (content_counts[feature] + prior) / (total_counts[feature] + 1), 1 - 1e-9
        )
    return ContentModel(probabilities)


def max_sum_span(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum span (Kadane's algorithm), empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, position + 1)
            best_sum = running_sum
    return best_span


def _prior(feature: Feature) -> float:
    return _PRIOR_OUTSIDE if feature[1] == "outside" else _PRIORS[feature[0]]


def _token_sizes(tokens: Sequence[Token]) -> list[int]:
    return [1 if text is None else len(text.split()) for _, text in tokens]


def _ends_block(token: Token) -> bool:
    return token[1] is None and token[0].name not in INLINE_TAGS


def _extract_features(
    tokens: Sequence[Token], content: Element | None
) -> list[Feature]:
    zones = ["outside" if content else "unmarked"] * len(tokens)
    if content:
        zones[content.start : content.stop] = ["inside"] * (
            content.stop - content.start
        )
    return [
        (_token_kind(element, text), zone, element.name, element.label)
        for (element, text), zone in zip(tokens, zones)
    ]


def _token_kind(element: Element, text: str | None) -> str:
    if text is not None:
        return "link word" if element.in_link else "word"
    if element.is_furniture:
        return "furniture"
    return (
        "inline"
        if element.name in INLINE_TAGS
        else "paragraph" if element.name in PARAGRAPH_TAGS else "container"
    )
