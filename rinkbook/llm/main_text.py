"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, so the best contiguous token span has much prose and little
markup. Each score depends on the probability that the token belongs to an article, estimated by logistic
regression on the token type and its ancestors' markers. The model is trained on pages labelled with an
``article`` element and regularized towards ``PRIORS``. Its weights also apply to unlabelled pages.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain, groupby
from math import exp, fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.llm.batches import ensure_batch_size, map_texts
from rinkbook.llm.page_tokens import (
    BLOCK_TAGS,
    Markers,
    DomContext,
    Token,
    tokenize_html,
)
from rinkbook.llm.sampling import sample_rows

# Penalties for a tag that never occurs in articles and for the article's own tag. A sure article word scores 1.
TAG_COST = 3.25
ARTICLE_TAG_COST = 50
# Tag penalties shrink among low-probability words, down to this fraction, so a widget doesn't split an article.
MIN_COST_FRACTION = 0.01
# Log odds added inside and outside a labelled article. Not fitted, because they encode the training label.
IN_ARTICLE, BESIDE_ARTICLE = 12.0, -20.0
# An ``article`` element whose markers' log odds sum to less than this is treated as a teaser or comment.
TEASER_WEIGHT = -10.0
# Minimum probability-weighted word count for a page to count as having main content.
STORY_WORDS = 50
# Characters counted as one word in scripts that don't use spaces.
WORD_CHARS = 12
# Strength of the regularization towards the priors, in pages, and the number of training iterations.
PRIOR_PAGES = 0.05
FIT_STEPS = 300

# Common boilerplate markers: elements, ARIA roles, and words in a class or id. The ambiguous words also occur
# in ids generated from headings, such as ``related-work``.
BOILERPLATE_ELEMENTS = (
    "aside button dialog footer form header label menu nav select svg".split()
)
BOILERPLATE_ROLES = "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
BOILERPLATE_WORDS = (
    """ad ads adsense advert adverts advertisement banner breadcrumb breadcrumbs comment
    comments footer gdpr header masthead menu modal nav navbar navigation newsletter pagination popup promo
    replies share sidebar signup sponsored subscribe toolbar topbar widget""".split()
)
AMBIGUOUS_BOILERPLATE_WORDS = """advertising consent cookie cookies copyright notice recommended related reply sharing
    social sponsor""".split()
# Tags common in body text, including its lists and tables.
PROSE_TAGS = """b blockquote br code dd dt em h1 h2 h3 h4 h5 h6 i li ol p pre span strong sub sup td th tr
    u ul""".split()

# Prior log odds of each feature.
PRIORS = {
    "word": 1.4,
    "linked": -3.6,
    "tag": -2.0,
    **{f"tag {name}": 4.5 for name in PROSE_TAGS},
    "hidden": -30.0,
    **{f"<{name}>": -30.0 for name in BOILERPLATE_ELEMENTS},
    **{f"role:{role}": -30.0 for role in BOILERPLATE_ROLES},
    **{f".{word}": -30.0 for word in BOILERPLATE_WORDS + AMBIGUOUS_BOILERPLATE_WORDS},
    **{f"#{word}": -30.0 for word in BOILERPLATE_WORDS},
    **{f"#{word}": -9.0 for word in AMBIGUOUS_BOILERPLATE_WORDS},
}


def _words(text: str) -> int:
    return max(len(text.split()), len(text.strip()) // WORD_CHARS)


def _token_features(tag: str, in_link: bool) -> tuple[str, ...]:
    """Return the token-level features of a tag, or of a word if ``tag`` is empty."""
    if tag:
        return "tag", "tag div" if tag == "article" else f"tag {tag}"
    return ("word", "linked") if in_link else ("word",)


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + exp(min(-log_odds, 500)))


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and end of the first maximum-sum subarray, which is empty if no score is positive."""
    region = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best_total:
            region, best_total = (start, i + 1), total
    return region


def _ends_block(token: Token) -> bool:
    return token.tag in BLOCK_TAGS


def _align_to_blocks(tokens: Sequence[Token], start: int, end: int) -> range:
    while start > 0 and not _ends_block(tokens[start - 1]):
        start -= 1
    while end < len(tokens) and not _ends_block(tokens[end]):
        end += 1
    return range(start, end)


def _has_article(tokens: Iterable[Token]) -> bool:
    return any(
        token.inside.in_article is not None and token.text.strip() for token in tokens
    )


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature contributions to the log odds that a token belongs to an article."""

    log_odds: Mapping[str, float] = field(default_factory=PRIORS.copy)

    def _sum(self, features: Iterable[str]) -> float:
        return fsum(self.log_odds.get(feature, 0.0) for feature in features)

    def read(self, html: str) -> list[Token]:
        """Tokenize a page, treating its non-boilerplate ``article`` elements as the article.

        If that yields no main content, the class names may only describe the layout, as in
        ``content-sidebar-wrap``, so the first ``article`` is accepted regardless of them. An enclosing form
        is also ignored, because some sites wrap the whole page in one.
        """
        fallbacks = []

        def is_main_article(markers: Markers) -> bool:
            if (
                self._sum(m for m in markers if m[0] not in ".#" and m != "<form>")
                > TEASER_WEIGHT
            ):
                fallbacks.append(markers)
            return self._sum(markers - {"<form>"}) > TEASER_WEIGHT

        tokens = list(tokenize_html(html, self.log_odds, is_main_article))
        if not fallbacks or _has_article(tokens):
            return tokens
        if fsum(score for score in self.scores(tokens) if score > 0) >= STORY_WORDS:
            return tokens
        return list(
            tokenize_html(html, self.log_odds, lambda markers: markers == fallbacks[0])
        )

    def _evidence(self, context: DomContext, labelled: bool) -> float:
        """Return the log odds contributed by a token's DOM context on a labelled or unlabelled page."""
        if context.in_article is not None:
            return self._sum(context.in_article) + IN_ARTICLE
        return self._sum(context.marks) + labelled * BESIDE_ARTICLE

    def _prose_chance(self, context: DomContext, labelled: bool) -> float:
        return _sigmoid(self._sum(["word"]) + self._evidence(context, labelled))

    def is_likely(self, context: DomContext, labelled: bool) -> bool:
        """Return whether words in this context have an article probability above 0.5, ignoring links."""
        return self._prose_chance(context, labelled) > 0.5

    def scores(self, tokens: Sequence[Token]) -> list[float]:
        """Score each token of a page: positive for words and negative for tags."""
        labelled = _has_article(tokens)

        @cache
        def unit_score(tag: str, outside: DomContext, inside: DomContext) -> float:
            log_odds = self._sum(
                _token_features(tag, outside.in_link)
            ) + self._evidence(outside, labelled)
            if not tag:
                return _sigmoid(log_odds)
            if outside.in_article is None and inside.in_article is not None:
                return -ARTICLE_TAG_COST
            cost_fraction = max(
                self._prose_chance(outside, labelled), MIN_COST_FRACTION
            )
            return -TAG_COST * _sigmoid(-log_odds) * cost_fraction

        return [
            unit_score(tag, *contexts) * (1 if tag else _words(text))
            for tag, text, *contexts in tokens
        ]

    def main_text(self, html: str) -> str:
        """Return the blocks overlapping the best region, one per line, or "" if it is all boilerplate.

        The maximum-subarray scan alone determines both boundaries. Low-probability words between likely
        article text, such as an advert between two paragraphs, are dropped.
        """
        tokens = self.read(html)
        region = range(*best_region(self.scores(tokens)))
        is_likely = cache(partial(self.is_likely, labelled=_has_article(tokens)))
        content_indices = [
            i for i in region if tokens[i].text.strip() and is_likely(tokens[i].inside)
        ]
        if not content_indices:
            return ""
        content_span = _align_to_blocks(tokens, content_indices[0], content_indices[-1])
        selected = (
            tokens[i]
            for i in _align_to_blocks(tokens, region.start, region.stop)
            if tokens[i].tag or i not in content_span or is_likely(tokens[i].inside)
        )
        blocks = (
            "".join(token.text for token in block).split()
            for _, block in groupby(selected, _ends_block)
        )
        return "\n".join(" ".join(words) for words in blocks if words)


def _extract_training_examples(
    html: str, priors: TokenWeights
) -> Iterator[tuple[list[str], float]]:
    """Yield each feature set on a labelled page with the fraction of its tokens that belong to the article.

    Tokens inside the article that the priors classify as boilerplate count as negatives.
    """
    tokens = priors.read(html)
    counts = Counter()
    totals = Counter()
    positives = Counter()
    for tag, text, context, _ in tokens if _has_article(tokens) else ():
        counts[tag, context] += 1 if tag else _words(text)
    for (tag, context), count in counts.items():
        features = context.marks.union(_token_features(tag, context.in_link))
        totals[features] += count
        positives[features] += count * priors.is_likely(context, labelled=True)
    return (
        (sorted(features), positives[features] / count)
        for features, count in totals.items()
        if count
    )


def _fit_weights(
    examples: Sequence[tuple[list[str], int, float]], priors: Mapping[str, float]
) -> dict[str, float]:
    """Fit logistic regression weights to (feature set, page count, in-article page count) examples."""
    feature_sets, pages, positives = zip(*examples)
    names, columns = np.unique(
        np.array(list(chain(*feature_sets)), object), return_inverse=True
    )
    sizes = np.array(list(map(len, feature_sets)))
    rows = np.repeat(np.arange(len(feature_sets)), sizes)
    weights = prior_mean = np.array([priors.get(name, 0.0) for name in names])
    for _ in range(FIT_STEPS):
        probs = np.exp(-np.logaddexp(0, -np.bincount(rows, weights[columns])))
        gradient = np.bincount(
            columns, (positives - pages * probs)[rows]
        ) - PRIOR_PAGES * (weights - prior_mean)
        # All features in a set are updated together, so the Newton step is damped by the set size.
        curvatures = (
            np.bincount(columns, (sizes * pages * probs * (1 - probs))[rows])
            + PRIOR_PAGES
        )
        weights = weights + np.clip(gradient / curvatures, -0.25, 0.25)
    return dict(zip(names, weights.tolist()))


def fit_token_weights(
    pages: DataFrame,
    key: str = "page_id",
    html: str = "html",
    sample_pages: int = 2000,
    priors: Mapping[str, float] = PRIORS,
) -> TokenWeights:
    """Fit feature weights on a sample of at most ``sample_pages`` pages with an ``article`` element.

    Pages are weighted equally regardless of length. Returns the priors if there are no labelled pages.
    """
    prior_model = TokenWeights(dict(priors))
    fields = pa.struct({"features": pa.list_(pa.string()), "share": pa.float64()})

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_extract_training_examples(text.as_py(), prior_model))
                for text in texts
            ],
            pa.list_(fields),
        )

    html_df = pages.select(F.col(key).alias("id"), F.col(html).alias("html"))
    sample = sample_rows(
        html_df.filter(F.col("html").rlike(r"(?i)<article[\s>]")), sample_pages
    )
    examples_col = map_texts(
        featurize, "html", "array<struct<features: array<string>, share: double>>"
    )
    counts = (
        sample.select(examples_col.alias("observed"))
        .select(F.inline("observed"))
        .groupBy("features")
        .agg(F.count("*"), F.round(F.sum("share"), 6))
    )
    examples = sorted(counts.collect())
    return (
        TokenWeights({**priors, **_fit_weights(examples, priors)})
        if examples
        else prior_model
    )


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    keep: Sequence[str] = ("page_id",),
    html: str = "html",
) -> DataFrame:
    """Return the ``keep`` columns and the extracted main ``text`` of every page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by newlines. A null page, or one with only markup and boilerplate, yields an empty string.
    """

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array(
            [weights.main_text(text.as_py()) for text in texts], pa.string()
        )

    return ensure_batch_size(
        pages.select(*keep, map_texts(extract, html, "string").alias("text"))
    )
