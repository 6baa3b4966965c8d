"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, using weights learned from labelled pages, and one linear scan
finds the contiguous token span with the highest sum (Pasternack and Roth, "Extracting Article Text from the
Web with Maximum Subsequence Segmentation", 2009). An element marked up as a menu, advert, comment or other
boilerplate (the "furniture" token kind) scores as a single tag and yields no text, even inside the article.

Tags within the article have a negligible penalty, which preserves its tables and short paragraphs. If the markup
does not identify the article, a first scan locates its element and a second scan trims that element's ends.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.llm.markup import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    LIST_BLOCKS,
    TEXT_BLOCKS,
    Page,
    parse_page,
)
from goalmart.llm.texts import map_text_blocks
from goalmart.llm.training import SampleLimits, sample_by_class

SAMPLE_BOUND = SampleLimits(rows=1000, text_bytes=16 << 20)
_SMALLEST_WEIGHT, _SMOOTHING = 1e-6, 0.002

# Default weight for each token kind, used unless the kind appears in the labelled pages.
DEFAULT_WEIGHTS = {
    "word": 1.0,
    "link word": _SMALLEST_WEIGHT,
    "article word": 5.0,
    "word beside the article": _SMALLEST_WEIGHT,
    "inline tag": -_SMALLEST_WEIGHT,
    "text block tag": -_SMALLEST_WEIGHT,
    "list tag": -1.0,
    "link tag": -4.0,
    "container tag": -4.0,
    "article tag": -_SMALLEST_WEIGHT,
    "furniture": -4.0,
}
_TAG_KINDS = {
    **dict.fromkeys(TEXT_BLOCKS, "text block tag"),
    **dict.fromkeys(LIST_BLOCKS, "list tag"),
    **dict.fromkeys(CONTAINERS, "container tag"),
}


def max_subarray(scores: Iterable[float]) -> range:
    """Return the first contiguous range with the highest positive sum, or an empty range if no score is positive."""
    best = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best, best_sum = range(start, i + 1), running_sum
    return best


class _PrefixSums:
    """Prefix sums of per-token counts for constant-time range queries. Hidden tokens count as zero."""

    def __init__(self, counts: Iterable[int], is_hidden: Iterable[bool]):
        self._before = [
            0,
            *accumulate(
                0 if hidden else count
                for count, hidden in zip(counts, is_hidden, strict=True)
            ),
        ]
        self.total = self._before[-1]

    def within(self, *spans: range) -> int:
        """Return the sum over the intersection of the spans."""
        start = max(span.start for span in spans)
        stop = min(span.stop for span in spans)
        return self._before[stop] - self._before[start] if start < stop else 0

    def is_mostly_in(self, span: range) -> bool:
        return 2 * self.within(span) > self.total


class _PageLayout:
    """A parsed page with per-token word counts and the article location indicated by its markup."""

    def __init__(self, page: Page):
        self.page = page
        self.words = [len(text.split()) for text in page.texts]
        self.furniture = self._true_furniture()
        self.is_hidden = page.covered(self.furniture)
        self.shown = _PrefixSums(self.words, self.is_hidden)
        self.titles = _PrefixSums((name == "h1" for name in page.names), self.is_hidden)
        self.in_article = self._marked_article()

    def _leads(self) -> list[int]:
        """Return candidate content starts: `main`, the title, and the first `article` unless a heading precedes it."""
        names = self.page.names
        content_starts = [names.index(name) for name in ("main", "h1") if name in names]
        if "article" in names:
            article_start = names.index("article")
            is_boilerplate = self.page.covered(self.page.ranges["furniture"])
            if all(
                is_boilerplate[i] for i in range(article_start) if names[i] in HEADINGS
            ):
                content_starts.append(article_start)
        return content_starts

    def _true_furniture(self) -> list[range]:
        """Return the boilerplate spans, excluding elements that wrap the main content.

        A wrapper contains a candidate content start and most words outside other boilerplate. A `header` or `nav`
        only qualifies if it is unclosed, so the site name is never extracted in place of a missing article.
        """
        names = self.page.names
        content_starts = self._leads()
        confirmed = []
        ambiguous = []
        for span in self.page.ranges["furniture"]:
            is_site_header = names[span.start] in (
                "header",
                "nav",
            ) and self.page.is_closed(span)
            (
                ambiguous
                if any(start in span for start in content_starts) and not is_site_header
                else confirmed
            ).append(span)
        if not ambiguous:
            return confirmed
        word_counts = _PrefixSums(self.words, self.page.covered(confirmed))
        return confirmed + [
            span for span in ambiguous if not word_counts.is_mostly_in(span)
        ]

    def _foremost(self, spans: list[range]) -> list[range]:
        """Drop teasers by keeping the longest span with a title or most of the page's words, or all if none qualify."""
        candidates = [
            span
            for span in spans
            if self.titles.within(span) or self.shown.is_mostly_in(span)
        ]
        return [max(candidates, key=self.shown.within)] if candidates else spans

    def _marked_article(self) -> list[bool] | None:
        """Return a token mask for `article`, falling back to `main`, unless the title and most words are elsewhere."""
        for role in ("article", "main"):
            spans = self._foremost(self.page.ranges[role])
            word_count = sum(map(self.shown.within, spans))
            if word_count and (
                2 * word_count > self.shown.total
                or not self.titles.total
                or any(map(self.titles.within, spans))
            ):
                return self.page.covered([self.page.inner(span) for span in spans])
        return None

    def article_around(self, span: range) -> list[bool]:
        """Return a token mask for the smallest container with a title and most of the span's words.

        On a page without a title, the container must hold all of the span's words. If no container qualifies,
        the mask covers the whole page except containers (other than table cells) with none of the span's words.
        """
        containers = self.page.ranges["content"] + self.page.ranges["box"]
        span_words = self.shown.within(span)
        if self.titles.total:
            enclosing = [
                elem
                for elem in containers
                if self.titles.within(elem)
                and 2 * self.shown.within(elem, span) > span_words
            ]
        else:
            enclosing = [
                elem
                for elem in containers
                if self.shown.within(elem, span) == span_words
            ]
        if enclosing:
            return self.page.covered([self.page.inner(min(enclosing, key=len))])
        excluded = [
            elem
            for elem in containers
            if not self.shown.within(elem, span) and self.page.names[elem.start] != "td"
        ]
        return [not is_excluded for is_excluded in self.page.covered(excluded)]

    def plain_tokens(self) -> list[tuple[str, int]]:
        """Return each token's kind and count, ignoring article and boilerplate markup."""
        return [
            (
                (_TAG_KINDS.get(name) or ("link tag" if in_link else "inline tag"), 1)
                if name
                else ("link word" if in_link else "word", word_count)
            )
            for name, word_count, in_link in zip(
                self.page.names, self.words, self.page.in_link, strict=True
            )
        ]

    def tokens(self) -> list[tuple[str, int]]:
        """Return each token's kind and count, accounting for article and boilerplate markup."""
        tokens = self.plain_tokens()
        boilerplate_starts = {span.start for span in self.furniture}
        for i, name in enumerate(self.page.names):
            is_inside = self.in_article is not None and self.in_article[i]
            if self.is_hidden[i]:
                tokens[i] = (
                    "furniture",
                    int(i in boilerplate_starts and not is_inside),
                )
            elif is_inside:
                tokens[i] = (
                    ("article tag", 1) if name else ("article word", self.words[i])
                )
            elif self.in_article and not name:
                tokens[i] = ("word beside the article", self.words[i])
        return tokens

    def tokens_within(self, in_article: list[bool]) -> list[tuple[str, int]]:
        """Reclassify `tokens` for an inferred article. Link tags keep their penalty because they may be menus."""
        tokens = self.tokens()
        for i, (kind, count) in enumerate(tokens):
            if not self.page.names[i] and not in_article[i]:
                tokens[i] = ("word beside the article", count)
            elif self.page.names[i] and in_article[i] and kind != "link tag":
                tokens[i] = ("article tag", count)
        return tokens

    def text_of(self, span: range) -> str:
        """Return the text of the blocks that overlap the span, one per line."""
        if not span:
            return ""
        names = self.page.names
        start = span.start
        end = span.stop
        while start > 0 and names[start - 1] not in BLOCKS:
            start -= 1
        while end < len(names) and names[end] not in BLOCKS:
            end += 1
        blocks: list[list[str]] = [[]]
        for i in range(start, end):
            if names[i] in BLOCKS:
                blocks.append([])
            elif not self.is_hidden[i]:
                blocks[-1].append(_unescape_html(self.page.texts[i]))
        return "\n".join(
            filter(
                None, (" ".join("".join(parts).split()) for parts in blocks if parts)
            )
        )


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return text


def main_text(html: str, weights: Mapping[str, float]) -> str:
    def find_best_span(tokens: list[tuple[str, int]]) -> range:
        return max_subarray(weights[kind] * count for kind, count in tokens)

    layout = _PageLayout(parse_page(html))
    span = find_best_span(layout.tokens())
    if span and layout.in_article is None:
        span = find_best_span(layout.tokens_within(layout.article_around(span)))
    return layout.text_of(span)


def fit_weights(labelled_pages: Sequence[str]) -> dict[str, float]:
    """Estimate each token kind's log-odds of being in the article, clamped positive for words and negative for tags.

    A page is labelled by an `article` or `main` element around its main text. Each page is also counted with its
    article and boilerplate markup ignored, to learn the weights for pages without semantic markup.
    """
    weights = dict(DEFAULT_WEIGHTS)
    layouts = [
        layout
        for html in labelled_pages
        if (layout := _PageLayout(parse_page(html))).in_article
    ]
    for get_tokens in (_PageLayout.tokens, _PageLayout.plain_tokens):
        inside, outside = Counter(), Counter()
        for layout in layouts:
            for (kind, count), is_inside in zip(
                get_tokens(layout), layout.in_article, strict=True
            ):
                (inside if is_inside else outside)[kind] += count
        for kind in inside + outside:
            inside_freq, outside_freq = (
                counts[kind] / max(counts.total(), 1) + _SMOOTHING
                for counts in (inside, outside)
            )
            sign = math.copysign(1, DEFAULT_WEIGHTS[kind])
            weights[kind] = sign * max(
                sign * math.log(inside_freq / outside_freq), _SMALLEST_WEIGHT
            )
    return weights


def learn_weights(
    pages: DataFrame, html_col: str = "html", limits: SampleLimits = SAMPLE_BOUND
) -> dict[str, float]:
    """Fit weights on pages with article markup, sampled up to `limits`. Return the defaults if there are none."""
    is_labelled = F.when(F.col(html_col).rlike(r"(?i)<(article|main)[\s>]"), True)
    labelled = pages.select(F.col(html_col).alias("html"), is_labelled.alias("label"))
    return fit_weights(sample_by_class(labelled, "html", "label", limits).get(True, []))


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    html_col: str = "html",
) -> DataFrame:
    """Add `text`: the top-scoring span's blocks in page order, one per line, unescaped and with whitespace collapsed.

    A null or boilerplate-only page yields an empty string. All rows are preserved, including duplicates, an
    existing `text` column is overwritten, and no shuffle is required.
    """

    def extract(block: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in block.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_text_blocks(extract, html_col, "string"))
