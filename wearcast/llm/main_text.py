"""Main text extraction from web pages, based on text density over blocks of lines.

Stripping the markup turns a page into a list of lines, with blanks where it had only layout or links. Text density
is the sum of line lengths over a sliding window. An article appears as a region where the density reaches a
threshold, ending where it drops to zero. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.frames import restore_passthrough_columns, alias_passthrough_columns
from wearcast.llm.markup import Element, Line, parse_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD = 80

_MENU_LINK_DENSITY = 0.6
# Score multipliers for regions that are marked up as content or contain the title.
_CONTENT_WEIGHT = 10
_TITLE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD
) -> DataFrame:
    """Extract the article from each page's full ``html``, adding ``text`` (one line per block) and ``n_chars``.

    ``surge`` is the density threshold in characters per ``window`` lines, capped at the page's maximum density.
    Null or empty html and pages without an article produce an empty string. Ties resolve to the first region.
    Rows are processed independently, so null and duplicate ids are preserved. Other columns pass through unless
    they share an output's name.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", window, surge) for page in html],
            pa.string(),
        )

    df = alias_passthrough_columns(pages, "html").withColumn(
        "text", extract(F.col("html").cast("string"))
    )
    return restore_passthrough_columns(
        df.withColumn("n_chars", F.length("text").cast("long")),
        pages,
        "text",
        "n_chars",
    )


def extract_page_text(
    html: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD
) -> str:
    """Return the text of the highest-scoring dense region, plus its title and any regions in matching containers."""
    layout = _PageLayout(*parse_lines(html.removeprefix("\N{BYTE ORDER MARK}")))
    lines = list(layout.spaced_lines(window))
    region_bounds = find_dense_regions(
        [len(line.text) if line else 0 for line in lines], window, surge
    )
    if not region_bounds:
        return ""
    regions = {
        bounds: [line for line in lines[slice(*bounds)] if line]
        for bounds in region_bounds
    }
    best_region = max(regions.values(), key=layout.weight)
    selected_bounds = [
        bounds
        for bounds, region in regions.items()
        if layout.kind(region) == layout.kind(best_region)
    ]
    article_lines = [line for bounds in selected_bounds for line in regions[bounds]]
    if not any(map(_is_title, article_lines)):
        preceding = [
            line
            for line in lines[
                max(selected_bounds[0][0] - 3 * window, 0) : selected_bounds[0][0]
            ]
            if line
        ]
        article_lines = (
            next(
                (
                    preceding[i:]
                    for i in range(len(preceding))
                    if _is_title(preceding[i])
                ),
                [],
            )
            + article_lines
        )
    return "\n".join(line.text for line in article_lines)


def find_dense_regions(
    lengths: Sequence[int], window: int, surge: int
) -> list[tuple[int, int]]:
    """Return the (start, stop) line ranges where the sliding-window sum stays positive and reaches the threshold.

    The threshold is ``surge`` or the maximum window sum, whichever is lower.
    """
    prefix_sums = [0] * window + list(accumulate(lengths))
    densities = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold = min(surge, max(densities, default=0))
    runs = (
        list(indices)
        for has_text, indices in groupby(
            range(len(densities)), lambda i: densities[i] > 0
        )
        if has_text
    )
    return [
        (run[0], run[-1] + 1)
        for run in runs
        if max(densities[run[0] : run[-1] + 1]) >= threshold
    ]


def _is_title(line: Line) -> bool:
    return line.block.tag == "h1"


class _PageLayout:
    """The lines of a page that remain after markup-based boilerplate removal, and the spacing between them."""

    def __init__(self, lines: list[Line], blocks: list[Element]):
        self._blocks = blocks
        text_lengths = self._totals((line.block, len(line.text)) for line in lines)
        title_counts = self._totals(
            (line.block, 1) for line in lines if _is_title(line)
        )
        content_counts = self._totals(
            (block, 1) for block in blocks if block.is_content and not block.is_doubtful
        )
        self._in_content = self._inherited(
            block for block in blocks if block.is_content
        )
        self._in_article = self._inherited(
            block for block in blocks if block.tag == "article"
        )

        def is_boilerplate(block: Element) -> bool:
            # Keep a suspected boilerplate block if it wraps the whole article or is the header containing its title.
            is_wrapper = (
                title_counts[block] or content_counts[block]
            ) and 2 * text_lengths[block] > text_lengths[blocks[0]]
            is_headline = title_counts[block] and block in self._in_content
            return not is_headline and not (is_wrapper and block.tag != "header")

        boilerplate_blocks = self._inherited(
            block for block in blocks if block.is_doubtful and is_boilerplate(block)
        )
        self._lines = [line for line in lines if line.block not in boilerplate_blocks]
        if any(
            _is_title(line) and line.block in self._in_article for line in self._lines
        ):
            self._lines = [
                line for line in self._lines if line.block in self._in_article
            ]

        line_counts = self._totals((line.block, 1) for line in self._lines)
        self._box = {blocks[0]: blocks[0]}
        for block in blocks[1:]:
            parent_block = block.parent.block
            is_container = block.is_content or block.is_box and line_counts[block] > 1
            is_inside_article = (
                parent_block in self._in_article and block.tag != "article"
            )
            self._box[block] = (
                block
                if is_container and not is_inside_article
                else self._box[parent_block]
            )

    def spaced_lines(self, window: int) -> Iterator[Line | None]:
        """Yield lines with None for blanks: ``window`` between containers and one per menu line outside an article."""
        for _, lines in groupby(self._lines, lambda line: self._box[line.block]):
            for line in lines:
                if line.block.is_prose or line.link_length <= _MENU_LINK_DENSITY * len(
                    line.text
                ):
                    yield line
                elif line.block not in self._in_article:
                    yield None
            yield from [None] * window

    def weight(self, region: list[Line]) -> int:
        """Score a region by its non-link text length, boosted if it is marked up as content or contains a title."""
        score = sum(len(line.text) - line.link_length for line in region)
        score *= _CONTENT_WEIGHT if region[0].block in self._in_content else 1
        return score * (_TITLE_WEIGHT if any(map(_is_title, region)) else 1)

    def kind(self, region: list[Line]) -> object:
        """Return a key that groups an article's regions by container, or by sibling containers of the same class."""
        container = self._box[region[0].block]
        return (
            (container.parent, container.tag, container.classes)
            if container.classes or container.tag == "section"
            else container
        )

    def _totals(self, block_counts: Iterator[tuple[Element, int]]) -> Counter:
        totals = Counter()
        for block, count in block_counts:
            totals[block] += count
        for block in reversed(self._blocks[1:]):
            if block in totals:
                totals[block.parent.block] += totals[block]
        return totals

    def _inherited(self, roots: Iterator[Element]) -> set[Element]:
        subtree_blocks = set(roots)
        for block in self._blocks[1:]:
            if block.parent.block in subtree_blocks:
                subtree_blocks.add(block)
        return subtree_blocks
