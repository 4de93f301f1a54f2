"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block independently by length, link density and stop-word density. The second
resolves uncertain blocks using their nearest good or bad neighbors.

Blocks are first filtered by markup: navigation, ads and comments are excluded, and if the page
marks up an article, only the article is classified. Article boundaries count as good neighbors,
while the boundaries of an unmarked page count as bad, so tables, verse and unsupported languages
inside an article are kept. If no text remains, the markup may be misleading: a form, a layout
container or an unclosed menu can wrap the whole page. In that case the page is parsed again
without excluding the elements that contain its main heading.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.markup import HEADINGS, Block, Page, Region, parse_page

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in into is
    it its not of on or our she so that the their there they this to was we were what when which who
    will with would you
    à au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ont
    ou par pas plus pour que qui sa se ses son sont sur un une vous
    aber als am auch auf aus bei das dass dem den der die ein eine einem einen einer er es für hat
    ich im ist mit nach nicht noch oder sich sie sind und von war wie wir wird zu zum
    al como con del el ella este fue ha las lo los más no o para pero por su sus una y ya
    """.split())
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.2
    link_density: float = 0.3
    link_density_in_article: float = 0.7
    stop_words: Set[str] = STOP_WORDS


class BlockLabel(Enum):
    """Context-free classification of a block."""

    GOOD = auto()
    NEARLY_GOOD = auto()
    DOUBTFUL = auto()
    BAD = auto()


def _is_link_list(block: Block, thresholds: BlockThresholds) -> bool:
    is_marked = block.region > Region.UNMARKED
    max_link_density = (
        thresholds.link_density_in_article if is_marked else thresholds.link_density
    )
    return block.link_chars > max_link_density * len(block.text) and block.tag != "h1"


def classify_block(
    block: Block, thresholds: BlockThresholds = BlockThresholds()
) -> BlockLabel:
    """Classify a block by length, link density and stop-word density (first pass)."""
    is_marked = block.region > Region.UNMARKED
    if _is_link_list(block, thresholds) or not is_marked and "©" in block.text:
        return BlockLabel.BAD
    if len(block.text) < thresholds.short:
        return BlockLabel.DOUBTFUL
    words = _WORD.findall(block.text.lower())
    density = sum(map(thresholds.stop_words.__contains__, words)) / max(len(words), 1)
    if density >= thresholds.many_stop_words and len(block.text) >= thresholds.long:
        return BlockLabel.GOOD
    if density >= thresholds.few_stop_words:
        return BlockLabel.NEARLY_GOOD
    return BlockLabel.DOUBTFUL if is_marked else BlockLabel.BAD


def _relabel_sibling_paragraphs(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], thresholds: BlockThresholds
) -> list[BlockLabel]:
    """Relabel bad paragraphs as doubtful if they have a good sibling and are not link lists.

    Lists of figures and quotations in other languages have few stop words. A copyright line needs
    good siblings on both sides, because a trailing one is the page's own copyright notice.
    """
    first_good, last_good = {}, {}
    for index, (block, label) in enumerate(zip(blocks, labels)):
        if label is BlockLabel.GOOD and block.tag == "p":
            first_good.setdefault(block.parent, index)
            last_good[block.parent] = index

    def should_relabel(index: int, block: Block) -> bool:
        if (
            block.tag != "p"
            or block.parent not in first_good
            or _is_link_list(block, thresholds)
        ):
            return False
        return (
            "©" not in block.text
            or first_good[block.parent] < index < last_good[block.parent]
        )

    return [
        (
            BlockLabel.DOUBTFUL
            if label is BlockLabel.BAD and should_relabel(index, block)
            else label
        )
        for index, (block, label) in enumerate(zip(blocks, labels))
    ]


def _nearest_decided(
    labels: Sequence[BlockLabel], order: Iterable[int]
) -> dict[int, int | None]:
    """Map each block index to the nearest good or bad block that precedes it in `order`."""
    nearest, last_decided = {}, None
    for index in order:
        nearest[index] = last_decided
        if labels[index] in (BlockLabel.GOOD, BlockLabel.BAD):
            last_decided = index
    return nearest


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[bool]:
    """Return whether to keep each block, resolving uncertain ones by context (second pass).

    An uncertain block takes its neighbors' label if they agree. Between a good and a bad neighbor,
    it is kept if it is nearly good, is in a marked article, or is the good block's sibling or heading.
    """
    indices = range(len(blocks))
    before = _nearest_decided(labels, indices)
    after = _nearest_decided(labels, reversed(indices))

    def should_keep(index: int) -> bool:
        block, label = blocks[index], labels[index]
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            return label is BlockLabel.GOOD
        is_marked = block.region > Region.UNMARKED
        neighbors = (before[index], after[index])
        prev_good, next_good = (
            is_marked if i is None else labels[i] is BlockLabel.GOOD for i in neighbors
        )
        if prev_good == next_good:
            return prev_good
        return (
            is_marked
            or label is BlockLabel.NEARLY_GOOD
            or blocks[neighbors[next_good]].parent == block.parent
            or (next_good and block.tag in HEADINGS)
        )

    return [should_keep(index) for index in indices]


def _select_main_text(page: Page, thresholds: BlockThresholds) -> str:
    for region in (Region.ARTICLE, Region.MAIN, Region.UNMARKED):
        blocks = [block for block in page.blocks if block.region is region]
        labels = [classify_block(block, thresholds) for block in blocks]
        if BlockLabel.GOOD not in labels:
            # A short page has no long paragraph to provide context, so promote nearly good blocks.
            labels = [
                BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label
                for label in labels
            ]
        labels = _relabel_sibling_paragraphs(blocks, labels, thresholds)
        if texts := [
            block.text
            for block, keep in zip(blocks, classify_by_context(blocks, labels))
            if keep
        ]:
            return "\n\n".join(texts)
    return ""


def main_text(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Return the content blocks of the highest-priority region with any, joined by blank lines."""
    page = parse_page(html)
    if (text := _select_main_text(page, thresholds)) or not page.wrappers:
        return text
    return _select_main_text(parse_page(html, page.wrappers), thresholds)


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a `text` column extracted from each row's full `html`, without a shuffle.

    Null, empty and textless pages produce an empty string. Malformed markup is parsed on a
    best-effort basis in linear time. Duplicate rows are preserved, and empty input returns no rows.
    An existing `text` column is replaced; all other columns are unchanged, including nulls.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (page.as_py() or b"").decode("utf-8-sig", errors="replace")
            for page in html_batch
        )
        return pa.array(
            (main_text(html, thresholds).encode() for html in decoded), pa.string()
        )

    return pages.withColumn("text", extract(col("html").cast("binary")))
