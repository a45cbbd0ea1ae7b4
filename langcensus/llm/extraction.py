"""Main-text extraction from web pages using a minimum graph cut.

Each text block of a page is a node. A classifier's log-odds that the block is content become the capacity of an
edge from the source, or to the sink if they are negative. Adjacent blocks and sibling blocks are connected by
edges whose weights grow with proximity in the DOM tree. A maximum flow then finds the minimum-cost labelling,
which keeps a short line inside the article and drops a long one surrounded by navigation.

The log-odds are the sum of a learned score from the block's *features* and a score from the page *structure*.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from langcensus.llm.arrays import to_python_strings
from langcensus.llm.flow import FlowNetwork
from langcensus.llm.frames import derive_columns, map_batches
from langcensus.llm.html_blocks import Block, Element, Page, parse_page
from langcensus.llm.logistic import fit_logistic
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Markup signals for page regions: tags, ARIA roles, class or id keywords (excluding modifiers) and headings.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|foot|gdpr|meta|modal|pager|reply|replies|side|tags)(?![a-z])|(?<![a-z])nav|nav(?![a-z])"
    r"|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disclaimer|discussion|footer|login|masthead"
    r"|menu|newsletter|notice|pagination|popup|promo|recommend|related|share|sidebar|signup|social|sponsor|subscribe"
    r"|toolbar|topbar|widget"
)
HEADER_WORDS = re.compile(r"header|(?<![a-z])head(?![a-z])")
CONTENT_WORDS = re.compile(
    r"article|(?<![a-z])(?:content|entry|main|post|story)(?![a-z])"
)
MODIFIER_NAMES = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
APPENDIX_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|comentarios|commentaires|kommentare)[\d\W]*",
    re.IGNORECASE,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("blockquote p pre".split())

# Structural log-odds of content, the cap on the absolute feature log-odds, and the pairwise cut costs. With these
# values, a paragraph outside the article is kept if content surrounds it, but not if content is on one side only.
IN_BOILERPLATE = -9.0
OUTSIDE_ARTICLE = -4.5
IN_ARTICLE = 4.0
HEADLINE = 5.0
MAX_FEATURE_LOG_ODDS = 2.5
NEXT_BLOCK_COST, SAME_PARENT_COST = 1.5, 0.25

_CAPACITY_UNITS = 1000

MarkupLabels = dict[Element, int]


class BlockFeatures(NamedTuple):
    """Features of a block, discretised so that a corpus can be aggregated into counts per feature vector."""

    word_bits: float
    link_share: float
    ends_sentence: float
    is_heading: float
    is_paragraph: float


# Prior coefficients: the intercept, followed by one weight per BlockFeatures field.
PRIOR_WEIGHTS = (-2.0, 0.4, -4.0, 0.5, 1.0, 1.0)


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 5000
) -> tuple[float, ...]:
    """Fit the block classifier on about ``sample_pages`` pages, using labels derived from their markup.

    Tasks emit only counts per feature vector. If no block is labelled, the weights stay at ``PRIOR_WEIGHTS``.
    """

    def count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for page in map(parse_page, to_python_strings(batch["html"])):
            labels = _label_elements(page)
            labelled = (block for block in page.blocks if labels[block.element])
            counts.update(
                (*_extract_block_features(block), labels[block.element] > 0)
                for block in labelled
            )
        if counts:
            yield pa.record_batch(
                list(
                    np.array([(*key, count) for key, count in counts.items()], float).T
                ),
                columns,
            )

    columns = [*BlockFeatures._fields, "is_content", "blocks"]
    sample_modulus = max(1, pages.count() // sample_pages)
    sample = pages.select("html").where(xxhash64("html") % sample_modulus == 0)
    counts_df = map_batches(
        sample, count_features, ", ".join(f"{name} double" for name in columns)
    )
    table = np.array(
        sorted(counts_df.groupBy(*columns[:-1]).sum("blocks").collect()), float
    ).reshape(-1, len(columns))
    return tuple(
        fit_logistic(
            table[:, :-2], table[:, -2], 10.0, PRIOR_WEIGHTS, counts=table[:, -1]
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in document order, one per line.

    A null or empty page, or one with no article, produces an empty string. Pages are parsed in full regardless of
    length or depth, and a block is dropped if both labels have the same cost. Rows are processed independently, so
    duplicate rows and null ids need no special handling. Other columns pass through, except that an existing
    ``text`` column is overwritten. Empty input produces empty output.
    """

    def extract(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [
                    main_text(source, weights)
                    for source in to_python_strings(batch["html"])
                ],
                pa.string(),
            )
        ]

    return derive_columns(pages, extract, "text string", drop=["html"])


def main_text(source: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(source)
    log_odds = []
    for block, structural_score in zip(page.blocks, _structural_log_odds(page)):
        feature_score = weights[0] + sum(
            weight * value
            for weight, value in zip(weights[1:], _extract_block_features(block))
        )
        log_odds.append(
            structural_score
            + min(max(feature_score, -MAX_FEATURE_LOG_ODDS), MAX_FEATURE_LOG_ODDS)
        )
    return "\n".join(
        page.blocks[index].text
        for index in select_content_by_min_cut(log_odds, _pairwise_costs(page.blocks))
    )


def select_content_by_min_cut(
    log_odds: Sequence[float], pairwise_costs: Iterator[tuple[int, int, float]]
) -> list[int]:
    """Return the indices of the content blocks in the labelling that minimises total unary and pairwise cost."""
    source, sink = len(log_odds), len(log_odds) + 1
    network = FlowNetwork(len(log_odds) + 2)
    for block, value in enumerate(log_odds):
        tail, head = (source, block) if value > 0 else (block, sink)
        network.connect(tail, head, round(abs(value) * _CAPACITY_UNITS))
    for left, right, cost in pairwise_costs:
        network.connect(
            left, right, round(cost * _CAPACITY_UNITS), round(cost * _CAPACITY_UNITS)
        )
    return sorted(network.saturate(source, sink) - {source})


def _extract_block_features(block: Block) -> BlockFeatures:
    tag = block.element.box.tag
    word_bits = min((block.text.count(" ") + 1).bit_length(), 8)
    return BlockFeatures(
        word_bits,
        round(block.link_share, 1),
        block.text[-1] in ".!?…。",
        tag in HEADINGS,
        tag in PARAGRAPHS,
    )


def _pairwise_costs(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    last_child = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            yield index - 1, index, 2 * NEXT_BLOCK_COST / max(
                2, _tree_distance(blocks[index - 1].element.box, box)
            )
        if box.parent in last_child:
            yield last_child[box.parent], index, SAME_PARENT_COST
        last_child[box.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _subtree_sums(page: Page, metric: Callable[[Block], float]) -> dict[Element, float]:
    sums = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        sums[block.element] += metric(block)
    for element in reversed(page.elements[1:]):
        sums[element.parent] += sums[element]
    return sums


def _label_elements(page: Page) -> MarkupLabels:
    """Label each element by its enclosing markup: boilerplate (-1), unlabelled (0), content (1) or article (2)."""
    sizes = _subtree_sums(page, _prose_size)
    main_ancestors = set()
    root, *elements = page.elements
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors.add(element.parent)

    labels = {root: 0}
    for element in elements:
        parent_label = labels[element.parent]
        # Page-level wrappers can look like boilerplate: they are often forms, or named after a region like the sidebar.
        is_wrapper = (
            element in main_ancestors
            or element.tag == "form"
            and sizes[element] > 0.9 * sizes[root]
        )
        is_wrapper = is_wrapper and sizes[element] > sizes[root] / 2
        labels[element] = (
            -1
            if parent_label < 0
            else _label_element(element, parent_label, is_wrapper)
        )
    return labels


def _label_element(element: Element, parent_label: int, is_wrapper: bool) -> int:
    tag, attributes = element.tag, element.attributes
    role = attributes.get("role")
    names = " ".join(
        attributes[name] for name in ("class", "id", "itemprop") if name in attributes
    )
    names = names and MODIFIER_NAMES.sub("", names)
    is_page_header = not parent_label and (
        tag == "header" or names and HEADER_WORDS.search(names)
    )
    is_content = (
        tag == "main" or role == "main" or names and CONTENT_WORDS.search(names)
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or names
        and BOILERPLATE_WORDS.search(names)
    )
    is_reply = parent_label == 2 and tag == "article"
    if not is_wrapper and (
        is_boilerplate or is_reply or is_page_header and not is_content
    ):
        return -1
    return 2 if "article" in (tag, role) else max(parent_label, bool(is_content))


def _prose_size(block: Block) -> float:
    return (
        0
        if block.element.box.tag in HEADINGS
        else len(block.text) * (1 - block.link_share)
    )


def _structural_log_odds(page: Page) -> Iterator[float]:
    labels = _label_elements(page)
    containers = _find_containers(page, labels)
    candidates = _find_candidate_blocks(page, labels, containers)
    headline = _find_headline(candidates.values(), page.title, labels)
    article_elements = _find_article_elements(
        page, candidates.values(), headline, labels, containers
    )
    for index, block in enumerate(page.blocks):
        if index not in candidates:
            yield IN_BOILERPLATE
        elif block is headline:
            yield HEADLINE
        elif block.element in article_elements:
            # Penalise link density: a list of links is navigation even inside the article.
            yield IN_ARTICLE * (1 - block.link_share**2)
        else:
            yield OUTSIDE_ARTICLE


def _find_containers(page: Page, labels: MarkupLabels) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self with multiple blocks or a higher label than its parent."""
    block_counts = _subtree_sums(page, lambda block: 1)
    root, *elements = page.elements
    containers = {root: root}
    for element in elements:
        is_container = (
            block_counts[element] > 1 or labels[element] > labels[element.parent]
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _find_candidate_blocks(
    page: Page, labels: MarkupLabels, containers: dict[Element, Element]
) -> dict[int, Block]:
    """Return the blocks not flagged as boilerplate by markup, a section heading or a copyright sign, keyed by index."""
    candidates, appendix = {}, None
    for index, block in enumerate(page.blocks):
        box = block.element.box
        if appendix and _tree_distance(box, appendix) != box.depth - appendix.depth:
            appendix = None
        if (
            box.tag in HEADINGS
            and box.tag != "h1"
            and APPENDIX_HEADING.fullmatch(block.text)
        ):
            appendix = appendix or containers[box]
        label = labels[block.element]
        if not appendix and (
            label > 0 or label == 0 and (box.tag in PARAGRAPHS or "©" not in block.text)
        ):
            candidates[index] = block
    return candidates


def _find_headline(
    candidates: Iterable[Block], title: str, labels: MarkupLabels
) -> Block | None:
    """Return the article's headline, preferring headings that are labelled content, match the title and are ``h1``."""

    def score_heading(block: Block) -> float:
        title_score = 0.5 * (block.text in title) + title.startswith(block.text)
        level_score = {"h1": 0.4, "h2": 0.1}.get(block.element.box.tag, -2)
        return (
            labels[block.element]
            + title_score
            + level_score
            - (0 if title_score else 3 * block.link_share)
        )

    headings = (
        block
        for block in candidates
        if block.element.box.tag in HEADINGS and score_heading(block) > 0
    )
    return max(headings, key=score_heading, default=None)


def _find_article_elements(
    page: Page,
    candidates: Iterable[Block],
    headline: Block | None,
    labels: MarkupLabels,
    containers: dict[Element, Element],
) -> set[Element]:
    """Return the article's elements: the container with the most prose, its matching siblings and their descendants.

    Only blocks whose label is at least the headline's are scored. Prose labelled as content gets extra weight, as
    does the container of the first paragraph after the headline.
    """
    min_label = labels[headline.element] if headline else 0
    scores = Counter()
    lead_container = None
    after_headline = False
    for block in candidates:
        container = containers[block.element]
        if labels[block.element] >= min_label and _prose_size(block):
            scores[container] += _prose_size(block)
            if container.parent and labels[container.parent] >= min_label:
                scores[containers[container.parent]] += _prose_size(block) / 3
            if after_headline and (
                block.element.box.tag in PARAGRAPHS or block.text.count(" ") >= 10
            ):
                lead_container, after_headline = container, False
        after_headline |= block is headline
    if lead_container:
        scores[lead_container] *= 5
    article_root = max(
        scores,
        key=lambda container: scores[container] * (1 + 2 * labels[container]),
        default=None,
    )
    if article_root is None:
        return set()
    while labels[article_root] == 2 and labels[article_root.parent] == 2:
        article_root = article_root.parent

    def get_signature(element: Element) -> tuple:
        return (
            element.parent,
            element.tag,
            element.attributes.get("class") or element.tag == "section" or element,
        )

    selected = set()
    signature = get_signature(article_root)
    for element in page.elements:
        if (
            element.parent in selected
            or element.parent is article_root.parent
            and get_signature(element) == signature
        ):
            selected.add(element)
    return selected
