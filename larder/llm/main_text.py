"""Extract the main article text from web pages by removing site templates.

Each element's subtree gets a content hash (with text) and a structural hash (without). Spark counts
the hashes per host, and subtrees that recur across many pages of a host are removed: notices by
content hash, and menus, ads and footers by structural hash, even when their text varies. Semantic
markup is also used to detect boilerplate, and is the only signal for hosts with few pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, fields
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.llm import corpus
from larder.llm.page_tree import (
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
)
from larder.llm.storage import materialize
from larder.operators.joins import Lookup

PERIPHERAL_TAGS = frozenset(["aside", "footer", "header", "nav"])
LAYOUT_TAGS = frozenset(["center", "div"])

# A structure that holds more than this fraction of its host's text may contain the articles.
MAX_HEADER_FOOTER_SHARE = 0.2

# Minimum fraction of a page's remaining text that an element needs to be selected as the article.
SHARE_UNDER_HEADLINE = 0.2
SHARE_WITHOUT_HEADLINE = 0.6

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class SiteTemplate:
    """A host's subtree hashes: recurring, sitewide, and sitewide with little text (``frame``)."""

    recurring: frozenset[int] = frozenset()
    sitewide: frozenset[int] = frozenset()
    frame: frozenset[int] = frozenset()


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.05,
    sitewide_share: float = 0.6,
) -> DataFrame:
    """Replace ``html`` in (``url``, ``html``, ...) rows with the article ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, produce an empty string.

    A subtree is recurring if it appears on at least ``min_pages`` distinct pages of a host and at
    least ``min_share`` of them. It is sitewide if it appears on more than ``min_pages`` pages and
    at least ``sitewide_share`` of them.

    * A subtree with recurring content is removed. If it is inside the article and has the same
      markup as the article text, it must also be sitewide, since authors may reuse their own text.
    * A subtree that recurs only in structure is removed if it is a link menu. Unless an
      ``<article>`` delimits the content, it is also removed if it is sitewide, holds little of the
      host's text, and appears before the headline or at the end.

    A partial class or id match never removes article text. Duplicate pages are counted once, but
    every duplicate row gets its text. Pages without a host are processed using markup alone. There
    is no limit on page length or depth. Other columns pass through.
    """
    if min_share <= 0:
        raise ValueError(
            "min_share must be above 0, since it bounds the template of a host"
        )
    passthrough_cols = [
        name
        for name in pages.columns
        if name.lower() not in ("html", "text", "n_chars")
    ]
    pages_with_host = pages.select(
        _extract_host().alias("host"),
        "html",
        F.struct(*columns(passthrough_cols)).alias("row"),
    )
    templates = build_site_templates(pages, min_pages, min_share, sitewide_share)

    def extract_batch(htmls: list[bytes], batch: pa.RecordBatch) -> dict:
        template_cache, texts = {}, []
        for row_idx, (html, host) in enumerate(zip(htmls, batch["host"].to_pylist())):
            if host not in template_cache:
                hash_lists = (
                    batch[field.name][row_idx].as_py() for field in fields(SiteTemplate)
                )
                template_cache[host] = SiteTemplate(
                    *(frozenset(hashes or ()) for hashes in hash_lists)
                )
            texts.append(
                extract_article_text(
                    Page(html.decode(errors="replace")), template_cache[host]
                )
            )
        return {"text": texts}

    pages_with_templates = Lookup(templates, ["host"]).attach_to(
        pages_with_host, "left"
    )
    extracted = corpus.map_texts(
        pages_with_templates, extract_batch, "text string", keep=["row"], text="html"
    )
    return extracted.select(
        "row.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def count_subtrees(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct pages for each ``host`` and ``subtree`` hash.

    ``chars`` is the total number of non-link characters under a structural hash on those pages.
    """

    def hash_subtrees(htmls: list[bytes], _) -> dict:
        content_hashes, subtrees = [], []
        for page in (Page(html.decode(errors="replace")) for html in htmls):
            digests = [block.digest for block in page.blocks]
            content_hashes.append(
                hash(
                    tuple(compress(digests, ~_find_boilerplate_blocks(page, "labels")))
                )
            )
            cum_chars = [0, *accumulate(block.own_chars for block in page.blocks)]
            chars_by_hash = Counter(
                dict.fromkeys([*digests, *(e.digest for e in page.elements)], 0)
            )
            for element in page.elements:
                chars_by_hash[element.shape] += (
                    cum_chars[element.end] - cum_chars[element.start]
                )
            subtrees.append([(_WHOLE_PAGE, cum_chars[-1]), *chars_by_hash.items()])
        return {"content": content_hashes, "subtrees": subtrees}

    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    result_schema = "content long, subtrees array<struct<subtree: long, chars: int>>"
    return (
        corpus.map_texts(
            pages_with_host, hash_subtrees, result_schema, keep=["host"], text="html"
        )
        .groupBy("host", "content")
        .agg(F.min("subtrees").alias("subtrees"))
        .select("host", F.inline("subtrees"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
    )


def build_site_templates(
    pages: DataFrame, min_pages: int, min_share: float, sitewide_share: float
) -> DataFrame:
    """Return one row per ``host`` with the fields of its ``SiteTemplate``.

    Regardless of its size, a host has at most 1 / ``min_share`` times as many hashes as its
    average page.
    """
    counts = materialize(
        count_subtrees(pages).filter(F.col("count") >= min_pages), "subtree-counts"
    )
    is_whole_page = F.col("subtree") == _WHOLE_PAGE
    host_totals = counts.filter(is_whole_page).selectExpr(
        "host", "count AS n_pages", "chars AS all_chars"
    )
    page_share = F.col("count") / F.col("n_pages")
    is_sitewide = (page_share >= sitewide_share) & (F.col("count") > min_pages)
    is_header_footer = is_sitewide & (
        F.col("chars") <= MAX_HEADER_FOOTER_SHARE * F.col("all_chars")
    )
    return (
        counts.filter(~is_whole_page)
        .join(host_totals, "host")
        .filter(page_share >= min_share)
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("recurring"),
            F.collect_list(F.when(is_sitewide, F.col("subtree"))).alias("sitewide"),
            F.collect_list(F.when(is_header_footer, F.col("subtree"))).alias("frame"),
        )
    )


def extract_article_text(page: Page, template: SiteTemplate = SiteTemplate()) -> str:
    """Return the article text, excluding site template and boilerplate blocks."""
    is_content = ~_find_boilerplate_blocks(page, "labels") & ~_find_menu_blocks(
        page, template
    )
    is_sitewide = _matching(page, template.sitewide)
    is_recurring = _matching(page, template.recurring)
    # If all content is sitewide, the host serves this same page repeatedly, so keep it.
    keep_mask = (
        is_content & ~is_sitewide if (is_content & ~is_sitewide).any() else is_content
    )
    if not keep_mask.any():
        return ""
    # Partial keyword matches help locate the article but never remove text from it.
    is_unflagged = keep_mask & ~_find_boilerplate_blocks(page, "names")
    is_candidate = is_unflagged if is_unflagged.any() else keep_mask
    weights = [
        keep * (1 if recurs else max(block.own_chars, 1))
        for block, keep, recurs in zip(
            page.blocks, is_candidate.tolist(), is_recurring.tolist()
        )
    ]
    h1_indices = [
        idx for idx, block in enumerate(page.blocks) if block.owner.tag == "h1"
    ]
    headline_indices = [idx for idx in h1_indices if is_candidate[idx]]
    article = _find_article_element(page, weights, headline_indices)
    block_indices = range(article.start, article.end)
    if article.tag == "article":
        article_h1_indices = [idx for idx in h1_indices if idx in block_indices]
        if article_h1_indices and is_sitewide[article_h1_indices[0]]:
            # A sitewide headline means the host serves near-duplicates of this article.
            keep_mask = is_content
        if not article_h1_indices:
            block_indices = [
                *[idx for idx in headline_indices if idx < article.start][-1:],
                *block_indices,
            ]
    else:
        anchor_idx = (
            headline_indices[0] if headline_indices else weights.index(max(weights))
        )
        block_indices = _trim_header_footer(
            page, template, [idx for idx in block_indices if keep_mask[idx]], anchor_idx
        )

    blocks = [
        (page.blocks[idx], is_recurring[idx]) for idx in block_indices if keep_mask[idx]
    ]
    content_kinds = {
        ("p", ""),
        *(block.owner.kind for block, recurs in blocks if not recurs),
    }

    def should_keep(block: Block, recurs: bool) -> bool:
        if block.owner.tag in HEADING_TAGS:
            return True
        if recurs and block.owner.kind not in content_kinds:
            return False
        return not block.is_link or article.tag == "article" or block.owner.tag == "p"

    return "\n".join(
        block.text for block, recurs in blocks if should_keep(block, recurs)
    )


def _find_menu_blocks(page: Page, template: SiteTemplate) -> np.ndarray:
    """Flag blocks in structurally recurring subtrees that contain only links and subheadings."""
    is_entry = (
        block.owner.tag != "h1" and (block.is_link or block.owner.tag in HEADING_TAGS)
        for block in page.blocks
    )
    cum_entries = [0, *accumulate(is_entry)]

    def is_menu(element: Element) -> bool:
        has_only_entries = (
            cum_entries[element.end] - cum_entries[element.start]
            == element.end - element.start
        )
        return has_only_entries and element.tag not in ("p", "article", *HEADING_TAGS)

    recurring = (
        e for e in page.elements if e.links > 1 and e.shape in template.recurring
    )
    return _inside(page, filter(is_menu, recurring))


def _trim_header_footer(
    page: Page, template: SiteTemplate, block_indices: list[int], anchor_idx: int
) -> list[int]:
    """Trim site header and footer blocks from both ends, always keeping block ``anchor_idx``."""
    outside_anchor = (e for e in page.elements if not e.start <= anchor_idx < e.end)
    candidates = [
        element for element in outside_anchor if element.shape in template.frame
    ]
    headline_idx = anchor_idx if page.blocks[anchor_idx].owner.tag == "h1" else 0
    is_header_footer = _inside(
        page, (e for e in candidates if e.tag in LAYOUT_TAGS or e.end <= headline_idx)
    )
    body_indices = [idx for idx in block_indices if not is_header_footer[idx]]
    return [idx for idx in block_indices if body_indices[0] <= idx <= body_indices[-1]]


def _find_article_element(
    page: Page, weights: list[int], headline_indices: list[int]
) -> Element:
    """Return the best ``<article>``, or the smallest element around the start of the main text."""
    cum_weights = [0, *accumulate(weights)]

    def get_weight(element: Element) -> int:
        return cum_weights[element.end] - cum_weights[element.start]

    def has_headline(element: Element) -> bool:
        return any(element.start <= idx < element.end for idx in headline_indices[:1])

    articles = [
        element for element in reversed(page.elements) if element.tag == "article"
    ]
    best = max(
        articles,
        key=lambda element: (has_headline(element), get_weight(element)),
        default=None,
    )
    if best and (
        has_headline(best) or get_weight(best) >= SHARE_UNDER_HEADLINE * cum_weights[-1]
    ):
        return best
    anchor_idx = (
        headline_indices[0] if headline_indices else weights.index(max(weights))
    )
    min_share = SHARE_UNDER_HEADLINE if headline_indices else SHARE_WITHOUT_HEADLINE
    # Siblings with the same tag and class are sections of one text. Classless divs carry no signal.
    sibling_counts = Counter(
        (e.parent, e.kind)
        for e in page.elements
        if get_weight(e) and e.kind != ("div", "")
    )
    element = page.blocks[anchor_idx].owner
    while element.parent and (
        get_weight(element) < min_share * cum_weights[-1]
        or get_weight(element) == weights[anchor_idx]
        or sibling_counts[element.parent, element.kind] > 1
    ):
        element = element.parent
    return element


def _find_boilerplate_blocks(page: Page, match_attr: str) -> np.ndarray:
    """Flag blocks whose elements have a boilerplate keyword in their ``labels`` or ``names``.

    Elements that wrap the whole article are exempt regardless of name, as is the article's header.
    """
    body_chars = (
        b.own_chars if b.owner.tag not in HEADING_TAGS else 0 for b in page.blocks
    )
    cum_chars = [0, *accumulate(body_chars)]
    cum_headlines = [0, *accumulate(block.owner.tag == "h1" for block in page.blocks)]
    main_elements = [element for element in page.elements if element.tag == "main"][:1]

    def wraps_article(element: Element) -> bool:
        if element.tag in ("html", "body"):
            return True
        if any(
            element.start <= main.start and main.end <= element.end
            for main in main_elements
        ):
            return True
        if (
            element.tag in PERIPHERAL_TAGS
            or cum_headlines[element.end] == cum_headlines[element.start]
        ):
            return False
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.start]) > cum_chars[-1]
        )
        return has_most_text or element.tag == "article"

    def find_by_keywords(keywords: frozenset[str] | set[str]) -> list[Element]:
        return [
            e
            for e in page.elements
            if getattr(e, match_attr) & keywords and not wraps_article(e)
        ]

    mask = _inside(page, find_by_keywords(BOILERPLATE_KEYWORDS))
    if headers := find_by_keywords({"header"}):
        content_elements = (
            e for e in page.elements if e.names & {"article", "main", "post"}
        )
        mask |= _inside(page, headers) & ~_inside(
            page, (e for e in content_elements if e not in headers)
        )
    return mask


def _matching(page: Page, digests: frozenset[int]) -> np.ndarray:
    """Flag blocks whose own digest, or that of an enclosing element, is in ``digests``."""
    is_direct_match = np.array([block.digest in digests for block in page.blocks], bool)
    return is_direct_match | _inside(
        page, (element for element in page.elements if element.digest in digests)
    )


def _inside(page: Page, elements: Iterable[Element]) -> np.ndarray:
    mask = np.zeros(len(page.blocks), bool)
    for element in elements:
        mask[element.start : element.end] = True
    return mask


def _extract_host() -> Column:
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
