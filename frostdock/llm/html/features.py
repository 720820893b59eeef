"""Build a feature vector for each block from its tag path, hashed words and shape features."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from frostdock.llm.arrays import segment_ids
from frostdock.llm.html.blocks import BLOCK_TAGS, Page
from frostdock.llm.words import WHITE_SPACE, split_words

# Semantic markup cues: tag names, and keywords in class, id and role attributes.
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright discussion footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_MODIFIER = re.compile(r"\b(?:has|no|with)-[\w-]+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true"""
)

# A tag path is a bitmask: three cues, the tags on the path, the leaf tag, and hashed class/id/role words.
_CONTENT_CUE = 1
_BOILERPLATE_CUE = 2
_HEADER_CUE = 4
_CUES, _NAME_BITS = 3, 32
_TAG_BIT = {tag: 1 << _CUES + i for i, tag in enumerate(BLOCK_TAGS)}
_FIRST_NAME_BIT = _CUES + 2 * len(BLOCK_TAGS)
_PATH_BYTES = -(-(_FIRST_NAME_BIT + _NAME_BITS) // 8)
# Upweight the cues so that training favours them over specific tags and class/id/role words.
_CUE_WEIGHT = 6
_WORD_HASH_BUCKETS = 16
_NUM_SHAPE_FEATURES = 12

NUM_FEATURES = 8 * _PATH_BYTES + _WORD_HASH_BUCKETS + _NUM_SHAPE_FEATURES


def vectorize_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Return a matrix with ``NUM_FEATURES`` columns and one row per block, in input order."""
    path_bytes = b"".join(
        path.to_bytes(_PATH_BYTES) for page in pages for path in _encode_tag_paths(page)
    )
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8)).reshape(
        -1, 8 * _PATH_BYTES
    )
    path_bits[:, -_CUES:] *= _CUE_WEIGHT
    word_features = _hashed_word_features(
        [block.text for page in pages for block in page.blocks]
    )
    shape_features = np.array(
        [row for page in pages for row in _shape_features(page)]
    ).reshape(-1, _NUM_SHAPE_FEATURES)
    return np.hstack([path_bits, word_features, shape_features], dtype=np.float32)


def label_from_markup(page: Page) -> list[bool]:
    """Label article blocks from semantic markup. All labels are false if there are no content cues.

    If content elements are nested, use the innermost one that contains the headline and most of
    the non-link text.
    """
    content_mask = [
        path & (_CONTENT_CUE | _BOILERPLATE_CUE) == _CONTENT_CUE
        for path in _encode_tag_paths(page)
    ]
    article = page.elements[0]
    for element in page.elements:
        if _encode_element(
            element.tag, element.attributes
        ) & _CONTENT_CUE and page.centres_on(element):
            article = element
    return [
        is_content and article.first_block <= i < article.end_block
        for i, is_content in enumerate(content_mask)
    ]


def _encode_tag_paths(page: Page) -> list[int]:
    """Encode each block's tag path from the page root as a bitmask."""
    paths = [0]
    for element in page.elements[1:]:
        bits = _encode_element(element.tag, element.attributes)
        # A form or "sidebar-layout" element that wraps the whole article is not boilerplate.
        if bits & _BOILERPLATE_CUE and page.centres_on(element):
            bits = _TAG_BIT["div"]
        paths.append(paths[element.parent] | bits)
    return [
        paths[block.element]
        | _TAG_BIT[page.elements[block.element].tag] << len(BLOCK_TAGS)
        for block in page.blocks
    ]


@lru_cache(maxsize=4096)
def _encode_element(tag: str, attributes: str) -> int:
    if tag == "body":
        return 0
    attribute_values = _MODIFIER.sub(
        "", " ".join(_NAMING_ATTRIBUTE.findall(attributes))
    )
    words = {word.lower() for word in _NAME_WORD.findall(attribute_values)}
    bits = _TAG_BIT[tag]
    for word in words:
        bits |= 1 << _FIRST_NAME_BIT + zlib.crc32(word.encode()) % _NAME_BITS
    if (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or _HIDDEN_ATTRIBUTE.search(attributes)
    ):
        return bits | _BOILERPLATE_CUE
    if tag in _CONTENT_TAGS or words & _CONTENT_WORDS:
        return bits | _CONTENT_CUE
    return bits | _HEADER_CUE if "header" in (tag, *words) else bits


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's words in each hash bucket."""
    words = split_words(pa.array(texts, pa.string()), WHITE_SPACE)
    flat_idx = segment_ids(words.counts) * _WORD_HASH_BUCKETS + (
        words.hashes % _WORD_HASH_BUCKETS
    ).view(np.int64)
    counts = np.bincount(flat_idx, minlength=len(texts) * _WORD_HASH_BUCKETS).reshape(
        -1, _WORD_HASH_BUCKETS
    )
    return counts / np.maximum(words.counts, 1)[:, None]


def _shape_features(page: Page) -> list[tuple[float, ...]]:
    """Compute text and structural features for each block and its container (its element's parent)."""
    blocks, elements = page.blocks, page.elements
    sibling_counts = Counter(elements[block.element].parent for block in blocks)
    rows, previous = [], elements[0]
    for block in blocks:
        element = elements[block.element]
        container = elements[element.parent]
        grandparent = elements[container.parent]
        rows.append(
            (
                min(len(block.text).bit_length(), 10) / 5 - 1,
                block.link_share,
                block.text[-1] in '.!?"”。',
                "©" in block.text,
                min(sibling_counts[element.parent].bit_length(), 4) / 2 - 1,
                element.parent == previous.parent,
                element.depth > previous.depth,
                element.depth < previous.depth,
                page.share_of_prose(container),
                page.share_of_prose(grandparent),
                page.has_headline(container),
                page.has_headline(grandparent),
            )
        )
        previous = element
    return rows
