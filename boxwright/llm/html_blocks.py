"""Parse a web page into leaf blocks and extract features from their ancestors and text.

The parser runs in linear time and is as lenient as a browser: it tolerates unclosed tags,
duplicate end tags and truncated tags.
"""

import html
import re
import sys
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

# Marks the main-content elements of a labelled page. Never used as a feature.
MAIN_ATTRIBUTE = "data-main"

# Elements that break a run of text. All others, including unknown tags, are treated as inline.
_BLOCK_TAGS = frozenset(
    """address area article aside audio base blockquote body button canvas caption center col
    colgroup dd details dialog dir div dl dt embed fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 head header hgroup hr html input label legend li link main menu meta nav object ol
    optgroup option p param pre search section select summary table tbody td tfoot th thead tr track
    ul video""".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Elements that structure text, as opposed to page layout containers.
_TEXT_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Maps each page region to the tags, roles, classes and ids that commonly identify it.
REGION_KEYWORDS = {
    "article": "article articlebody entry post story",
    "main": "main content",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "header": "header masthead topbar byline",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular teaser",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup banner disclaimer",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo",
    "form": "form button select label search newsletter subscribe signup login share social",
    "comments": "comment comments reply replies discussion responses",
    "hidden": "hidden",
}
_BOILERPLATE_REGIONS = frozenset(REGION_KEYWORDS) - {"article", "main"}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
# Class name prefixes that describe an element's contents or topic rather than its role.
QUALIFIERS = "has with without no category tag topic format layout theme".split()

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z))
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with its declared page regions and the range of blocks it spans.

    ``tagged`` holds regions derived from the tag or role, and ``named`` those from the classes or
    id. ``hinted`` holds regions that are only mentioned, as in "post has-comments". ``division``
    identifies the nearest layout container. Siblings with the same class share a division, and an
    unnamed ``div`` containing a single block is treated as a paragraph.
    """

    tag: str = "body"
    parent: "Element | None" = field(default=None, repr=False)
    article: "Element | None" = field(default=None, repr=False)
    division: int = 0
    tagged: frozenset[str] = frozenset()
    named: frozenset[str] = frozenset()
    hinted: frozenset[str] = frozenset()
    is_named: bool = False
    is_marked: bool = False
    first_block: int = 0
    end_block: int = sys.maxsize

    def child(self, tag: str, attributes: str, first_block: int) -> "Element":
        """Create a child element from a start tag and its attributes."""
        tags = [tag]
        names = []
        signature = ""
        is_marked = self.is_marked
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role", "itemprop"):
                (tags if name == "role" else names).extend(value.split())
                signature += value
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            ):
                tags.append("hidden")
            is_marked |= name == MAIN_ATTRIBUTE
        division = hash((self.division, tag, signature or first_block))
        element = Element(
            tag,
            self,
            self.article,
            self.division if tag in _TEXT_TAGS else division,
            _match_regions(tags),
            *_parse_class_names(names),
            bool(signature),
            is_marked,
            first_block,
        )
        if tag == "article":
            element.article = element
        return element


def _match_regions(words: list[str]) -> frozenset[str]:
    """Map keywords to regions. Boilerplate regions take precedence, as in "comment-content"."""
    regions = frozenset(
        _REGION_BY_KEYWORD[word] for word in words if word in _REGION_BY_KEYWORD
    )
    return regions & _BOILERPLATE_REGIONS or regions


def _parse_class_names(names: list[str]) -> tuple[frozenset[str], frozenset[str]]:
    """Return the regions that class names identify directly and those they only hint at."""
    named = hinted = frozenset()
    for name in names:
        words = [word.lower() for word in _NAME_PART.findall(name)]
        if words and words[0] in QUALIFIERS:
            hinted |= _match_regions(words)
        else:
            named |= _match_regions(words)
    return named, hinted


class Ancestry(NamedTuple):
    """Regions accumulated over an element and its ancestors; ``nearest`` is the innermost."""

    tagged: frozenset[str] = frozenset()
    named: frozenset[str] = frozenset()
    hinted: frozenset[str] = frozenset()
    nearest: str = ""

    def within(self, element: Element, is_wrapper: bool) -> "Ancestry":
        """Merge in an element's regions. Boilerplate names on article wrappers become hints."""
        if not (element.tagged or element.named or element.hinted):
            return self
        demoted = element.named & _BOILERPLATE_REGIONS if is_wrapper else frozenset()
        regions = element.tagged | element.named - demoted
        return Ancestry(
            self.tagged | element.tagged,
            self.named | element.named - demoted,
            self.hinted | element.hinted | demoted,
            min(regions & _BOILERPLATE_REGIONS or regions, default=self.nearest),
        )


@dataclass(slots=True)
class Block:
    """A contiguous run of text containing no block-level tags."""

    text: str
    link_share: float
    element: Element


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return blocks in document order, with entities decoded and whitespace collapsed."""
    blocks, fragments, link_chars, in_link = [], [], 0, False
    current, open_tags, position = Element(), Counter(), 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := b" ".join("".join(fragments).encode().split()).decode():
            blocks.append(Block(text, min(link_chars / len(text), 1.0), current))
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        current.end_block = len(blocks)
        if (
            current.tag == "div"
            and not current.is_named
            and len(blocks) == current.first_block + 1
        ):
            current.division = current.parent.division
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    for token in _MARKUP.finditer(page):
        if token.start() > position:
            fragments.append(_decode_char_refs(page[position : token.start()]))
            link_chars += in_link * len(fragments[-1])
        position, tag = token.end(), (token["tag"] or "").lower()
        if tag == "br":
            fragments.append(" ")
        elif tag == "a":
            in_link = not token["end"] and "href" in token["attributes"].lower()
        elif tag in _BLOCK_TAGS:
            if fragments:
                flush_block()
            if token["end"]:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag not in _VOID_TAGS:
                while current.tag == "p" or current.tag in _IMPLICITLY_CLOSED_BY.get(
                    tag, ()
                ):
                    close_element()
                current = current.child(tag, token["attributes"], len(blocks))
                open_tags[tag] += 1
    fragments.append(_decode_char_refs(page[position:]))
    flush_block()
    return blocks


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating numbers to stay within Python's int digit limit."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _PageOutline:
    """A page's headline and article container, plus each block's text density and ancestry."""

    def __init__(self, blocks: list[Block]):
        sizes = [len(block.text) * (1 - block.link_share) for block in blocks]
        division_sizes = Counter()
        for block, size in zip(blocks, sizes):
            division_sizes[block.element.division] += size
        max_size = max(division_sizes.values(), default=0) or 1
        self.densities = [
            division_sizes[block.element.division] / max_size for block in blocks
        ]
        self.headline = _find_headline(
            blocks, [density == 1 for density in self.densities]
        )
        self.story = (
            None
            if self.headline is None
            else _find_article_element(blocks[self.headline].element, sizes)
        )

        # With no headline, use the page's only <article> if it contains the densest division.
        lead_index = self.headline
        if (
            lead_index is None
            and len({block.element.article for block in blocks} - {None}) == 1
        ):
            lead_index = self.densities.index(max(self.densities))
        article = None if lead_index is None else blocks[lead_index].element.article
        wrappers = {
            *_get_ancestor_path(self.story, ()),
            *_get_ancestor_path(article, ()),
        }
        cache = {None: Ancestry()}
        for block in blocks:
            for element in reversed(_get_ancestor_path(block.element, cache)):
                cache[element] = cache[element.parent].within(
                    element, element in wrappers
                )
        self.ancestries = [cache[block.element] for block in blocks]


def _get_ancestor_path(
    element: Element | None, stop_at: Container[Element]
) -> list[Element]:
    path = []
    while element and element not in stop_at:
        path.append(element)
        element = element.parent
    return path


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Extract each block's features from its ancestors, text and position in the page."""
    outline = _PageOutline(blocks)
    features = []
    seen_divisions = set()
    headline = outline.headline
    article = outline.story
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        tagged, named, hinted, nearest = outline.ancestries[index]
        if article and index >= headline:
            seen_divisions.add(element.division)
        features.append(
            [
                "bias",
                *[f"tagged {region}" for region in sorted(tagged)],
                *[f"named {region}" for region in sorted(named)],
                f"hinted {bool(hinted)}",
                f"nearest {nearest}",
                f"tag {element.tag}",
                f"tag {element.tag} in {nearest}",
                f"{nearest} within article {'article' in tagged or 'article' in named}",
                f"parent {element.parent and element.parent.tag}",
                f"length {min(len(text).bit_length(), 10)}",
                f"links {round(block.link_share * 3)}",
                f"ends sentence {text[-1] in '.!?'}",
                f"copyright {'©' in text}",
                f"prose {int(4 * outline.densities[index])}",
                f"headline {index == headline}",
                f"in story {article and article.first_block <= index < article.end_block}",
                f"divisions since headline {article and min(len(seen_divisions), 5)}",
            ]
        )
    return features


def _find_headline(blocks: list[Block], is_densest: list[bool]) -> int | None:
    """Return the index of the last ``h1`` before the body text of the densest division."""
    headline = None
    for index, block in enumerate(blocks):
        if block.element.tag == "h1":
            headline = index
        elif is_densest[index] and headline is not None:
            break
    return headline


def _find_article_element(headline: Element, sizes: list[float]) -> Element:
    """Return the headline's nearest ancestor with at least 20% of the page's non-link text."""
    prefix_sums = [0, *accumulate(sizes)]
    ancestor = headline.parent
    while ancestor.parent:
        if (
            prefix_sums[min(ancestor.end_block, len(sizes))]
            - prefix_sums[ancestor.first_block]
            >= prefix_sums[-1] / 5
        ):
            break
        ancestor = ancestor.parent
    return ancestor


def block_transition_types(blocks: list[Block]) -> list[int]:
    """Return 1 for each block in the same division as the previous block, otherwise 0."""
    divisions = [block.element.division for block in blocks]
    return [
        int(i > 0 and division == divisions[i - 1])
        for i, division in enumerate(divisions)
    ]


def block_labels(blocks: list[Block]) -> list[bool] | None:
    """Return a main-content label per block, or None if the markup provides no labels.

    Labels come from ``MAIN_ATTRIBUTE``, falling back to the longest ``article`` or the ``main``
    element. In the fallback, nested boilerplate regions are excluded, except for the headline.
    """
    elements = [block.element for block in blocks]
    if any(explicit_labels := [element.is_marked for element in elements]):
        return explicit_labels
    ancestries = _PageOutline(blocks).ancestries
    content_mask = [
        (tagged | named) & _BOILERPLATE_REGIONS
        <= ({"header"} if element.tag == "h1" else set())
        for element, (tagged, named, *_) in zip(elements, ancestries)
    ]
    article_lengths = Counter()
    for block, is_content in zip(blocks, content_mask):
        if is_content and block.element.article:
            article_lengths[block.element.article] += len(block.text)
    longest = max(article_lengths, key=article_lengths.get, default=None)
    labels = [
        is_content
        and (element.article is longest if longest else "main" in ancestry.tagged)
        for element, ancestry, is_content in zip(elements, ancestries, content_mask)
    ]
    return labels if any(labels) else None
