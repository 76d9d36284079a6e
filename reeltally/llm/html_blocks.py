"""Parse HTML into text blocks and hash the element subtrees that contain them.

The parser makes a single non-recursive pass over the tags, so it tolerates malformed markup and deep nesting.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
        )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numeric character references this long are not valid code points and can exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{1000,};?")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags for body text, for boilerplate around an article, and for all elements that start a new block.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "body main article section div center form fieldset address details summary hgroup table caption tr td th".split()
    )
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Neutral words that can accompany a boilerplate keyword, as in "share-buttons". Any other word may mean the name
# describes a topic, as in "market-share".
_FILLER_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form icons inline item
    items left link links list main media news page panel post posts reader right section site slot stories text thread
    title tools top unit user wrap wrapper""".split()
)
_DISCUSSION_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))


class _ElementFeatures(NamedTuple):
    """Features extracted from an element's attributes.

    `suspect` means a name contains a boilerplate keyword. `framing` also requires its other words to be filler.
    """

    label: str = ""
    hidden: bool = False
    suspect: bool = False
    framing: bool = False
    discussion: bool = False
    header: bool = False
    main: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element whose subtree spans the page's `blocks[start:stop]`."""

    tag: str
    label: str
    parent: Element | None
    path: int
    framing: bool
    main: bool
    start: int
    in_story: bool = False
    in_discussion: bool = False
    stop: int = 0
    digest: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `digest` is a hash of the text and its tag path."""

    text: str
    owner: Element
    link_length: int
    digest: int

    @property
    def mostly_links(self) -> bool:
        return 3 * self.link_length > 2 * len(self.text)


class Page:
    """A parsed page with its text `blocks` and block-level `elements`, both in document order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0, False, False, 0)]
        self._current = self.elements[0]
        self._open: list[tuple[str, bool]] = [("", False)]
        self._open_tags = Counter({"": 1})
        self._pieces: list[str] = []
        self._link_length = 0

        parts = _MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._tag(tag.lower(), closing, attributes)
            if text:
                self._text(text)
        self._end("")

    def subtrees(self) -> list[tuple[int, int, int]]:
        """Return the digest and block range of every subtree with text, including individual blocks.

        Labeled containers with high link density get a second digest based only on their tag path and label. This
        lets teasers for other pages match across pages even though their text varies.
        """
        element_subtrees = [
            (element.digest, element.start, element.stop)
            for element in self.elements
            if element.stop - element.start > 1
        ]
        cumulative_link_excess = list(
            accumulate(
                (2 * block.link_length - len(block.text) for block in self.blocks),
                initial=0,
            )
        )
        link_subtrees = [
            (
                xxh3_64_intdigest(f"<{element.label}".encode(), element.path) >> 1,
                element.start,
                element.stop,
            )
            for element in self.elements
            if element.label
            and cumulative_link_excess[element.stop]
            > cumulative_link_excess[element.start]
            and self._is_box(element)
        ]
        return (
            element_subtrees
            + link_subtrees
            + [(block.digest, i, i + 1) for i, block in enumerate(self.blocks)]
        )

    def _is_box(self, element: Element) -> bool:
        is_story_root = element.in_story and not element.parent.in_story
        return (
            element.tag in ("div", "section")
            and not is_story_root
            and self.blocks[element.start].owner.tag != "h1"
        )

    def _tag(self, tag: str, closing: str, attributes: str) -> None:
        if (tag in _BLOCK_TAGS or tag in _BREAK_TAGS) and not self._open[-1][1]:
            self._end_block()
        if not closing:
            self._start(tag, attributes)
        elif self._open_tags.get(tag):
            self._end(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if _is_ignorable_tag(tag, attributes):
            return
        (
            label,
            is_hidden,
            has_boilerplate_word,
            is_boilerplate,
            is_discussion,
            is_header,
            is_main,
        ) = _extract_features(attributes, tag in HEADING_TAGS)
        # Syntax highlighters use class names such as "comment", which do not indicate boilerplate.
        is_boilerplate = is_boilerplate and not (
            self._open_tags.get("pre") or self._open_tags.get("code")
        )
        if tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.tag)
            parent = self._current
            is_main = is_main or tag == "main"
            is_boilerplate = is_boilerplate or (
                has_boilerplate_word and not parent.in_story
            )
            in_discussion = parent.in_discussion or (
                is_boilerplate and is_discussion and tag != "body"
            )
            if tag == "header" or is_header:
                in_article = self._open_tags.get("article") or self._open_tags.get(
                    "main"
                )
                labels = label if parent.tag == "body" else f"{label} {parent.label}"
                is_boilerplate = is_boilerplate or not (
                    in_article or ARTICLE_WORDS.intersection(labels.split())
                )
            elif tag in BOILERPLATE_TAGS or tag == "form":
                is_boilerplate = True
            is_boilerplate = is_boilerplate and not is_main and tag != "body"
            is_hidden = is_hidden and tag != "body"
            in_story = (
                parent.in_story
                or tag == "article"
                or (tag != "body" and _is_article_label(label))
            )
            path_hash = xxh3_64_intdigest(tag.encode(), parent.path)
            self._current = Element(
                tag,
                label,
                parent,
                path_hash,
                is_boilerplate,
                is_main,
                len(self.blocks),
                in_story,
                in_discussion,
            )
            self.elements.append(self._current)
        else:
            is_hidden = is_hidden or is_boilerplate or tag in _SKIPPED_TAGS
        self._open.append((tag, is_hidden or self._open[-1][1]))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while True:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == self._current.tag:
                self._end_block()
                element = self._current
                element.stop = len(self.blocks)
                if element.parent:
                    self._current = element.parent
                    if element.stop > element.start:
                        self._absorb(element.digest)
            if closed_tag == tag:
                return

    def _text(self, text: str) -> None:
        if not self._open[-1][1]:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._open_tags.get("a"):
                self._link_length += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            digest = xxh3_64_intdigest(text.encode(), self._current.path) >> 1
            self.blocks.append(Block(text, self._current, self._link_length, digest))
            self._absorb(digest)
        self._pieces, self._link_length = [], 0

    def _absorb(self, digest: int) -> None:
        self._current.digest = (
            xxh3_64_intdigest(digest.to_bytes(8, "little"), self._current.digest) >> 1
        )


def _is_ignorable_tag(tag: str, attributes: str) -> bool:
    """Return whether a start tag has no effect on the following text. Anchors without an href are not links."""
    if tag == "a":
        return "href" not in attributes.lower()
    return (
        tag in _VOID_TAGS
        or tag in _BREAK_TAGS
        or attributes == "/"
        or attributes.endswith(('"/', "'/", " /"))
    )


def _is_article_label(label: str) -> bool:
    return bool(label) and not ARTICLE_WORDS.isdisjoint(label.split())


@lru_cache(maxsize=4096)
def _extract_features(attributes: str, is_heading: bool) -> _ElementFeatures:
    if not re.search("(?i)class|id|role|style|hidden|aria-label", attributes):
        return _ElementFeatures()
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if is_heading and attr_values.get("id") not in _BOILERPLATE_WORDS:
        # Ignore heading ids, which are usually slugs of the heading text, such as "social-history".
        attr_values["id"] = ""
    names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)]
    hidden_style_match = re.search(
        r"(?i)display\s*:\s*none|(?<!-)visibility\s*:\s*hidden",
        attr_values.get("style", ""),
    )
    # Avoid false positives from generated names such as "x7ad3" and modifier classes such as "has-sidebar".
    filtered_names = re.sub(
        r"\b(has|with|no|tag|category)[-_]\S*|\bcomments[-_](open|closed)\b", "", names
    )
    word_pattern = r"(?<![A-Za-z0-9])[a-z]+(?![a-z]|\d+[a-z])|[A-Z][a-z]+|\b[A-Z]+\b"
    token_sets = [
        set(map(str.lower, re.findall(word_pattern, name)))
        for name in filtered_names.split()
    ]
    boilerplate_matches = [
        tokens
        for tokens in [*token_sets, {attr_values.get("aria-label", "").lower()}]
        if tokens & _BOILERPLATE_WORDS
    ]
    return _ElementFeatures(
        label=" ".join(words),
        hidden="hidden" in attr_values or bool(hidden_style_match),
        suspect=bool(boilerplate_matches),
        framing=any(
            tokens - _BOILERPLATE_WORDS <= _FILLER_WORDS
            for tokens in boilerplate_matches
        ),
        discussion=any(tokens & _DISCUSSION_WORDS for tokens in boilerplate_matches),
        header="header" in words,
        main=attr_values.get("role") == "main",
    )
