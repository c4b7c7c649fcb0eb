"""Segment an HTML page into text blocks, each annotated with flags derived from its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

from spanlab.llm.html_tags import parse_attributes, iter_tags

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements end a text block, void elements have no content, invisible ones hold no page text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr legend li main menu nav ol p pre section summary table
    td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Page layout elements, as opposed to text structure elements such as lists and quotations.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Inline elements that can appear within a sentence.
INLINE_TAGS = frozenset(
    "a abbr b cite em i mark q s small span strong sub sup time u".split()
)
# Sentence terminators in several scripts, and the closing punctuation that may follow them.
SENTENCE_ENDS = tuple(".!?。！？؟।")
CLOSING_MARKS = "\"')]»”’」"

# Tags and ARIA roles that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords. BOILERPLATE_WORDS indicate boilerplate in any name. SUSPECT_WORDS can also
# describe a topic or layout, so they are a strong signal only when paired with another suspect
# word or when all other words are LAYOUT_WORDS. Otherwise they are only a hint.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist
    comments disqus footer modal nav navbar newsletter pager pagination popup promo sidebar signup
    sponsored subscribe toolbar""".split()
)
SUSPECT_WORDS = frozenset(
    """advertising banner consent cookie cookies copyright disclaimer foot login menu navigation
    notice related replies reply respond share sharing social sponsor tags widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container content form icons info items left links
    list main media message panel posts primary right section site stories text top wrap
    wrapper""".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Comment section headings in English, German, French and Spanish. USER_COMMENTS_HEADING is
# unambiguous; the other two can also match a regular section of an article.
_COMMENTS_PATTERN = (
    "(comments?|kommentare?|commentaires?|comentarios?|repl(y|ies)|responses?)"
)
USER_COMMENTS_HEADING = re.compile(
    rf"((\d+|no|readers?'?|user) {_COMMENTS_PATTERN}|({_COMMENTS_PATTERN}|discussion) ?\(\d+\)"
    r"|leave a (comment|reply)|join the (conversation|discussion)|(what )?(our )?readers say):?",
    re.IGNORECASE,
)
COMMENTS_HEADING = re.compile(f"{_COMMENTS_PATTERN}:?", re.IGNORECASE)
DISCUSSION_HEADING = re.compile("(discussion|diskussion|discusión):?", re.IGNORECASE)
# Maximum length of a byline, the author line that often starts a comment.
MAX_BYLINE_CHARS = 70

# Bit flags derived from the enclosing markup. Child elements inherit the first seven.
UNSEEN, LINK, CODE, BOILERPLATE, SUSPECT, HEADER, CONTENT = (2**i for i in range(7))
NAMED_ARTICLE, HINTED = 2**7, 2**8

_NON_CONTENT_FLAGS = BOILERPLATE | SUSPECT | HEADER
_TAG_FLAGS = (
    dict.fromkeys(INVISIBLE_TAGS, UNSEEN)
    | dict.fromkeys(BOILERPLATE_TAGS, BOILERPLATE)
    | dict(
        pre=CODE, code=CODE, form=SUSPECT, header=HEADER, article=CONTENT, main=CONTENT
    )
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_OR_TOPIC = re.compile(
    r"\b(?:has|no|with|without|category|tag)[-_]\S+|(?<!\S)\S+[-_](?:(?:dis|en)abled|free)\b"
)
_BYLINE = re.compile(r"(\S+ ){0,2}\S+( says| said| wrote)?:\s")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``n_suspects`` counts the suspected boilerplate elements among this one and its ancestors.
    ``hint`` is the ``name`` (class and id) of the nearest element with a boilerplate hint.
    """

    tag: str
    marks: int = 0
    n_suspects: int = 0
    outer: "Element | None" = None
    outer_block: "Element | None" = None
    container: "Element | None" = None
    start: int = 0
    end: int = 0
    name: str = ""
    hint: str | None = None

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.outer_block

    def inner(self, tag: str, name: str, own_flags: int, start: int) -> "Element":
        """Create a child of this element."""
        flags = self.marks & ~(NAMED_ARTICLE | HINTED) | own_flags
        n_suspects = self.n_suspects + bool(own_flags & SUSPECT)
        container = self if self.tag in CONTAINER_TAGS else self.container
        hint = name if own_flags & HINTED else self.hint
        return Element(
            tag, flags, n_suspects, self, self.block, container, start, 0, name, hint
        )

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].outer:
            path.append(path[-1].outer)
        return path


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_density: float
    marks: int

    @property
    def is_sentence(self) -> bool:
        return self.text.rstrip(CLOSING_MARKS).endswith(SENTENCE_ENDS)


class Page:
    """A parsed page: ``blocks`` in document order, ``articles``, ``mains`` and ``title_path``.

    ``title_path`` lists the title and its ancestors. The title is the first ``h1`` with the lowest
    ``n_suspects``, excluding those in boilerplate or in the page-level header.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.articles: list[Element] = []
        self.mains: list[Element] = []
        self._titles: list[Element] = []
        self._open = [Element("body")]
        self._n_open = Counter()
        self._article_has_text = False
        self._pieces, self._linked_chars = [], 0
        for text, name, attributes in _repair_unclosed_headers(html):
            if text:
                self._add_text(text)
            if name.startswith("/"):
                self._end_tag(name[1:])
            elif name:
                self._start_tag(name, parse_attributes(attributes))
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

        title = min(self._titles, key=attrgetter("n_suspects"), default=None)
        self.title_path = title.path() if title else []
        self._mark_comments()
        for content in [
            *self.title_path[:1],
            *self.mains[:1],
        ] or self._headed_majority():
            self._clear_wrappers(content)

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].marks & UNSEEN:
            self._end_block()
            self._close("p")
        elif tag == "br":
            self._pieces.append(" ")
        if tag == "a":
            self._close(tag)
        for tag_to_close in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            if self._open[-1].block.tag == tag_to_close:
                self._close(tag_to_close)
        if tag in VOID_TAGS:
            return
        parent, start = self._open[-1], len(self.blocks)
        # Span classes inside code are for syntax highlighting (e.g. "comment"), so ignore them.
        is_syntax_span = tag == "span" and parent.marks & CODE
        name = (
            ""
            if is_syntax_span or not attributes
            else _get_element_name(tag, attributes)
        )
        flags = _compute_element_flags(tag, name, attributes)
        # A nested article that follows the enclosing article's text is a comment or a teaser.
        if tag == "article" and self._n_open[tag] and self._article_has_text:
            flags |= SUSPECT
        self._open.append(element := parent.inner(tag, name, flags, start))
        self._n_open[tag] += 1
        if tag in HEADINGS and element.marks & CONTENT:
            element.marks &= ~HEADER
        if tag == "article":
            self.articles.append(element)
            self._article_has_text = self._n_open[tag] > 1
        elif tag == "main" or attributes.get("role") == "main":
            self.mains.append(element)
        elif tag == "h1" and not element.marks & (UNSEEN | BOILERPLATE | HEADER):
            self._titles.append(element)

    def _end_tag(self, tag: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag in BLOCK_TAGS and not self._open[-1].marks & UNSEEN:
            self._end_block()
        self._close(tag)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        # Drop inline boilerplate, such as an ad in a span, from the enclosing block.
        is_inline_boilerplate = element.marks & ~element.block.marks & BOILERPLATE
        if (
            element.marks & UNSEEN
            or is_inline_boilerplate
            or element.n_suspects > element.block.n_suspects
        ):
            return
        self._pieces.append(text)
        if element.marks & LINK:
            self._linked_chars += len(" ".join(text.split()))

    def _close(self, tag: str) -> None:
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].marks & UNSEEN:
                self._end_block()
            element = self._open.pop()
            element.end = len(self.blocks)
            self._n_open[element.tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].block
            if element.tag in HEADINGS and element.marks & SUSPECT:
                _clear_anchor_flags(element, text)
            self.blocks.append(
                Block(text, element, self._linked_chars / len(text), element.marks)
            )
            if not (
                self._article_has_text
                or element.tag in HEADINGS
                or element.marks & _NON_CONTENT_FLAGS
            ):
                is_long = len(text) > 2 * MAX_BYLINE_CHARS
                self._article_has_text = is_long or _is_running_text(self.blocks[-1])
        self._pieces, self._linked_chars = [], 0

    def _mark_comments(self) -> None:
        """Flag comment sections as boilerplate.

        Each runs from its heading to the section end or a sibling heading of equal or higher rank.
        """
        heading_indices = [
            i for i, block in enumerate(self.blocks) if block.element.tag in HEADINGS
        ]
        series_counts, end = (
            Counter(
                _get_heading_series_key(self.blocks[i].element) for i in heading_indices
            ),
            0,
        )
        for start in heading_indices:
            heading, title = self.blocks[start].element, self.blocks[start].text
            patterns = (USER_COMMENTS_HEADING, COMMENTS_HEADING, DISCUSSION_HEADING)
            pattern = next(
                (pattern for pattern in patterns if pattern.fullmatch(title)), None
            )
            if start < end or heading.tag == "h1" or pattern is None:
                continue
            end = self._section_end(start)
            if pattern is not USER_COMMENTS_HEADING and not any(
                detect_thread_signals(self.blocks[start:end])
            ):
                has_code = any(block.marks & CODE for block in self.blocks[start:end])
                next_keys = [
                    _get_heading_series_key(block.element)
                    for block in self.blocks[end : end + 1]
                ]
                continues_article = (
                    next_keys == [_get_heading_series_key(heading)]
                    or pattern is DISCUSSION_HEADING
                )
                if has_code or (
                    continues_article
                    and series_counts[_get_heading_series_key(heading)] > 1
                ):
                    continue
            for block in self.blocks[start:end]:
                block.marks |= BOILERPLATE

    def _section_end(self, start: int) -> int:
        heading = section = self.blocks[start].element
        while section.outer and section.end - section.start <= 1:
            section = section.outer
        for i in range(start + 1, section.end):
            other = self.blocks[i].element
            if (
                other.tag in HEADINGS
                and other.outer is heading.outer
                and other.tag <= heading.tag
            ):
                return i
        return section.end

    def _headed_majority(self) -> list[Element]:
        """Return the first container, if any, with a leading heading and most of the page text."""
        offsets = [0, *accumulate(len(block.text) for block in self.blocks)]
        for i, block in enumerate(self.blocks):
            if block.element.tag in HEADINGS and not block.marks & BOILERPLATE:
                section = block.element.container
                is_suspect = (
                    section.outer and section.n_suspects > section.outer.n_suspects
                )
                n_chars = offsets[section.end] - offsets[i]
                if section.start == i and not is_suspect and 2 * n_chars > offsets[-1]:
                    return [section]
        return []

    def _clear_wrappers(self, content: Element) -> None:
        """Clear ``SUSPECT`` flags inherited from wrappers around the main content.

        A form or boilerplate-like class that encloses the main content is only page layout.
        """
        start = end = content.start
        for wrapper in content.path():
            for block in (
                self.blocks[wrapper.start : start] + self.blocks[end : wrapper.end]
            ):
                if block.element.n_suspects <= wrapper.n_suspects:
                    block.marks &= ~SUSPECT
            start, end = wrapper.start, wrapper.end


def _repair_unclosed_headers(html: str) -> Iterator[tuple[str, str, str]]:
    """Tokenize a page, rewriting unclosed ``header`` and ``nav`` tags as ``div``.

    They would otherwise enclose the article, which would inherit their flags.
    """
    n_start_tags, n_end_tags = (
        len(re.findall(rf"(?i)<{prefix}(?:header|nav)\b", html)) for prefix in ("", "/")
    )
    if n_start_tags <= n_end_tags:
        return iter_tags(html)
    tags = list(iter_tags(html))
    unclosed = {"header": [], "nav": []}
    for i, (_, name, _) in enumerate(tags):
        if name in unclosed:
            unclosed[name].append(i)
        elif name.startswith("/") and unclosed.get(name[1:]):
            unclosed[name[1:]].pop()
    for i in unclosed["header"] + unclosed["nav"]:
        tags[i] = tags[i][0], "div", ""
    return iter(tags)


def _clear_anchor_flags(heading: Element, title: str) -> None:
    """Clear a section's own ``SUSPECT`` flag if its name is just an anchor slug of its heading."""
    section = heading.outer
    words = re.findall(r"[^\W_]+", section.name.lower())
    is_topic = len(words) > 2 or BOILERPLATE_WORDS.isdisjoint(words)
    if (
        section.tag == "section"
        and is_topic
        and [] != words == re.findall(r"\w+", title.lower())
    ):
        for element in (section, heading):
            element.marks = element.marks & ~SUSPECT | section.outer.marks & SUSPECT
            element.n_suspects, element.hint = section.outer.n_suspects, section.name


def _get_heading_series_key(heading: Element) -> tuple[str, Element | None]:
    """Return the grouping key shared by the headings of sibling sections."""
    is_wrapped = heading.outer is not None and heading.outer.tag == "section"
    return heading.tag, heading.outer.outer if is_wrapped else heading.outer


def _is_running_text(block: Block) -> bool:
    """Return whether a block is body text rather than a heading or byline."""
    if block.element.tag in HEADINGS or _BYLINE.match(block.text):
        return False
    is_attribution = block.text.lower().startswith(
        ("by ", "posted ", "published ", "written ")
    )
    return len(block.text) > MAX_BYLINE_CHARS or (
        block.is_sentence and not is_attribution
    )


def detect_thread_signals(section: list[Block]) -> tuple[bool, bool]:
    """Return whether a section starts with a byline and whether it contains multiple entries."""
    heading, *body = section
    has_byline = not any(
        _is_running_text(block) or block.marks & CODE or block.text.endswith(":")
        for block in body[:1]
    )
    entries = {block.element.outer_block for block in body if block.element.tag == "p"}
    is_wrapped = all(
        e.tag in ("div", "li") and e.start >= heading.element.end for e in entries
    )
    return has_byline, is_wrapped and len(entries) > 1


def _get_element_name(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class and id. Skip heading ids, which are anchors that repeat the text."""
    names = attributes.get("class", ""), (
        "" if tag in HEADINGS else attributes.get("id", "")
    )
    return " ".join(names).strip()


def _compute_element_flags(tag: str, name: str, attributes: dict[str, str]) -> int:
    flags = _TAG_FLAGS.get(tag, 0)
    if not attributes or tag in ("html", "body"):
        return flags
    tokens = _STATE_OR_TOPIC.sub("", name).split()
    word_sets = [set(map(str.lower, _NAME_WORD.findall(token))) for token in tokens]
    words = set().union(*word_sets)
    suspect_sets = [
        word_set
        for word_set in word_sets
        if word_set & SUSPECT_WORDS and tag not in INLINE_TAGS
    ]
    has_layout_name = any(
        word_set - SUSPECT_WORDS <= LAYOUT_WORDS for word_set in suspect_sets
    )
    has_multiple_matches = any(
        len(word_set & SUSPECT_WORDS) > 1 for word_set in suspect_sets
    )
    has_strong_signal = (
        has_layout_name or has_multiple_matches or words & BOILERPLATE_WORDS
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return (
        flags
        | UNSEEN * is_hidden
        | LINK * (tag == "a" and "href" in attributes)
        | BOILERPLATE * (attributes.get("role") in BOILERPLATE_ROLES)
        | SUSPECT * bool(has_strong_signal or attributes.get("aria-hidden") == "true")
        | HEADER
        * bool(words & HEADER_WORDS and not words & ARTICLE_WORDS and tag != "tr")
        | CONTENT * bool(words & ARTICLE_WORDS - {"content"})
        | NAMED_ARTICLE * bool(words & ARTICLE_WORDS)
        | HINTED * bool(suspect_sets)
    )
