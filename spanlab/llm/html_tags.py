"""Tokenize HTML into tags and text in linear time, even when the markup is malformed.

The standard library's parser rescans the rest of a page for every unterminated tag or comment, so
a single malformed page could stall a task for hours.
"""

import re
from collections.abc import Iterator
from html import unescape

# Matches a tag, comment or declaration. An unterminated one consumes the rest of the page.
_MARKUP = re.compile(
    r"""<(?: (/?[a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+" | '[^']*+')?+)*+) >?
           | !--(?:-?> | .*?(?:--!?> | \Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
# End tags of raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in ("script", "style", "textarea")
}


def iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each decoded text segment with the name and raw attributes of the tag that follows it.

    End tag names start with a slash. The name is empty for comments and at the end of the page.
    """
    html = _OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff"))
    position = 0
    while match := _MARKUP.search(html, position):
        name, attributes = match.groups("")
        yield unescape(html[position : match.start()]), (
            name := name.lower()
        ), attributes
        position = match.end()
        if attributes[-2:].lstrip("\"' \t\r\n") == "/" and name[0] != "/":
            yield "", f"/{name}", ""
        elif name in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.start() if end_match else len(html)
    yield unescape(html[position:]), "", ""


def parse_attributes(raw: str) -> dict[str, str]:
    """Map lowercase attribute names to their values, using an empty string for missing values."""
    return {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw)}
