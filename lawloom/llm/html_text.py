"""Extract the visible text, title, meta tags and links from HTML in one pass, tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

# Every alternative can also end at the end of the input, so unclosed markup is not rescanned repeatedly.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|noscript|template)(?=[\s/>])[^>]*+>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Tags that start a new line, and the URL attribute of each tag that links to another resource.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML to one line per text block, decoding entities, collapsing whitespace and skipping scripts and styles."""
    lines: list[list[str]] = [[]]
    title, metas, links, position = None, [], [], 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            lines[-1].append(html[position : match.start()])
        position = match.end()
        raw_tag, content, closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            if lines[-1]:
                lines.append([])
        elif tag in _URL_ATTRIBUTE_BY_TAG and not closing:
            if url := _parse_attributes(attributes).get(_URL_ATTRIBUTE_BY_TAG[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{_URL_ATTRIBUTE_BY_TAG[tag]}", "url": url}
                )
        elif tag == "meta" and not closing:
            metas.append(_parse_attributes(attributes))
        elif title is None and raw_tag.lower() == "title":
            title = _normalize_text([content])
    lines[-1].append(html[position:])
    return Page(
        "\n".join(filter(None, [title, *map(_normalize_text, lines)])),
        title,
        metas,
        links,
    )


def _normalize_text(parts: list[str]) -> str:
    return " ".join("".join(map(_safe_unescape, parts)).split())


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's integer string conversion limit.
        return text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _safe_unescape("".join(value_groups))
        for name, *value_groups in _ATTRIBUTE.findall(text)
    }
