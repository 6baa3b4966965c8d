"""Tokenise HTML into a sequence of tags and text runs. Accepts any input and runs in linear time."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

# HTML elements grouped by structural role. All others are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset("p br hr blockquote pre figure figcaption".split())
LIST_BLOCKS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
CONTAINERS = frozenset(
    """html head body div section article main header footer nav aside form fieldset menu dialog details summary
    address center hgroup""".split()
)
BLOCKS = TEXT_BLOCKS | LIST_BLOCKS | CONTAINERS
_LAYOUT_TAGS = frozenset("div section td center".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr th td option a".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label svg template object video audio".split()
)

# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
_BOILERPLATE_HINTS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot
    contentinfo copyright sidebar side aside complementary widget related recommended share sharing social cookie
    cookies consent gdpr notice banner alert dialog modal popup newsletter subscribe signup login search ad ads advert
    adverts advertisement advertising adsbygoogle promo sponsor sponsored comment comments reply replies respond
    discussion disqus""".split()
)
# A hint may have a location prefix or a container suffix, as in `topnav` and `commentlist`.
_BOILERPLATE_HINT_PATTERN = re.compile(
    f"(?:top|sub|side|site|main|left|right|user)?(?:{'|'.join(sorted(_BOILERPLATE_HINTS))})"
    "(?:bar|box|list|slot|unit|area|block|links|form|wrap|wrapper|container)?"
)
# Words in a class or id that mark an article (or part of one), and those that mark its enclosing content column.
_ARTICLE_HINTS = frozenset("article post entry story".split())
_CONTENT_HINTS = frozenset("content main".split())
# Classes such as `tag-social` and `has-sidebar` describe an element's topic or context, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:tag|category|topic|has|with|without|no)[-_]\S*"
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


@dataclass
class Page:
    """A tokenised page, with the token ranges of classified elements (including their own tags)."""

    names: list[str] = field(default_factory=list)  # tag name, or "" for a text token
    texts: list[str] = field(default_factory=list)  # raw text, or "" for a tag token
    in_link: list[bool] = field(
        default_factory=list
    )  # excludes links inside a paragraph, which count as prose
    ranges: dict[str, list[range]] = field(
        default_factory=lambda: defaultdict(list)
    )  # keyed by element role

    def add(self, name: str, text: str, in_link: bool) -> None:
        self.names.append(name)
        self.texts.append(text)
        self.in_link.append(in_link)

    def is_closed(self, element: range) -> bool:
        return self.names[element[-1]] == self.names[element.start]

    def inner(self, element: range) -> range:
        """Return the element's token range, excluding its own tags."""
        return element[1:-1] if self.is_closed(element) else element[1:]

    def covered(self, spans: list[range]) -> list[bool]:
        """Return a boolean mask of the tokens that fall within any of `spans`."""
        depth_deltas = [0] * (len(self.names) + 1)
        for span in spans:
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _extract_hints(name: str, attr_values: dict[str, str]) -> set[str]:
    """Return the words in an element's class, id and role. Heading ids are skipped: they are anchors repeating the text."""
    keys = ("class", "role") if name in HEADINGS else ("class", "id", "role")
    hint_text = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attr_values.get(key, "") for key in keys)
    )
    return {hint.lower() for hint in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)}


def _is_hidden_or_overlay(attr_values: dict[str, str]) -> bool:
    """Return whether the attributes mark an element as hidden or as a modal overlay."""
    style = attr_values.get("style", "").replace(" ", "").lower()
    is_css_hidden = "display:none" in style or "visibility:hidden" in style
    return (
        is_css_hidden
        or "hidden" in attr_values
        or "true" in (attr_values.get("aria-hidden"), attr_values.get("aria-modal"))
    )


def _classify_element(name: str, attributes: str, in_content: bool) -> str:
    """Return the element's role: `furniture` (boilerplate), `article`, `main`, `content`, `box` or "".

    Layout elements are `content` if their hints indicate it, and `box` otherwise. An article's own header
    contains its title, so it is not boilerplate.
    """
    if name in ("html", "body"):
        return ""
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    hints = _extract_hints(name, attr_values)
    belongs_to_article = (in_content or hints & _ARTICLE_HINTS) and "site" not in hints
    is_page_header = (name == "header" or "header" in hints) and not belongs_to_article
    if (
        name in _BOILERPLATE_TAGS
        or any(map(_BOILERPLATE_HINT_PATTERN.fullmatch, hints))
        or _is_hidden_or_overlay(attr_values)
        or is_page_header
    ):
        return "furniture"
    for role in ("article", "main"):
        if role in (name, attr_values.get("role")):
            return role
    if name in _LAYOUT_TAGS:
        return (
            "content"
            if hints & _ARTICLE_HINTS or (hints and hints <= _CONTENT_HINTS)
            else "box"
        )
    return ""


def parse_page(html: str) -> Page:
    """Tokenise a page, dropping its comments, scripts, styles and title.

    As in a browser, a block element closes an open paragraph, an end tag closes every element opened since
    its start tag, and an unmatched end tag closes nothing.
    """
    page = Page()
    classify_cached = lru_cache(maxsize=None)(_classify_element)
    stack: list[tuple[str, str, int]] = []
    open_tags: Counter[str] = Counter()
    open_roles: Counter[str] = Counter()

    def close_element(name: str | None) -> None:
        while stack:
            closed_tag, role, start = stack.pop()
            open_tags[closed_tag] -= 1
            open_roles[role] -= 1
            if role:
                page.ranges[role].append(range(start, len(page.names)))
            if closed_tag == name:
                return

    def add_token(name: str, text: str = "") -> None:
        page.add(name, text, (name == "a" or open_tags["a"] > 0) and not open_tags["p"])

    def in_content() -> bool:
        content_role_count = (
            open_roles["article"] + open_roles["main"] + open_roles["content"]
        )
        return open_tags["article"] + open_tags["main"] + content_role_count > 0

    offset = 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            add_token("", html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            add_token(name)
            if open_tags[name]:
                close_element(name)
            continue
        if open_tags["p"] and name in BLOCKS and name != "br":
            close_element("p")
        if name in _IMPLICITLY_CLOSED_TAGS and stack and stack[-1][0] == name:
            close_element(name)
        if name not in _VOID_TAGS and not (
            attributes.endswith(('"/', "'/", " /")) or attributes == "/"
        ):
            role = classify_cached(name, attributes, in_content())
            stack.append((name, role, len(page.names)))
            open_tags[name] += 1
            open_roles[role] += 1
        add_token(name)
    if offset < len(html):
        add_token("", html[offset:])
    close_element(None)
    return page
