"""A lenient HTML parser that builds a DOM tree in a single pass, without recursion."""

import re
from collections import defaultdict
from html import unescape

from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header main nav
    section""".split()
)
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup hr legend li menu ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
          |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python rejects very long integer strings, so keep only eight digits (already beyond Unicode).
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node:
    """An element node, or a text node if `tag` is None."""

    __slots__ = ("index", "parent", "tag", "source", "children")

    def __init__(self, index: int, parent: "Node | None", tag: str | None, source: str):
        self.index = index
        self.parent = parent
        self.tag = tag
        self.source = source
        self.children: list[Node] = []

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes, with names and values lowercased."""
        return {
            name: "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(self.source.lower())
        }


class _TreeBuilder:
    """Tracks parsed nodes and the stack of open elements, with constant-time lookup by tag."""

    def __init__(self):
        self.nodes = [Node(0, None, "body", "")]
        self.open = [self.nodes[0]]
        self.depths = defaultdict(list)

    def add(self, tag: str | None, source: str) -> Node:
        node = Node(len(self.nodes), self.open[-1], tag, source)
        self.nodes.append(node)
        node.parent.children.append(node)
        return node

    def text(self, raw: str) -> None:
        if raw:
            self.add(
                None,
                (
                    unescape(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
                    if "&" in raw
                    else raw
                ),
            )

    def start(self, tag: str, source: str) -> None:
        if tag in BLOCK_TAGS:
            self.end(("p",))
        if tag in IMPLIED_END_TAGS:
            self.end(*IMPLIED_END_TAGS[tag])
        node = self.add(tag, source)
        is_self_closing = source == "/" or source.endswith((" /", '"/', "'/"))
        if tag not in VOID_TAGS and not (is_self_closing and tag not in BLOCK_TAGS):
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def end(self, tags, scope_tags=()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first, with character references decoded.

    Comments, scripts, styles and the title are skipped. Unclosed elements are closed with their
    parent, and unmatched end tags are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    html = html.removeprefix("\ufeff")
    while match := MARKUP_PATTERN.search(html, pos):
        builder.text(html[pos : match.start()])
        pos, (closing_slash, tag, source) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing_slash:
            builder.end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag not in RAW_TEXT_TAGS:
            builder.start(tag, source)
        elif not source.endswith("/"):
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.text(html[pos:])
    return builder.nodes
