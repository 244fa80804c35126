"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and few links. Each node gets a density score that
reflects this, along with the sum of its children's scores. The node with the highest sum is taken
to contain the article. The minimum density on its path to the body is the threshold for including
additional content.
"""

import math
import re
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Node, parse
from hearthgrid.llm.frames import text_or_empty
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Class names that describe the state or topic of an element, such as "has-sidebar" or "tag-ads".
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
LETTERS_PATTERN = re.compile(r"[a-z]+")
LOOSE_BLOCKS = frozenset("blockquote dl figure ol p pre ul".split())

MAX_LINK_DENSITY = 0.6
MIN_PART_SHARE = 0.2
WRAPPER_SHARE = 0.5
THREAD_SHARE = 0.8
MAX_BYLINE_CHARS = 60
MIN_ARTICLE_CHARS = 250


class Page:
    """A parsed page with per-node counts and text densities, stored in lists by node index."""

    def __init__(self, html: str):
        self.nodes = parse(html)
        self._count()
        self._drop_furniture()
        self._count()
        self.density = [self._density(node.index) for node in self.nodes]
        self.density_sum = [
            sum([self.density[c.index] for c in n.children]) for n in self.nodes
        ]

    def _count(self) -> None:
        """Count the characters, tags, link characters, links and h1/main tags under each node."""
        counts = [[0] * len(self.nodes) for _ in range(5)]
        chars, tags, link_chars, links, titles = counts
        for node in self.nodes[:0:-1]:
            idx = node.index
            parent_idx = node.parent.index
            tag = node.tag
            if tag is None:
                chars[idx] = len(node.source.strip())
            else:
                is_link = tag == "a" and "href" in node.source.lower()
                link_chars[idx] = chars[idx] if is_link else link_chars[idx]
                tags[parent_idx] += tags[idx] + 1
                link_chars[parent_idx] += link_chars[idx]
                links[parent_idx] += links[idx] + is_link
                titles[parent_idx] += titles[idx] + (tag in ("h1", "main"))
            chars[parent_idx] += chars[idx]
        self.chars, self.tags, self.link_chars, self.links, self.titles = counts

    def _is_furniture(self, node: Node, in_article: bool) -> bool:
        if node.tag in BOILERPLATE_TAGS or (node.tag == "header" and not in_article):
            return True
        is_page_wrapper = self.chars[node.index] > WRAPPER_SHARE * self.chars[0]
        likely_boilerplate = node.tag == "form"
        if node.source:
            attrs = node.attributes()
            if "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
                return True
            class_and_id = MODIFIER_CLASS_PATTERN.sub(
                "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
            keywords = (
                set(LETTERS_PATTERN.findall(class_and_id))
                if node.tag not in HEADING_TAGS
                else set()
            )
            likely_boilerplate |= attrs.get("role") in BOILERPLATE_ROLES or bool(
                keywords & BOILERPLATE_KEYWORDS
            )
            likely_boilerplate |= "header" in keywords and not in_article
        return likely_boilerplate and not (is_page_wrapper and self.titles[node.index])

    def _drop_furniture(self) -> None:
        """Clear elements marked as boilerplate, since user comments can be as dense as articles."""
        dropped, in_article, in_code = ([False] * len(self.nodes) for _ in range(3))
        for node in self.nodes[1:]:
            idx, parent_idx = node.index, node.parent.index
            if dropped[parent_idx]:
                dropped[idx], node.source = True, ""
            elif node.tag:
                in_article[idx] = in_article[parent_idx] or node.tag in (
                    "article",
                    "main",
                )
                # In code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
                in_code[idx] = in_code[parent_idx] or node.tag in ("code", "pre")
                dropped[idx] = not in_code[idx] and self._is_furniture(
                    node, in_article[parent_idx]
                )

    def _density(self, idx: int) -> float:
        """Compute characters per tag, weighted to favor low link-character and link-tag ratios."""
        if not (chars := self.chars[idx]):
            return 0.0
        tags = self.tags[idx] or 1
        link_chars = self.link_chars[idx] or 1
        node_link_term = chars / (chars - self.link_chars[idx] or 1) * link_chars
        page_link_term = self.link_chars[0] / self.chars[0] * chars
        base = math.log(node_link_term + page_link_term + math.e)
        return (
            chars
            / tags
            * math.log(chars / link_chars * tags / (self.links[idx] or 1), base)
        )

    def _is_link_list(self, node: Node) -> bool:
        return self.link_chars[node.index] > MAX_LINK_DENSITY * self.chars[node.index]

    def _densest(self) -> list[Node]:
        """Return the node with the highest density sum in each subtree, earliest first on ties."""
        densest, sums = list(self.nodes), self.density_sum
        for node in self.nodes[:0:-1]:
            candidate = densest[node.index]
            current = densest[node.parent.index]
            if (sums[candidate.index], current.index) > (
                sums[current.index],
                candidate.index,
            ):
                densest[node.parent.index] = candidate
        return densest

    @staticmethod
    def _path_to_body(node: Node) -> Iterator[Node]:
        while node:
            yield node
            node = node.parent

    def _whole(self, node: Node) -> Node:
        """Return the enclosing `article` element, falling back to the nearest block container."""
        path = list(self._path_to_body(node))
        containers = (
            ancestor
            for ancestor in path
            if ancestor.tag in CONTAINER_TAGS
            or (
                ancestor.tag == "td"
                and any(child.tag in BLOCK_TAGS for child in ancestor.children)
            )
        )
        return next(
            (ancestor for ancestor in path if ancestor.tag == "article"), None
        ) or next(containers)

    def _is_thread(self, node: Node) -> bool:
        """Detect a comment thread: most text is in multiple entries that start with a short byline."""

        def is_comment(entry: Node) -> bool:
            children = [child for child in entry.children if self.chars[child.index]]
            return (
                entry.tag in ("article", "div", "li")
                and len(children) > 1
                and children[0].tag not in ("h1", "h2", "h3")
                and self.chars[children[0].index] <= MAX_BYLINE_CHARS
                and any(child.tag in BLOCK_TAGS for child in children)
            )

        comment_lengths = [
            self.chars[entry.index] for entry in node.children if is_comment(entry)
        ]
        return (
            len(comment_lengths) > 1
            and sum(comment_lengths) > THREAD_SHARE * self.chars[node.index]
        )

    def _best(self, densest: list[Node]) -> Node:
        """Select the top node by density sum, preferring a titled article to a thread below it."""
        best = densest[0]
        path = list(self._path_to_body(densest[0]))
        titles = (
            n
            for n in self.nodes[best.index :: -1]
            if n.tag == "h1" and self.chars[n.index]
        )
        title_container = self._whole(next(titles, best))
        is_article = (
            title_container not in path
            and self.chars[title_container.index] >= MIN_ARTICLE_CHARS
        )
        return (
            densest[title_container.index]
            if is_article and any(map(self._is_thread, path[:3]))
            else best
        )

    def _strays(self, best: Node, content_root: Node, threshold: float) -> set[Node]:
        """Find low-density containers and threads added by expanding `best` to `content_root`."""

        def should_exclude(sibling: Node, ancestor: Node) -> bool:
            if (
                sibling.tag not in CONTAINER_TAGS
                or sibling.tag == "header"
                or self.titles[sibling.index]
            ):
                return False
            css_class = sibling.attributes().get("class")
            same_tag_and_class = (sibling.tag, css_class) == (
                ancestor.tag,
                ancestor.attributes().get("class"),
            )
            if same_tag_and_class and (
                sibling.tag == "section" or css_class is not None
            ):
                return False
            return self.density[sibling.index] < threshold or self._is_thread(sibling)

        if content_root.tag != "article":
            return set()
        return {
            sibling
            for ancestor in takewhile(
                lambda node: node is not content_root, self._path_to_body(best)
            )
            for sibling in ancestor.parent.children
            if sibling is not ancestor and should_exclude(sibling, ancestor)
        }

    def content(self) -> tuple[list[Node], set[Node]]:
        """Return the article's subtrees in document order, and the nodes to exclude from them."""
        densest = self._densest()
        best = self._best(densest)
        threshold = min(
            self.density[ancestor.index] for ancestor in self._path_to_body(best)
        )
        content_root = self._whole(best)

        def should_include(sibling: Node, ancestor: Node) -> bool:
            """Check if a sibling is the article's heading, a standalone block or another section."""
            if not sibling.tag or not self.chars[sibling.index]:
                return False
            if self._is_link_list(sibling) or self._is_thread(sibling):
                return False
            is_dense = self.density[sibling.index] >= threshold
            sibling_score = self.density_sum[densest[sibling.index].index]
            meets_min_share = (
                sibling_score >= MIN_PART_SHARE * self.density_sum[best.index]
            )
            can_extend = ancestor.tag not in ("article", "main")
            css_class = sibling.attributes().get("class")
            if (sibling.tag, css_class) == (
                ancestor.tag,
                ancestor.attributes().get("class"),
            ):
                is_matching_section = can_extend and (
                    sibling.tag == "section" or css_class is not None
                )
                if (
                    is_dense
                    + meets_min_share
                    + (is_matching_section and ancestor is content_root)
                    >= 2
                ):
                    return True
            if sibling.tag in HEADING_TAGS or self.titles[sibling.index]:
                return (
                    sibling.index < ancestor.index and not self.titles[ancestor.index]
                )
            is_standalone = ancestor is content_root and sibling.tag in LOOSE_BLOCKS
            return is_standalone and (
                (can_extend and sibling.parent.tag != "body")
                or (is_dense and meets_min_share)
            )

        subtrees = [content_root]
        for ancestor in self._path_to_body(content_root):
            siblings = ancestor.parent.children if ancestor.parent else []
            subtrees += [
                node
                for node in siblings
                if node is not ancestor and should_include(node, ancestor)
            ]
        return sorted(subtrees, key=lambda node: node.index), self._strays(
            best, content_root, threshold
        )

    def text(self) -> str:
        """Return the article text with one block per line, excluding link lists."""
        (subtrees, excluded), blocks = self.content(), [[]]
        stack = [
            item
            for root in reversed(subtrees)
            for item in (None, *reversed(root.children))
        ]
        while stack:
            if (node := stack.pop()) is None or node in excluded:
                blocks.append([])
            elif node.tag is None:
                blocks[-1].append(node.source)
            elif node.tag not in BLOCK_TAGS and node.tag != "br":
                stack += reversed(node.children)
            elif (
                node.tag in CONTAINER_TAGS or node.tag in ("ol", "ul")
            ) and self._is_link_list(node):
                stack.append(None)
            else:
                stack += (None, *reversed(node.children), None)
        return "\n".join(
            filter(None, [" ".join("".join(block).split()) for block in blocks])
        )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([Page(html.as_py()).text() for html in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the extracted article `text` and `n_chars`, preserving other columns.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines. Null, empty and boilerplate-only pages yield an empty string. There is no
    limit on page length or nesting depth. Rows are processed independently, so duplicates are kept.
    """
    text = F.arrow_udf(_extract_text_batch, "string")(text_or_empty("html"))
    return (
        pages.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )
