"""Main text of web pages from flat text blocks.

A page is cut into blocks of text between block-level tags. Words and link
density of a block and of its neighbours, whether the elements around it are
made for content or for page furniture, and whether one of them is named like
furniture, go through a decision tree that is trained on a small labelled table.
The kept blocks are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skein.llm.common import in_batches

#: Markup, scripts and comments; what is between two matches is text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?!svg\b[^>]*/>)(script|style|template|noscript|svg|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|<[a-z/!?][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that leave a text block whole.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_FURNITURE = set("nav header footer aside form menu dialog button".split())
_CONTENT = set("article main".split())
#: Elements without content, and those that end when a next one of some kind starts.
_EMPTY = set("area base col embed hr input link meta param source track".split())
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
}
_ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Whole names of page furniture, such as ``ad``, ``site-footer`` or ``comments_list``, but not ``no-sidebar``.
_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|user|reader)[-_])?"
    r"(?:ads?|adverts?|advertisements?|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|notice|comments?|reply|replies|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|share|social|related|newsletter|popup|modal|"
    r"complementary|contentinfo|search)"
    r"(?:[-_](?:list|section|box|block|area|wrapper|container|slot|unit|bar|item|body|text|thread|form|links?|posts?|\d+))*",
    re.IGNORECASE,
)

#: Words and link share of a block, of the one before and of the one after, the
#: kind of its element (-1 furniture, 1 content, 0 neither), 1 if an element around
#: it is named like furniture, and 1 for main text.
#: The blocks were made up after common page layouts.
EXAMPLES = [
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (1, 1.0, 1, 1.0, 12, 0.0, -1, 0, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, -1, 0, 0), (9, 0.0, 12, 0.0, 60, 0.0, 1, 0, 1), (60, 0.0, 9, 0.0, 80, 0.0, 1, 0, 1),
    (2, 0.0, 70, 0.0, 45, 0.0, 1, 0, 1), (1, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1), (15, 0.0, 40, 0.0, 0, 0.0, -1, 0, 0),
    (90, 0.1, 20, 0.0, 50, 0.0, 0, 0, 1), (45, 0.0, 90, 0.0, 12, 0.1, 0, 0, 1), (14, 0.0, 60, 0.1, 70, 0.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1), (5, 0.8, 4, 0.9, 6, 0.9, 0, 0, 0), (6, 0.9, 40, 0.0, 5, 1.0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 30, 0.0, 5, 0.9, 0, 0, 0), (10, 0.2, 5, 0.9, 0, 0.0, 0, 0, 0),
    (60, 0.0, 8, 0.0, 70, 0.0, -1, 0, 0), (35, 0.1, 60, 0.0, 4, 1.0, -1, 0, 0), (3, 1.0, 40, 0.0, 50, 0.0, 1, 0, 1),
    (25, 0.6, 30, 0.0, 35, 0.1, 1, 0, 1), (40, 0.7, 6, 0.9, 9, 1.0, 0, 0, 0), (28, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 20, 0.0, 0, 0, 1), (18, 0.0, 28, 0.0, 22, 0.0, 0, 0, 1),
    (1, 0.0, 1, 1.0, 30, 0.0, 1, 0, 1), (5, 0.0, 0, 0.0, 6, 0.0, -1, 0, 0), (2, 1.0, 5, 0.0, 2, 1.0, 1, 0, 1),
    # Pages that don't mark their content: menus, short paragraphs, long comments and footers.
    (9, 0.0, 0, 0.0, 45, 0.0, 0, 0, 1), (45, 0.0, 9, 0.0, 73, 0.0, 0, 0, 1), (73, 0.0, 45, 0.0, 58, 0.0, 0, 0, 1),
    (58, 0.0, 73, 0.0, 38, 0.0, 0, 0, 1), (38, 0.0, 58, 0.0, 33, 0.18, 0, 0, 1), (33, 0.18, 38, 0.0, 72, 0.19, 0, 0, 1),
    (72, 0.19, 33, 0.18, 43, 0.0, 0, 0, 1), (43, 0.0, 72, 0.19, 61, 0.0, 0, 0, 1), (61, 0.0, 43, 0.0, 58, 0.0, -1, 0, 0),
    (58, 0.0, 61, 0.0, 0, 0.0, -1, 0, 0), (3, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (1, 1.0, 3, 1.0, 13, 0.15, 0, 0, 0),
    (13, 0.15, 1, 1.0, 44, 0.0, 0, 0, 1), (44, 0.0, 13, 0.15, 80, 0.0, 0, 0, 1), (80, 0.0, 44, 0.0, 12, 0.0, 0, 0, 1),
    (12, 0.0, 80, 0.0, 9, 0.0, 0, 0, 1), (9, 0.0, 12, 0.0, 37, 0.0, 0, 0, 1), (37, 0.0, 9, 0.0, 0, 0.0, 0, 0, 1),
    (6, 0.0, 0, 0.0, 41, 0.0, 0, 0, 1), (41, 0.0, 6, 0.0, 120, 0.0, 0, 0, 1), (120, 0.0, 41, 0.0, 0, 0.0, 0, 0, 1),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 1, 1.0, 0, 0, 0),
    (1, 1.0, 4, 1.0, 1, 1.0, 0, 0, 0), (1, 1.0, 1, 1.0, 4, 1.0, 0, 0, 0), (4, 1.0, 1, 1.0, 4, 0.0, 0, 0, 0),
    (4, 0.0, 4, 1.0, 42, 0.19, 0, 0, 1), (42, 0.19, 4, 0.0, 13, 0.0, 0, 0, 1), (13, 0.0, 42, 0.19, 47, 0.0, 0, 0, 1),
    (47, 0.0, 13, 0.0, 40, 0.0, 0, 0, 1), (40, 0.0, 47, 0.0, 95, 0.2, 0, 0, 1), (95, 0.2, 40, 0.0, 39, 0.0, 0, 0, 1),
    (39, 0.0, 95, 0.2, 8, 0.12, 0, 0, 1), (8, 0.12, 39, 0.0, 6, 1.0, 0, 0, 1), (6, 1.0, 8, 0.12, 8, 1.0, 0, 0, 0),
    (8, 1.0, 6, 1.0, 8, 1.0, 0, 0, 0), (8, 1.0, 8, 1.0, 7, 1.0, 0, 0, 0), (7, 1.0, 8, 1.0, 8, 1.0, 0, 0, 0),
    (8, 1.0, 7, 1.0, 138, 0.0, 0, 0, 0), (138, 0.0, 8, 1.0, 130, 0.0, -1, 0, 0), (130, 0.0, 138, 0.0, 34, 0.0, -1, 0, 0),
    (34, 0.0, 130, 0.0, 73, 0.0, -1, 0, 0), (73, 0.0, 34, 0.0, 0, 0.0, -1, 0, 0),
    # Adverts, comments and other furniture that only names tell.
    (10, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0), (80, 0.0, 60, 0.0, 1, 0.0, 0, 1, 0), (1, 0.0, 80, 0.0, 70, 0.0, 0, 1, 0),
    (58, 0.0, 61, 0.0, 64, 0.0, 0, 1, 0), (12, 0.0, 40, 0.0, 0, 0.0, 1, 1, 0), (45, 0.0, 50, 0.0, 60, 0.0, 1, 1, 0),
    (9, 0.3, 70, 0.0, 30, 0.0, 1, 1, 0), (3, 0.0, 60, 0.0, 80, 0.0, 0, 1, 0), (30, 0.1, 44, 0.0, 52, 0.0, 0, 1, 0),
    (66, 0.0, 12, 0.0, 0, 0.0, 1, 1, 0), (2, 0.0, 55, 0.0, 48, 0.0, 1, 1, 0), (20, 0.0, 0, 0.0, 0, 0.0, 0, 1, 0),
]


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: ``(feature, bound, left, right)`` or a label."""
    if depth == 0 or len(set(labels.tolist())) == 1:
        return int(labels.mean() >= 0.5)
    best, split = np.inf, None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for bound in (values[1:] + values[:-1]) / 2:
            left = rows[:, f] <= bound
            impurity = sum(s.size * s.mean() * (1 - s.mean()) for s in (labels[left], labels[~left]))
            if impurity < best - 1e-12:
                best, split = impurity, (f, float(bound))
    if split is None:
        return int(labels.mean() >= 0.5)
    left = rows[:, split[0]] <= split[1]
    return (*split, train_tree(rows[left], labels[left], depth - 1), train_tree(rows[~left], labels[~left], depth - 1))


def _decide(tree, row: tuple) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def _is_named_furniture(attributes: str) -> bool:
    names = (m[1] or m[2] or m[3] or "" for m in _ATTRIBUTE.finditer(attributes))
    return any(_NAME.fullmatch(name) for value in names for name in value.split())


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """``(text, words, share of words in links, kind, named)`` of each block, in page order.

    ``kind`` is 1 in an element for content, -1 in one for page furniture, else
    0; ``named`` is 1 if an element around the block, up to the one for content,
    is named like furniture. The innermost element counts.
    """
    blocks: list[tuple[str, int, float, int, int]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    around = [("", 0, 0)]  # open elements with the kind and the name mark of their place
    n_open: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), *around[-1][1:]))
        parts.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text = page[at : m.start()]
            parts.append(text)
            linked += len(text.split()) if in_link else 0
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        if name == "br":
            parts.append(" ")
        if name in _INLINE or (not name and not m[1]):
            continue
        close()
        if not name or name in _EMPTY:
            continue
        if m[2]:
            while n_open[name]:
                ended = around.pop()[0]
                n_open[ended] -= 1
                if ended == name:
                    break
            continue
        while around[-1][0] == "p" or around[-1][0] in _ENDED_BY.get(name, ()):
            n_open[around.pop()[0]] -= 1
        _, kind, named = around[-1]
        if name in _CONTENT:
            kind, named = 1, 0
        elif name in _FURNITURE:
            kind = -1
        if name not in ("html", "body") and _is_named_furniture(m[4]):
            named = 1
        around.append((name, kind, named))
        n_open[name] += 1
    parts.append(page[at:])
    close()
    return blocks


def main_text(page: str | None, tree) -> str:
    """The blocks that the tree keeps, joined by empty lines."""
    blocks = text_blocks(page or "")
    edge = [("", 0, 0.0, 0, 0)]
    near = zip(edge + blocks[:-1], blocks, blocks[1:] + edge, strict=True) if blocks else []
    return "\n\n".join(
        b[0] for before, b, after in near if _decide(tree, (*b[1:3], *before[1:3], *after[1:3], *b[3:]))
    )


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``(id, text)`` of every page.

    Null and empty pages give an empty text, repeated rows one result each, and
    an empty table none. Other columns are not returned, so their names may clash.
    """
    table = np.array(EXAMPLES, float)
    tree = train_tree(table[:, :-1], table[:, -1])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch.iloc[:, 0], out_col: [main_text(p, tree) for p in batch.iloc[:, 1]]})

    kind = pages.schema[id_col].dataType.simpleString()
    return in_batches(pages.select(id_col, html_col), extract, f"{id_col} {kind}, {out_col} string")
