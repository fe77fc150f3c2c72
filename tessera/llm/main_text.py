"""The main text of web pages, found by a graphical model over the page's element tree.

Every block element of a page is a node that belongs to the main text or does not. What a node looks
like (its role by tag and names, its kind, length and share of links) speaks for one of the two, and
so do its parent and children through a potential on each edge. Sum-product message passing, once
up the tree and once down, gives each node's exact chance of being main text.

All potentials are counts over labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import whole_text
from tessera.llm.labelled_pages import LABELLED_PAGES
from tessera.tables import read_table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link "
                   "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style title template noscript textarea select button svg annotation iframe object canvas "
                   "audio video".split())
#: Elements that never lie in a button or a list of options; one of them ends such an element left open.
BLOCKS = frozenset("article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
#: First or last words of class names that tell of an element's state or subject, not of its role.
STATES = frozenset("has no not with without is category tag format type open closed enabled disabled".split())
#: An opening element on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Roles and the words in tags, classes, ids and role attributes that name them. The first that fits counts.
ROLES = {
    "comments": "comment comments reply replies respond disqus discussion",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promoted",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar tabs",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe signup promo dialog paywall",
    "sidebar": "aside sidebar widget widgets related recommended trending complementary",
    "form": "form search login fieldset",
    "share": "share sharing social follow",
    "footer": "footer copyright colophon contentinfo",
    "header": "header masthead banner topbar",
    "content": "article main content post entry story",
}
_ROLE_OF = {word: role for role, words in reversed(ROLES.items()) for word in words.split()}
#: At most so many pages whose authors marked the article join the labelled ones.
MARKED_PAGES = 1_000
#: Added to every count in a thousand nodes, so that nothing is impossible.
UNSEEN_COUNT = 0.05
_COUNTS = pa.schema([("marked", pa.bool_()), ("feature", pa.string()), ("label", pa.int32()), ("n", pa.int64())])


def role_of(tag: str, names: str) -> str:
    """The role that an element's tag, classes, id and role attribute name.

    Names on a whole page, a main part or an article tell of its state, so their tags decide. Elsewhere a
    whole name such as ``post`` counts before a part of one such as ``cookie-notice``.
    """
    if tag in ("html", "body", "main", "article"):
        return _ROLE_OF.get(tag, "none")
    whole = [tag, *names.lower().split()]
    parts = [re.split(r"[^a-z]+", name) for name in whole]
    for words in (whole, [word for part in parts if not STATES & {part[0], part[-1]} for word in part]):
        if found := {_ROLE_OF[word] for word in words if word in _ROLE_OF}:
            return next(role for role in ROLES if role in found)
    return "none"


class PageTree(HTMLParser):
    """Block elements of a page in page order, with their texts.

    ``parents``, ``tags`` and ``roles`` have one entry per node; node 0 is the page. A node without a role of its
    own has that of its parent. ``pieces`` lists
    (node, text) in page order: a node's own text between its child blocks, white space collapsed.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.roles, self.marks = [0], ["page"], ["none"], [None]
        self.own_roles, self.chars, self.linked = ["none"], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open, self.text, self.unseen, self.links = [0], [], None, 0
        #: Elements open inside the unseen one, and how often each unseen element is still to be closed.
        self.within: list[str] = []
        self.closings = Counter(tag for tag in re.findall(r"</([a-z]+)", html.lower()) if tag in UNSEEN)
        self.feed(html)
        self.close()
        self._end_piece()

    def _end_piece(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.pieces.append((self.open[-1], text))
            self.chars[self.open[-1]] += len(text)
        self.text = []

    def _close(self, depth: int) -> None:
        self._end_piece()
        del self.open[depth:]

    def parse_html_declaration(self, i: int) -> int:
        """A marked section, which pages have only by mistake, is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen and tag != "body" and not (tag in BLOCKS and self.unseen in ("button", "select")):
            if tag not in VOID:
                self.within.append(tag)
            return
        # Without an end tag to come, an unseen element would hide the rest of the page.
        ends = self.closings[tag] > 0 or tag in ("button", "select")
        self.unseen, self.within = tag if tag in UNSEEN and ends else None, []
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self._end_piece()
        if tag in VOID or tag in UNSEEN:
            return
        ended = ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            kind = self.tags[self.open[depth]]
            if kind == "p" or kind in ended:
                self._close(depth)
            elif kind not in ("ul", "ol", "dl", "table") and ended:
                continue
            break
        given = dict(attrs)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        names = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
        role, above = role_of(tag, names), self.roles[self.open[-1]]
        self.own_roles.append(role)
        # An article's own header holds its title.
        self.roles.append(above if role == "none" or (role, above) == ("header", "content") else role)
        self.marks.append(given.get("data-main"))
        self.chars.append(0)
        self.linked.append(0)
        self.open.append(len(self.parents) - 1)
        self.links = 0

    def handle_endtag(self, tag: str) -> None:
        self.closings[tag] -= tag in UNSEEN
        if self.unseen:
            if tag in self.within:
                del self.within[len(self.within) - 1 - self.within[::-1].index(tag):]
                return
            if tag in (self.unseen, "head") or tag not in {self.tags[node] for node in self.open}:
                self.unseen = None if tag in (self.unseen, "head") else self.unseen
                return
            # The element around it ends, so the unseen one was left open.
            self.unseen = None
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked[self.open[-1]] += len(data.strip())


def looks(tree: PageTree) -> list[tuple[str, ...]]:
    """What each node looks like: role, tag, length of its text, and share of links with all below it."""
    chars, linked = list(tree.chars), list(tree.linked)
    for node in range(len(chars) - 1, 0, -1):
        chars[tree.parents[node]] += chars[node]
        linked[tree.parents[node]] += linked[node]
    return [(f"role {role}", f"tag {tag}", f"length {min(own.bit_length(), 9) // 3 if own else 'none'}",
             f"links {min(3, 4 * link // total) if total else 'none'}")
            for role, tag, own, link, total in zip(tree.roles, tree.tags, tree.chars, linked, chars, strict=True)]


def marked_labels(tree: PageTree) -> list[int]:
    """Labels by the ``data-main`` marks."""
    labels = [0]
    for node in range(1, len(tree.parents)):
        mark = tree.marks[node]
        labels.append(labels[tree.parents[node]] if mark is None else int(mark == "1"))
    return labels


def author_labels(tree: PageTree) -> list[int] | None:
    """Labels of a page whose author marked its only article; parts with a role of their own are left out."""
    articles = [node for node, tag in enumerate(tree.tags) if tag == "article"]
    if len(articles) != 1:
        return None
    labels = [0]
    for node in range(1, len(tree.parents)):
        inside = node == articles[0] or labels[tree.parents[node]] == 1
        labels.append(int(inside and tree.own_roles[node] in ("none", "content")))
    return labels


def count_labelled(pages: DataFrame) -> Counter:
    """Counts for the potentials from pages with columns ``html`` and ``marked`` (labels by marks or by author).

    Both kinds of labels get the same weight, however many pages carry them. The number of counts
    depends on the features, not on the pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html, marked in zip(*batch.columns, strict=True):
                tree = PageTree(html.as_py())
                labels = marked_labels(tree) if marked.as_py() else author_labels(tree)
                for node, seen in enumerate(looks(tree) if labels else []):
                    counts.update((marked.as_py(), look, labels[node]) for look in seen)
                    if node:
                        counts[marked.as_py(), f"below {labels[tree.parents[node]]}", labels[node]] += 1
        if counts:
            yield pa.RecordBatch.from_pylist([
                {"marked": marked, "feature": feature, "label": label, "n": n}
                for (marked, feature, label), n in counts.items()], _COUNTS)

    found = (pages.select("html", "marked").mapInArrow(count, "marked boolean, feature string, label int, n long")
             .groupBy("marked", "feature", "label").agg(F.sum("n").alias("n")).collect())
    counts: Counter = Counter()
    for marked in (True, False):
        nodes = sum(row["n"] for row in found if row["marked"] == marked and row["feature"].startswith("below"))
        for row in found:
            if row["marked"] == marked:
                counts[row["feature"], row["label"]] += 1000 * row["n"] / nodes
    return counts


class TreeModel:
    """Node and edge potentials, and the marginals they give."""

    def __init__(self, counts: Counter):
        kinds: dict[str, set] = {}
        for feature, _ in counts:
            kinds.setdefault(feature.split(" ")[0], set()).add(feature)
        self.node: dict[str, tuple[float, float]] = {}
        for kind, features in kinds.items():
            totals = [sum(counts[feature, label] + UNSEEN_COUNT for feature in features) for label in (0, 1)]
            self.node |= {feature: tuple((counts[feature, label] + UNSEEN_COUNT) / totals[label] for label in (0, 1))
                          for feature in features if kind != "below"}
        # P(label of a node | label of its parent)
        self.edge = [[(counts[f"below {above}", label] + 1) / (sum(counts[f"below {above}", x] for x in (0, 1)) + 2)
                      for label in (0, 1)] for above in (0, 1)]

    def marginals(self, parents: list[int], seen: list[tuple[str, ...]]) -> list[float]:
        """Each node's chance of being main text, by one pass of messages up and one down."""
        (e00, e01), (e10, e11) = self.edge
        other, main = [0.0] * len(parents), [0.0] * len(parents)
        for node, features in enumerate(seen):
            a = b = 1.0
            for feature in features:
                x, y = self.node.get(feature, (1.0, 1.0))
                a, b = a * x, b * y
            other[node], main[node] = a / (a + b), b / (a + b)
        up = [(1.0, 1.0)] * len(parents)
        for node in range(len(parents) - 1, 0, -1):
            a, b = other[node], main[node]
            x, y = e00 * a + e01 * b, e10 * a + e11 * b
            up[node] = x, y
            above = parents[node]
            a, b = other[above] * x, main[above] * y
            other[above], main[above] = a / (a + b), b / (a + b)
        # Above the page there is nothing, and the page itself isn't main text.
        belief = [0.0] * len(parents)
        for node in range(1, len(parents)):
            above, (x, y) = belief[parents[node]], up[node]
            # The parent's belief without what this node told it.
            a, b = (1 - above) / x, above / y
            p, q = (a * e00 + b * e10) * other[node], (a * e01 + b * e11) * main[node]
            belief[node] = q / (p + q)
        return belief


def train_model(spark: SparkSession, pages: DataFrame | None = None, marked_pages: int = MARKED_PAGES) -> TreeModel:
    """Count potentials over the labelled pages and about ``marked_pages`` of ``pages`` with a single article.

    ``pages`` has columns ``page_id`` and ``html``. The sample is chosen by a hash of the id, so it does
    not depend on the order of the rows.
    """
    labelled = spark.createDataFrame([(html, True) for html in LABELLED_PAGES], "html string, marked boolean")
    if pages is not None:
        marked = (pages.filter(F.regexp_count("html", F.lit(r"(?i)<article\b")) == 1)
                  .select("html", F.xxhash64("page_id").alias("place")))
        last = marked.select("place").orderBy("place").limit(marked_pages).agg(F.max("place")).first()[0]
        some = marked.filter(F.col("place") <= F.lit(last))
        labelled = labelled.unionByName(some.select("html", F.lit(False).alias("marked")))
    return TreeModel(count_labelled(labelled))


def main_text(html: str, model: TreeModel) -> str:
    """The text of all main nodes in page order, blocks joined by one blank.

    A page without block elements is plain text and is kept as it is.
    """
    tree = PageTree(html)
    if len(tree.parents) == 1:
        return " ".join(text for _, text in tree.pieces)
    chances = model.marginals(tree.parents, looks(tree))
    return " ".join(text for node, text in tree.pieces if chances[node] > 0.5)


def extract_main_text(pages: DataFrame, model: TreeModel, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and main ``text`` of every row.

    Null and empty pages and pages without main text give the empty text. Repeated rows are each
    extracted, and an empty table gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), whole_text(F.col(html_col)).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string")


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    found = extract_main_text(pages, train_model(spark, pages.select("page_id", "html")))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
