"""Main text of web pages by wrapper induction over pages of the same host.

One page per host serves as the model of the host's layout.  Every other page is parsed
into a tree and aligned with the model by simple tree matching: the largest set of node
pairs with equal tags that keeps order and ancestry.  Aligned nodes whose text stays the
same on pages that otherwise differ belong to the template; nodes whose text varies, and
nodes the model lacks, are slots that hold content.  What the markup itself names as
navigation, advert, footer, form, comment section and so on is dropped as well, and where
a page has an ``article`` or ``main`` element only slots inside it count.  Wrappers around
that element stay whatever they are called, and inside it only whole names count as marks.

Evidence is counted per host and model node over all pages, and adds up before the shuffle.
Copies of the model page say nothing about its template and are left out of the count.

A null or empty page has an empty text.  Pages without a host share one model.  Broken
markup is read as browsers do in the common cases: missing end tags, unclosed comments.
Repeated pages give equal results, one row each.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.sources.written import materialise, small_side

#: Elements without end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on with the text around them; all others are blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split()
)
#: Elements that never hold main text.
ASIDE = frozenset("nav header footer aside form button select textarea input iframe object svg canvas head menu dialog".split())
#: Words in class, id or role that mark text beside the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related reply replies respond share sharing sidebar skip social sponsor sponsored subscribe toolbar "
    "complementary contentinfo".split()
)
#: Words that say where or what kind of box an element is, and may stand beside a mark.
PLAIN = frozenset(
    "area articles bar block bottom box button buttons column container content global group icons inner items left links "
    "list main outer page panel posts primary right secondary section site stories top widget widgets wrap wrapper".split()
)
#: First words of class names that describe a layout, such as ``has-sidebar``.
STATES = frozenset("has have is no not with without".split())
#: Elements whose ids are often made from their heading.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: A form that holds one of these is a wrapper around the page.
PAGE_PARTS = frozenset("article main nav header footer h1".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()
)
MIN_PAGES = 3
CONSTANT = 0.8
#: Elements nested deeper are read as if they stood side by side at this depth, as browsers do.
MAX_DEPTH = 200
#: Characters of model pages that may be sent to every executor.
BROADCAST_CHARACTERS = 1 << 26
#: Shares of a host's pages that are joined with its model page apart from each other.
SHARES = 32

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.S | re.I,
)
_MARK = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Node:
    """An element; ``parts`` holds its texts and child elements in page order."""

    tag: str
    aside: bool = False
    parts: list = field(default_factory=list)
    number: int = 0

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    @cached_property
    def shape(self) -> tuple:
        """The tags of a node and of all below it."""
        return self.tag, tuple(c.shape for c in self.children)

    @property
    def own_text(self) -> str:
        """The text of a block without that of blocks inside it; inline elements have none of their own."""
        return "" if self.tag in INLINE else _SPACE.sub(" ", "".join(self._runs())).strip()

    def _runs(self) -> Iterator[str]:
        for part in self.parts:
            if isinstance(part, str):
                yield part
            elif part.tag in INLINE and not part.aside:
                yield from part._runs()


def _marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether class, id or role name text beside the article.

    Every word of a name must be a mark or a plain one; ``inside`` an article all must be marks.
    """
    for m in _MARK.finditer(attributes):
        if m[1].lower() == "id" and tag in TITLED:
            continue
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = [w for w in re.split(r"[_-]+", name) if w]
            marks = [w for w in words if w in MARKS]
            others = [w for w in words if w not in MARKS]
            if marks and words[0] not in STATES and (not others if inside else PLAIN.issuperset(others)):
                return True
    return False


def _length(node: Node, visible: bool = False) -> int:
    """Characters of text in a node, or of those outside dropped elements."""
    if visible and node.aside:
        return 0
    return sum(len(p.strip()) if isinstance(p, str) else _length(p, visible) for p in node.parts)


def _reopen(root: Node, hidden: list[tuple[Node, list[Node]]]) -> None:
    """Keep the wrappers of ``main``, or else of an article that outweighs all text outside dropped elements."""
    for node, wrappers in sorted(hidden, key=lambda h: (h[0].tag != "main", -_length(h[0]))):
        if node.tag == "main" or (not _has_article(root) and _length(node) > _length(root, visible=True)):
            for wrapper in wrappers:
                wrapper.aside = False


def _innermost(stack: list[Node]) -> Node:
    """The element that takes the next text.  Below ``MAX_DEPTH``, inline elements leave it to their block."""
    i = len(stack) - 1
    while i >= MAX_DEPTH and stack[i].tag in INLINE:
        if stack[i].aside:
            return Node("dropped")
        i -= 1
    if i >= MAX_DEPTH and stack[MAX_DEPTH - 1].parts[-1] is not stack[i]:
        # Other deep blocks came in between, so the text goes on in a new one beside them.
        stack[i] = Node(stack[i].tag, stack[i].aside, number=stack[i].number)
        stack[MAX_DEPTH - 1].parts.append(stack[i])
    return stack[i]


def parse(page: str) -> Node:
    """The tree of a page; nodes are numbered in page order."""
    root = Node("html")
    stack, done, count = [root], 0, 0
    hidden = []
    for piece in _PIECE.finditer(page):
        if piece.start() > done:
            _innermost(stack).parts.append(entities.unescape(page[done : piece.start()]))
        done = piece.end()
        name = piece[3] or piece[6]
        if not name:
            continue
        tag = name.lower()
        if piece[2] or piece[5]:
            if any(n.tag == tag for n in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in ("html", "body"):
            continue
        if tag in ENDS_PARAGRAPH:
            _close(stack, {"p"}, {"table", "td", "th", "button"})
        elif tag == "li":
            _close(stack, {"li"}, {"ul", "ol", "menu"})
        elif tag in ("tr", "td", "th"):
            _close(stack, {"td", "th"} | ({"tr"} if tag == "tr" else set()), {"table"})
        elif tag in ("dd", "dt"):
            _close(stack, {"dd", "dt"}, {"dl"})
        count += 1
        inside = any(n.tag in ("article", "main") for n in stack)
        named = tag in ASIDE and not (tag == "header" and inside)
        attributes = piece[4] or piece[7]
        marked = bool(attributes) and tag not in ("article", "main") and _marked(tag, attributes, inside)
        deep = len(stack) >= MAX_DEPTH
        node = Node(tag, named or marked or (deep and stack[-1].aside), number=count)
        if not deep:
            stack[-1].parts.append(node)
        elif tag not in INLINE:
            stack[MAX_DEPTH - 1].parts.append(node)
        elif tag in ("br", "td", "th"):
            _innermost(stack).parts.append(" ")
        if tag in PAGE_PARTS:
            for wrapper in stack:
                if wrapper.tag == "form":
                    wrapper.aside = False
            if tag in ("article", "main") and (wrappers := [n for n in stack if n.aside]):
                hidden.append((node, wrappers))
        if tag not in VOID:
            stack.append(node)
    if done < len(page):
        _innermost(stack).parts.append(entities.unescape(page[done:]))
    if hidden:
        _reopen(root, hidden)
    return root


def _close(stack: list[Node], tags: set[str], within: set[str]) -> None:
    """End the innermost open element of ``tags``, looking no further out than ``within``."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in within:
            return
        if stack[i].tag in tags:
            del stack[i:]
            if "tr" not in tags:
                return


def _best(sizes: list[list[int]]) -> list[list[int]]:
    """``best[i][j]``: the largest sum of ``sizes`` along pairs in order from the first i rows and j columns."""
    best = [[0] * (len(sizes[0]) + 1)]
    for row in sizes:
        above, line = best[-1], [0]
        for j, size in enumerate(row):
            line.append(max(above[j + 1], line[j], above[j] + size))
        best.append(line)
    return best


def _sizes(a: list[tuple], b: list[tuple]) -> list[list[int]]:
    """How many pairs each two shapes have in their matching; equal shapes are compared once."""
    known = {(x, y): _common(x, y) for x in set(a) for y in set(b)}
    return [[known[x, y] for y in b] for x in a]


def _common(a: tuple, b: tuple) -> int:
    if a[0] != b[0]:
        return 0
    return 1 + (_best(_sizes(a[1], b[1]))[-1][-1] if a[1] and b[1] else 0)


def match(model: Node, page: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching of two nodes with equal tags: the pairs of the largest matching."""
    a, b, pairs = model.children, page.children, [(model, page)]
    # Equal subtrees at either end always belong to a best matching.
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start].shape == b[start].shape:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end].shape == b[-1 - end].shape:
        end += 1
    aligned = [(i, i) for i in range(start)] + [(len(a) - i, len(b) - i) for i in range(end, 0, -1)]
    i, j = len(a) - end - start, len(b) - end - start
    if i and j:
        sizes = _sizes([x.shape for x in a[start : start + i]], [y.shape for y in b[start : start + j]])
        best = _best(sizes)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                aligned.append((start + i, start + j))
    for i, j in aligned:
        pairs += match(a[i], b[j]) if a[i].children else [(a[i], b[j])]
    return pairs


_model = lru_cache(maxsize=64)(parse)


def evidence(model: str, page: str) -> list[tuple[int, bool]]:
    """(model node, text is the same) for aligned nodes with text; nothing for a near copy of the model."""
    seen = [(a.number, a.own_text, b.own_text) for a, b in match(_model(model), parse(page))]
    seen = [(n, x, x == y) for n, x, y in seen if x and y]
    size = sum(len(x) for _, x, _ in seen)
    if sum(len(x) for _, x, same in seen if same) > size / 2:
        return []
    return [(n, same) for n, _, same in seen]


def main_text(page: str, model: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's slots, one block a line; ``template`` lists the model's constant nodes."""
    root = parse(page)
    constant = set()
    if model is not None and template:
        constant = {id(b) for a, b in match(_model(model), root) if a.number in template and a.own_text == b.own_text}
    blocks: list[list[str]] = [[]]

    def walk(node: Node, inside: bool, fixed: bool = False) -> None:
        if node.aside:
            return
        inside = inside or node.tag in ("article", "main")
        block = node.tag not in INLINE
        fixed = id(node) in constant if block else fixed
        if block:
            blocks.append([])
        elif node.tag in ("br", "td", "th"):
            blocks[-1].append(" ")
        for part in node.parts:
            if isinstance(part, Node):
                walk(part, inside, fixed)
            elif inside and not fixed:
                blocks[-1].append(part)
        if block:
            blocks.append([])

    walk(root, not _has_article(root))
    lines = (_SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n".join(line for line in lines if line)


def _has_article(node: Node) -> bool:
    return not node.aside and (node.tag in ("article", "main") or any(map(_has_article, node.children)))


def _beside_model(pages: DataFrame, models: DataFrame, how: str) -> DataFrame:
    """Each page with the model page of its host, without moving pages if the model pages are small together.

    If they are not, the pages of a host are spread over ``SHARES`` groups, each with a copy of the model.
    """
    size = models.agg(F.sum(F.length("model"))).first()[0] or 0
    if size <= BROADCAST_CHARACTERS:
        return pages.join(F.broadcast(models), "host", how)
    spread = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)))
    copies = models.withColumn("share", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SHARES)])))
    return spread.join(copies, ["host", "share"], how)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (page_id, url, html) as (page_id, url, text)."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    usable = pages.where("html is not null and page_id is not null")
    first = usable.groupBy("host").agg(F.min_by("page_id", F.struct(F.xxhash64("page_id"), "page_id")).alias("page_id"))
    first = small_side(materialise(first, "model-page-ids"))
    models = usable.join(first, ["host", "page_id"]).groupBy("host").agg(F.min("html").alias("model"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for name, model, page in zip(*(batch.column(c).to_pylist() for c in ("host", "model", "html"))):
                for node, same in evidence(model, page):
                    both = sums.setdefault((name, node), [0, 0])
                    both[0] += 1
                    both[1] += same
            if len(sums) > 100_000:
                yield _counts(sums)
                sums = {}
        yield _counts(sums)

    models = materialise(models, "model-pages")
    counts = _beside_model(usable, models, "inner").select("host", "model", "html").mapInArrow(compare, "host string, node int, seen long, same long")
    constant = (
        counts.groupBy("host", "node")
        .agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
        .where((F.col("seen") >= MIN_PAGES) & (F.col("same") >= CONSTANT * F.col("seen")))
        .groupBy("host")
        .agg(F.collect_list("node").alias("template"))
    )
    wrappers = models.join(constant, "host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "model", "template")))
            texts = [main_text(page or "", model, frozenset(nodes or ())) for page, model, nodes in rows]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    beside = _beside_model(pages, materialise(wrappers, "page-templates"), "left")
    return beside.select("page_id", "url", "html", "model", "template").mapInArrow(extract, f"page_id {kind}, url string, text string")


def _counts(sums: dict[tuple[str, int], list[int]]) -> pa.RecordBatch:
    rows = [(*key, *both) for key, both in sums.items()]
    kinds = {"host": pa.string(), "node": pa.int32(), "seen": pa.int64(), "same": pa.int64()}
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
