"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree.  Each is main content or not; its tag, class names, text and links speak for one or
the other, and so does what its parent and its children are.  As the graph is a tree, one pass of sum-product messages
up to the root and one down again give each block's exact probability.  The potentials are learnt from labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table

#: Elements that stand inside a line of text; all others start a block of their own.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.  What may stand in a head is one of these or has no content, so a
#: head, whose tags may be missing, needs no care of its own.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas audio video select textarea "
                   "button title".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
#: An element that its next sibling of the same kind, or its parent's end, closes.
SIBLINGS = frozenset("li dt dd tr td th option".split())
#: Where the content of a hidden element without an end tag is shown again.
SHOWN_AGAIN = ENDS_PARAGRAPH | SIBLINGS - {"option"} | frozenset("body caption center figcaption summary tbody".split())

#: Elements whose content is plain text up to their end tag, whatever it looks like.
PLAIN = frozenset("script style textarea title iframe xmp noembed noframes".split())

SPACE = re.compile(r"\s+")
TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
TAG_STOP = re.compile(r"""=\s*(["'])|>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block:
    """A block element, or a run of text inside one (with the tag `text`)."""

    __slots__ = ("parent", "tag", "names", "text", "linked")

    def __init__(self, parent: int, tag: str, names: str = ""):
        self.parent, self.tag, self.names, self.text, self.linked = parent, tag, names, "", 0


class Hidden:
    """An open hidden element, and how far the page was read when it began."""

    __slots__ = ("tag", "blocks", "open", "run", "run_linked", "links", "silent", "inline")

    def __init__(self, tag: str, page: PageTree):
        self.tag, self.blocks, self.open, self.run = tag, len(page.blocks), len(page.open), page.run
        self.run_linked, self.links, self.silent = page.run_linked, page.links, page.silent
        #: Inline elements that are open within this one.
        self.inline = Counter()


class Markup:
    """Tags and text of a page, in time that grows with its length, whatever is broken in it."""

    def __init__(self, html: str):
        self.html = html
        #: Marks that are known not to come any more, so that no tag looks for them again.
        self.missing: set[str] = set()

    def _find(self, mark: str, start: int) -> int:
        """Where the mark comes next, or -1."""
        if mark in self.missing:
            return -1
        place = self.html.find(mark, start)
        if place < 0:
            self.missing.add(mark)
        return place

    def _tag_end(self, start: int) -> int:
        """The end of the tag that starts here; values in quotes may contain any character.

        If no end is found so, one quote is missing somewhere, and quotes count for nothing from there on."""
        place = start
        while "quotes" not in self.missing:
            stop = TAG_STOP.search(self.html, place)
            if stop is None:
                self.missing.add("quotes")
            elif stop[1] is None:
                return stop.start()
            else:
                place = self._find(stop[1], stop.end()) + 1 or stop.end()
        return self._find(">", start)

    def __iter__(self) -> Iterator[tuple[str, str, str]]:
        """Pairs of kind (start, end or text) and name or text; starts also have the text of their attributes."""
        html, place = self.html, 0
        while place < len(html):
            start = html.find("<", place)
            if start < 0:
                start = len(html)
            if start > place:
                yield "text", unescape(html[place:start]), ""
            if start == len(html):
                return
            closing = html.startswith("</", start)
            name = TAG_NAME.match(html, start + 1 + closing)
            if name:
                end = self._tag_end(name.end())
            elif html.startswith("<!--", start):
                end = self._find("-->", start + 4)
                end = end + 2 if end >= 0 else self._find(">", start)
            elif html[start + 1:start + 2] in ("!", "?", "/"):
                end = self._find(">", start)
            else:
                yield "text", "<", ""
                place = start + 1
                continue
            if end < 0:
                # A page that stops within a tag does not show it.
                return
            place = end + 1
            if name:
                tag = name[0].lower()
                yield "end" if closing else "start", tag, html[name.end():end]
                if tag in PLAIN and not closing and f"</{tag}" not in self.missing:
                    close = re.compile(f"</{tag}", re.I).search(html, place)
                    if close:
                        yield "text", html[place:close.start()], ""
                        place = close.start()
                    else:
                        self.missing.add(f"</{tag}")


class PageTree:
    """Reads a page into a list of blocks, parents first.

    The end tag of a hidden element takes back all that was read since its start.  If an enclosing element ends first,
    or the page does, the end tag is missing: then only the text up to the next block was hidden, and the rest stays.
    """

    def __init__(self, html: str):
        self.blocks = [Block(-1, "html")]
        self.open = [("html", 0)]
        #: How many elements of each kind are open, so that an end tag without a start is passed over at once.
        self.kinds = Counter(["html"])
        self.hidden: list[Hidden] = []
        #: Whether text is skipped: in a hidden element, before any block.
        self.silent = False
        self.links = 0
        self.run: list[str] = []
        self.run_linked = 0
        for kind, value, attributes in Markup(html):
            if kind == "text":
                self.handle_data(value)
            elif kind == "end":
                self.handle_endtag(value)
            else:
                self.handle_starttag(value, attributes)
                if attributes.endswith("/") and value in HIDDEN:
                    self.handle_endtag(value)
        self._end_run()

    def _close(self, place: int) -> None:
        """Close all elements from this place on."""
        self.kinds.subtract(tag for tag, _ in self.open[place:])
        del self.open[place:]

    def _end_run(self) -> None:
        if text := SPACE.sub(" ", "".join(self.run)).strip():
            self.blocks.append(block := Block(self.open[-1][1], "text"))
            block.text, block.linked = text, self.run_linked
        self.run, self.run_linked = [], 0

    def _leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of this kind, unless one of `within` or a hidden element is further in.

        Without `within`, hidden elements that are further in end too.
        """
        if not self.kinds[tag]:
            return
        least = self.hidden[-1].open if within and self.hidden else 1
        for i in range(len(self.open) - 1, least - 1, -1):
            if self.open[i][0] == tag:
                self._end_run()
                self._close(i)
                while self.hidden and self.hidden[-1].open > i:
                    self.hidden.pop()
                    self.silent = False
                return
            if self.open[i][0] in within:
                return

    def _end_unclosed(self) -> None:
        """End the innermost hidden element, whose end tag is missing."""
        self.silent = self.hidden.pop().silent and self.silent

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag in HIDDEN:
            if tag in ("button", "select") and self.hidden and self.hidden[-1].tag == tag:
                self._end_unclosed()
            self.hidden.append(Hidden(tag, self))
            self.silent = True
            return
        if tag == "head":
            return
        if self.silent:
            if tag not in SHOWN_AGAIN:
                self.hidden[-1].inline[tag] += tag in INLINE
                return
            self.silent = False
        if tag == "body":
            self.hidden.clear()
        if tag in INLINE:
            self.links += tag == "a"
            if tag in ("br", "img"):
                self.run.append(" ")
            return
        self._end_run()
        self.links = 0
        if tag in ENDS_PARAGRAPH:
            self._leave("p", frozenset(("td", "th", "li", "div", "section", "article")))
        if tag in SIBLINGS:
            self._leave(tag, frozenset(("ul", "ol", "dl", "table", "menu")))
        if tag not in VOID:
            names = unescape(" ".join("".join(found[1:]) for found in ATTRIBUTE.findall(attributes)))
            self.blocks.append(Block(self.open[-1][1], tag, names))
            self.open.append((tag, len(self.blocks) - 1))
            self.kinds[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            for i in range(len(self.hidden) - 1, -1, -1):
                if (start := self.hidden[i]).tag == tag:
                    self._close(start.open)
                    del self.blocks[start.blocks:], self.hidden[i:]
                    self.run, self.run_linked, self.links = start.run, start.run_linked, start.links
                    self.silent = start.silent
                    return
        elif tag in INLINE:
            while self.silent:
                if self.hidden[-1].inline[tag]:
                    self.hidden[-1].inline[tag] -= 1
                    return
                self._end_unclosed()
            self.links -= tag == "a" and self.links > 0
        else:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.run.append(data)
            self.run_linked += len(data) if self.links else 0


def looks(blocks: list[Block]) -> list[list[str]]:
    """Features of each block of a page: what it is called, and what its text is like.

    Elements are judged by all text inside them too, so that menus and remarks show under names never met before."""
    chars, linked, runs = ([0] * len(blocks) for _ in range(3))
    headline = [b.tag == "h1" for b in blocks]
    for i in range(len(blocks) - 1, -1, -1):
        if (block := blocks[i]).tag == "text":
            chars[i], linked[i], runs[i] = len(block.text), block.linked, 1
        if i:
            chars[block.parent] += chars[i]
            linked[block.parent] += linked[i]
            runs[block.parent] += runs[i]
            headline[block.parent] |= headline[i]
    found = []
    for i, block in enumerate(blocks):
        if block.tag == "text":
            found.append([f"length {min(len(block.text), 400).bit_length()}",
                          f"links {4 * block.linked // len(block.text)} sentence {block.text[-1] in '.!?:;'}"])
            continue
        words = set(re.findall("[a-z]+", block.names.lower()))
        share = 8 * chars[i] // max(chars[max(block.parent, 0)], 1)
        found.append(["tag " + block.tag, *("name " + w for w in words), *("stem " + w for w in {w[:4] for w in words}),
                      f"all links {4 * linked[i] // max(chars[i], 1)} {min(runs[i], 2)}", f"headline {headline[i]} {share > 3}"])
    return found


#: What a block holds: main content, other things, or both.  Text is one or the other.
CONTENT, OTHER, BOTH = range(3)


class ContentModel:
    """How much each feature speaks for each label, and how labels follow from the parent's."""

    def __init__(self, pages: list[tuple[list[Block], list[int]]]):
        """Learn from the labelled blocks of pages, by counting."""
        counts = [Counter() for _ in range(3)]
        steps = [[1.0] * 3 for _ in range(3)]
        for blocks, labels in pages:
            for block, label, found in zip(blocks, labels, looks(blocks)):
                counts[label].update(found)
                if block.parent >= 0:
                    steps[labels[block.parent]][label] += 1
        totals = [sum(row[label] for row in steps) for label in range(3)]
        self.weights = {f: tuple(log((c[f] + 0.5) / n) for c, n in zip(counts, totals)) for f in set().union(*counts)}
        #: The chance of each label under a parent of each label.
        self.steps = [[n / sum(row) for n in row] for row in steps]

    def probabilities(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be content."""
        (cc, co, cb), (oc, oo, ob), (bc, bo, bb) = self.steps
        beliefs = []
        for block, found in zip(blocks, looks(blocks)):
            known = [self.weights[f] for f in found if f in self.weights]
            content, other, both = (sum(w[label] for w in known) for label in range(3))
            beliefs.append([content, other, -1e9 if block.tag == "text" else both])
        up = [(0.0, 0.0, 0.0)] * len(blocks)
        # Messages are logarithms; leaves send first, then the root answers.
        for i in range(len(blocks) - 1, 0, -1):
            c, o, b = _chances(beliefs[i])
            up[i] = sent = (log(cc * c + co * o + cb * b), log(oc * c + oo * o + ob * b), log(bc * c + bo * o + bb * b))
            parent = beliefs[blocks[i].parent]
            for label in range(3):
                parent[label] += sent[label]
        for i in range(1, len(blocks)):
            c, o, b = _chances([x - y for x, y in zip(beliefs[blocks[i].parent], up[i])])
            own = beliefs[i]
            own[CONTENT] += log(c * cc + o * oc + b * bc)
            own[OTHER] += log(c * co + o * oo + b * bo)
            own[BOTH] += log(c * cb + o * ob + b * bb)
        return [_chances(b)[CONTENT] for b in beliefs]


def _chances(beliefs: list[float]) -> tuple[float, float, float]:
    top = max(beliefs)
    c, o, b = (exp(max(x - top, -700.0)) for x in beliefs)
    return c / (c + o + b), o / (c + o + b), b / (c + o + b)


def main_text(html: str, model: ContentModel) -> str:
    """The blocks of text that are more likely content than not, in page order, joined by line feeds."""
    blocks = PageTree(html).blocks
    return "\n".join(b.text for b, p in zip(blocks, model.probabilities(blocks)) if b.tag == "text" and p > 0.5)


#: What surrounds articles on the made-up pages below: tag, class and whether it holds links, sentences or readers' remarks.
AROUND = (
    ("nav", "", "links"), ("header", "site-header", "links"), ("footer", "", "sentence"), ("aside", "sidebar", "links"),
    ("div", "menu", "links"), ("div", "ad", "sentence"), ("div", "advert banner", "sentence"), ("form", "", "sentence"),
    ("div", "cookie notice", "sentences"), ("div", "sidebar widget", "sentences"), ("section", "comments", "remarks"),
    ("div", "comment reply", "remarks"), ("div", "related promo", "links"), ("div", "share social", "links"),
    ("div", "footer copyright", "sentence"), ("div", "subscribe newsletter", "sentence"), ("aside", "", "sentences"),
    ("div", "breadcrumb", "links"), ("div", "sponsored promo", "sentence"), ("ul", "nav navigation", "links"),
    ("ol", "comment-list", "remarks"), ("div", "disqus thread", "remarks"), ("section", "kommentare", "remarks"),
    ("div", "comentarios respuestas", "remarks"), ("div", "commentaires reponses", "remarks"), ("table", "", "links"),
    ("div", "discussion responses", "remarks"), ("table", "layout", "links"), ("div", "", "links"), ("div", "header top", "sentence"), ("div", "popup modal notice", "sentences"))
HOLDERS = (("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"),
           ("div", "post entry-content"), ("section", "story text"), ("div", "main"), ("div", ""))


def labelled_pages(n: int = 1000, seed: int = 3) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages in many layouts to learn from; the words of main content begin with a capital X."""
    r = random.Random(seed)

    def words(k: int, start: str) -> str:
        return " ".join(start + "".join(r.choice("aeinrst") for _ in range(r.randint(1, 8))) for _ in range(k))

    def end() -> str:
        return r.choice(("", ".", ".", ".", "!!"))

    def around(tag: str, name: str, kind: str) -> str:
        if kind == "links":
            form = "<tr><td>{}</td></tr>" if tag == "table" else "<li>{}</li>" if tag == "ul" else r.choice(("<li>{}</li>", "<li>{}</li>", "<div>{}</div>", "{} | ", " {} &middot; "))
            inner = "".join(form.format(f"<a href='/'>{words(r.randint(1, 3), 'o')}</a>") for _ in range(r.randint(2, 7)))
            inner = f"<ul>{inner}</ul>" if form.startswith("<li>") and tag != "ul" else inner
        elif kind == "remarks":
            form = r.choice(("<div><b>{}</b><p>{}</p></div>", "<li><a href='/'>{}</a> {}</li>", "<div><span>{}</span><div>{}</div><a href='/'>o</a></div>",
                             "<div><h4>{}</h4><p>{}</p></div>"))
            inner = "".join(form.format(words(r.randint(1, 2), "o"), words(r.choice((3, 8, 20, 40)), "o") + end())
                            for _ in range(r.randint(1, 6)))
        else:
            inner = "".join(r.choice(("<p>{}</p>", "<div>{}</div>", "{}<hr>")).format(words(r.choice((2, 10, 30, 60)), "o") + end())
                            for _ in range(1 if kind == "sentence" else r.randint(1, 5)))
        # Many pages use names of their own.
        name = name if r.random() < 0.8 else words(1, "o")
        return f"<{tag} {r.choice(('class', 'class', 'id'))}='{name}'>{inner}</{tag}>"

    pages = []
    for _ in range(n):
        tag, name = r.choice(HOLDERS)
        parts = [f"<h1>{words(r.randint(1, 9), 'X')}</h1>"] * (r.random() < 0.9)
        for _ in range(r.choice((0, 1, 2, 4, 12))):
            kind = r.choice(("p", "p", "p", "p", "h2", "ul", "blockquote", "div", "pre", "table"))
            text = words(r.choice((1, 3, 10, 40, 90)), "X") + end()
            text = f"<a href='/'>{words(1, 'X')}</a> {text}" if r.random() < 0.2 else text
            inner = {"ul": f"<li>{text}</li><li>{text}</li>", "table": f"<tr><td>{text}</td></tr>"}.get(kind, text)
            parts.append(f"<{kind}>{inner}</{kind}>")
            if r.random() < 0.1:
                parts.append(around(*r.choice(AROUND[4:])))
        body = f"<{tag} class='{name}'>{''.join(parts)}</{tag}>"
        if r.random() < 0.4:
            body = f"<div class='{r.choice(('wrapper', 'container', 'page', ''))}'>{body}{around(*r.choice(AROUND))}</div>"
        before, after = ("".join(around(*r.choice(AROUND)) for _ in range(r.randint(0, 4))) for _ in range(2))
        blocks = PageTree(f"<body>{before}{body}{after}</body>").blocks
        # An element is content, or something else, if nine in ten of the texts in it are.
        content = [int(b.tag == "text" and b.text.startswith("X")) for b in blocks]
        other = [int(b.tag == "text" and not b.text.startswith("X")) for b in blocks]
        for i in range(len(blocks) - 1, 0, -1):
            content[blocks[i].parent] += content[i]
            other[blocks[i].parent] += other[i]
        pages.append((blocks, [CONTENT if c > 9 * o else OTHER if o >= 9 * c else BOTH for c, o in zip(content, other)]))
    return pages


@lru_cache(1)
def trained_model() -> ContentModel:
    return ContentModel(labelled_pages())


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page's page_id, url and the `text` of its main content.

    A null or empty page, or one without main content, gives an empty text.  Other columns are not read.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", model.value) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
