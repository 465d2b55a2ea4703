"""Per-page HTML helper: build the tree that a browser builds, and find elements in it.

Spark has no HTML parser, and ``xpath`` functions reject the shop's pages
(unclosed ``<p>`` and ``<br>``).  This module is the per-row helper that
extraction jobs run inside ``mapInArrow``: one parse per page, no shuffle.  The
tokenizer is the standard library's ``html.parser``; on top of it sit HTML5's
tree-construction rules for page bodies:

* implied ends: a new ``li`` closes an open one, a block closes a ``p``, and an
  end tag closes what was opened inside its element, if that is in scope;
* formatting elements (``b``, ``a``, ...) that overlap others are split, and
  opened again where text goes on, by the adoption agency algorithm;
* what stands in a table outside its cells moves in front of the table, and
  missing ``tbody`` and ``tr`` elements are made;
* ``title``, ``textarea``, ``script`` and the like hold text, not elements.

``html``, ``head`` and ``body`` appear only where a page writes them, and
frames and the content of ``template`` are treated like other elements.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())

#: Start tags that close an open p.
CLOSES_P = frozenset("""address article aside blockquote center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu
    nav ol p plaintext pre search section summary table ul xmp""".split())

#: Elements that bound the search for what an end tag or a list item closes.
SPECIAL = frozenset("""address applet area article aside base basefont bgsound blockquote body
    br button caption center col colgroup dd details dir div dl dt embed fieldset figcaption
    figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img
    input keygen li link listing main marquee menu meta nav noembed noframes noscript object ol p
    param plaintext pre script search section select source style summary table tbody td template
    textarea tfoot th thead title tr track ul wbr xmp""".split())

FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: End tags that close their element, and everything in it, if it is in scope.
BLOCK_END = frozenset("""address applet article aside blockquote button center dd details dialog dir
    div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header hgroup li listing main
    marquee menu nav object ol p pre search section summary ul""".split())

SCOPE = frozenset("#document applet caption html table td th marquee object template".split())
TABLE_SCOPE = frozenset("#document html table template".split())

CELLS, SECTIONS = frozenset(("td", "th")), frozenset(("tbody", "tfoot", "thead"))
TABLE_TAGS = CELLS | SECTIONS | {"caption", "col", "colgroup", "tr"}
#: Elements that hold rows or cells; anything else written in them moves in front of the table.
TABLE_PARTS = SECTIONS | {"table", "tr"}
#: Formatting does not reach into or out of these.
CLOSED_OFF = CELLS | {"applet", "caption", "marquee", "object", "template"}
#: Elements that may stand in a table as written.
ALLOWED_IN_TABLE = frozenset("form script style template".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Tags that a select list keeps, and those that end it.
IN_SELECT, ENDS_SELECT = frozenset("hr optgroup option script template".split()), frozenset("input keygen select textarea".split())


class Element:
    """An element; ``start``/``end`` bound its descendants in ``doc.elements`` (document order)."""

    __slots__ = ("tag", "attrs", "children", "parent", "doc", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str], doc=None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None
        self.doc = doc
        self.start = 0
        self.end = 0

    def text(self) -> str:
        """Concatenated descendant text, untrimmed (DOM ``textContent``)."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        return iter(self.doc.elements[self.start + 1:self.end])


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, self)
        self.elements: list[Element] = []
        self.by_tag: dict[str, list[Element]] = {}
        self.stack = [self.root]
        self.active: list[Element | None] = []      # open formatting elements; None where an element closes them off
        self.form: Element | None = None
        self.standard = False                       # whether the page declares a document type
        self.selects = False                        # whether the page has a select list so far
        self.skip_feed = False                      # a line feed right after <pre> does not count

    # ------------------------------------------------------------ the stack

    def _find(self, tags, barrier=SCOPE) -> int:
        """Place of the nearest open element among ``tags`` with no barrier in between, else 0."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                return i
            if self.stack[i].tag in barrier:
                return 0
        return 0

    def _close(self, index: int) -> None:
        """Close the open element at ``index`` and everything in it; 0 closes nothing."""
        if index:
            for el in self.stack[index:]:
                if el.tag in CLOSED_OFF:
                    while self.active and self.active.pop() is not None:
                        pass
            del self.stack[index:]

    def _close_p(self) -> None:
        self._close(self._find(("p",), SCOPE | {"button"}))

    # ------------------------------------------------------------- the tree

    def _put(self, node, parent: Element, moved: bool = True) -> None:
        """Add a node to ``parent``, or in front of the table if ``parent`` may not hold it."""
        siblings, at = parent.children, None
        if moved and parent.tag in TABLE_PARTS:
            i = self._find(("table",), ("template",))
            table = self.stack[i]
            parent = table.parent or self.stack[i - 1] if i else self.root
            siblings = parent.children
            at = siblings.index(table) if table in siblings else None
        at = len(siblings) if at is None else at
        if isinstance(node, str):
            if at and isinstance(siblings[at - 1], str):
                siblings[at - 1] += node
                return
        else:
            node.parent = parent
        siblings.insert(at, node)

    def _open(self, tag: str, attrs: dict[str, str] | None = None, moved: bool = True) -> Element:
        element = Element(tag, attrs or {}, self)
        self._put(element, self.stack[-1], moved)
        if tag not in VOID:
            self.stack.append(element)
        return element

    def _resume(self) -> None:
        """Open again the formatting elements that were closed with a block around them."""
        if not self.active or self.active[-1] is None or self.active[-1] in self.stack:
            return
        start = len(self.active)
        while start and self.active[start - 1] is not None and self.active[start - 1] not in self.stack:
            start -= 1
        for i in range(start, len(self.active)):
            self.active[i] = self._open(self.active[i].tag, self.active[i].attrs)

    def _format(self, element: Element) -> None:
        """Note an open formatting element; of equal ones, the last three count."""
        since = len(self.active) - next((k for k, e in enumerate(reversed(self.active)) if e is None), len(self.active))
        same = [e for e in self.active[since:] if e.tag == element.tag and e.attrs == element.attrs]
        if len(same) >= 3:
            self.active.remove(same[0])
        self.active.append(element)

    def _formatting(self, tag: str) -> Element | None:
        for element in reversed(self.active):
            if element is None or element.tag == tag:
                return element
        return None

    def _adopt(self, tag: str) -> None:
        """End a formatting element that may overlap blocks: each block in it gets its own copy."""
        if self.stack[-1].tag == tag and self.stack[-1] not in self.active:
            self._close(len(self.stack) - 1)
            return
        for _ in range(8):
            ended = self._formatting(tag)
            if ended is None:
                self._end_other(tag)
                return
            if ended not in self.stack:
                self.active.remove(ended)
                return
            top = self.stack.index(ended)
            if any(e.tag in SCOPE for e in self.stack[top + 1:]):
                return
            block = next((e for e in self.stack[top + 1:] if e.tag in SPECIAL), None)
            if block is None:
                self._close(top)
                self.active.remove(ended)
                return
            mark, last, at, steps = self.active.index(ended), block, self.stack.index(block), 0
            while (at := at - 1) > top:
                node, steps = self.stack[at], steps + 1
                if node in self.active and steps > 3:
                    mark -= self.active.index(node) < mark
                    self.active.remove(node)
                if node not in self.active:
                    del self.stack[at]
                    continue
                copy = Element(node.tag, node.attrs, self)
                self.active[self.active.index(node)] = self.stack[at] = copy
                if last is block:
                    mark = self.active.index(copy) + 1
                self._move(last, copy)
                last = copy
            self._move(last, self.stack[top - 1])
            copy = Element(ended.tag, ended.attrs, self)
            copy.children, block.children = block.children, []
            for child in copy.children:
                if not isinstance(child, str):
                    child.parent = copy
            self._put(copy, block, moved=False)
            mark -= self.active.index(ended) < mark
            self.active.remove(ended)
            self.active.insert(mark, copy)
            self.stack.remove(ended)
            self.stack.insert(self.stack.index(block) + 1, copy)

    def _move(self, node: Element, parent: Element) -> None:
        if node.parent is not None:
            node.parent.children.remove(node)
        self._put(node, parent)

    # --------------------------------------------------------------- tables

    def _table_start(self, tag: str, attrs: dict[str, str]) -> None:
        """Open a part of a table, with the parts around it that the page leaves out."""
        while True:
            i = self._find(TABLE_TAGS | {"table"}, ("template", "select"))
            at = self.stack[i].tag
            if not i:
                return
            if at in CELLS or at == "caption":
                self._close(i)
                continue
            self._close(i + 1 if i + 1 < len(self.stack) else 0)
            holds = {"tr": CELLS, "colgroup": {"col"}, "table": SECTIONS | {"caption", "colgroup"}}.get(at, {"tr"})
            if tag in holds:
                self._open(tag, attrs, moved=False)
                if tag in CLOSED_OFF:
                    self.active.append(None)
                return
            if at == "table":
                self._open("colgroup" if tag == "col" else "tbody", moved=False)
            elif at in SECTIONS and tag in CELLS:
                self._open("tr", moved=False)
            else:
                self._close(i)

    # --------------------------------------------------------------- tokens

    def handle_decl(self, decl):
        self.standard = self.standard or decl.lower().startswith("doctype")

    def handle_starttag(self, tag, attrs):
        self.skip_feed = False
        attrs = {k: v or "" for k, v in reversed(attrs)}         # of repeated attributes the first counts
        if self.selects and (select := self._find(("select",))):
            if tag in ENDS_SELECT:
                self._close(select)
                if tag == "select":
                    return
            elif tag not in IN_SELECT:
                return
        if tag in ("html", "head", "body"):
            if tag not in self.by_tag:
                self.by_tag[tag] = []
                self._close(self._find(("head",)))
                self._open(tag, attrs)
            return
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.stack) - 1)
        if tag in TABLE_TAGS:
            self._table_start(tag, attrs)
            return
        in_table = self.stack[-1].tag in TABLE_PARTS
        if in_table and tag == "table":
            self._close(self._find(("table",), ()))
            in_table = self.stack[-1].tag in TABLE_PARTS
        if in_table and (tag in ALLOWED_IN_TABLE or tag == "input" and attrs.get("type", "").lower() == "hidden"):
            if tag != "form":
                self._open(tag, attrs, moved=False)
            elif self.form is None:
                self.form = self._open(tag, attrs, moved=False)
                self.stack.pop()
            return
        if tag == "form" and self.form is not None:
            return
        if tag == "li":
            self._close(self._find(("li",), SPECIAL - {"address", "div", "p"}))
        elif tag in ("dd", "dt"):
            self._close(self._find(("dd", "dt"), SPECIAL - {"address", "div", "p"}))
        elif tag == "button":
            self._close(self._find(("button",)))
        elif tag in ("option", "optgroup") and self.stack[-1].tag == "option":
            self._close(len(self.stack) - 1)
        elif tag == "a" and (old := self._formatting("a")) is not None:
            self._adopt("a")
            for held in (self.active, self.stack):
                if old in held:
                    held.remove(old)
        elif tag == "nobr" and self._find(("nobr",)):
            self._adopt("nobr")
        if tag in CLOSES_P and (tag != "table" or self.standard):
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._close(len(self.stack) - 1)
        if tag == "optgroup" and self.stack[-1].tag == "optgroup":
            self._close(len(self.stack) - 1)
        if tag not in CLOSES_P and tag not in IN_HEAD and tag not in ("param", "source", "track", "textarea"):
            self._resume()
        element = self._open(tag, attrs)
        if tag in FORMATTING:
            self._format(element)
        elif tag in CLOSED_OFF:
            self.active.append(None)
        elif tag == "form":
            self.form = element
        self.selects = self.selects or tag == "select"
        self.skip_feed = tag in ("pre", "listing", "textarea")

    def handle_startendtag(self, tag, attrs):
        # A closing slash counts in drawings and formulas only.
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag and self._find(("svg", "math")):
            self._close(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self.skip_feed = False
        if tag in ("html", "body") or tag in VOID and tag != "br":
            return
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "table" or tag in TABLE_TAGS:
            self._close(self._find((tag,), TABLE_SCOPE))
        elif tag == "form":
            ended, self.form = self.form, None
            if ended in self.stack and not any(e.tag in SCOPE for e in self.stack[self.stack.index(ended) + 1:]):
                while self.stack[-1].tag in ("dd", "dt", "li", "optgroup", "option", "p"):
                    self._close(len(self.stack) - 1)
                self.stack.remove(ended)
        elif tag == "p" and not self._find(("p",), SCOPE | {"button"}):
            self._open("p")
            self._close(len(self.stack) - 1)
        elif tag in BLOCK_END:
            barrier = SCOPE | ({"ol", "ul"} if tag == "li" else {"button"} if tag == "p" else set())
            self._close(self._find(HEADINGS if tag in HEADINGS else (tag,), barrier - {tag}))
        elif tag in FORMATTING:
            self._adopt(tag)
        else:
            self._end_other(tag)

    def _end_other(self, tag: str) -> None:
        self._close(self._find((tag,), SPECIAL))

    def handle_data(self, data):
        if self.cdata_elem in ("title", "textarea"):
            data = unescape(data)
        if self.skip_feed and data.startswith("\n"):
            data = data[1:]
        self.skip_feed = False
        if not data:
            return
        if self.cdata_elem is None and not data.isspace():
            if self.stack[-1].tag == "head":
                self._close(len(self.stack) - 1)
            self._resume()
        self._put(data, self.stack[-1], moved=not data.isspace())

    def finish(self) -> None:
        """Take in unfinished text, and number the elements in document order."""
        self.close()
        if self.cdata_elem is not None and self.rawdata:
            self.handle_data(self.rawdata)
        self.by_tag = {}
        todo: list[tuple[Element, bool]] = [(self.root, False)]
        while todo:
            node, done = todo.pop()
            if done:
                node.end = len(self.elements)
                continue
            if node is self.root:
                node.start = -1
            else:
                node.start = len(self.elements)
                self.elements.append(node)
                self.by_tag.setdefault(node.tag, []).append(node)
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children) if not isinstance(child, str))


def parse(html: str | None) -> Element:
    """The document of a page; null and empty pages have no elements."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html)
    builder.finish()
    return builder.root


class Selector:
    """One compound selector: ``tag``, ``.token`` and ``[attr=value]`` parts.

    ``div.a`` matches an element whose class attribute holds the token
    ``a``; ``div[class="a b"]`` matches the whole attribute string.
    """

    __slots__ = ("tag", "tokens", "attrs", "text")

    def __init__(self, spec: str):
        self.tag = None
        self.tokens: list[str] = []
        self.attrs: list[tuple[str, str]] = []
        rest = spec.strip()
        bracket = rest.find("[")
        head, tail = (rest, "") if bracket < 0 else (rest[:bracket], rest[bracket:])
        parts = head.split(".")
        self.tag = parts[0] or None
        self.tokens = [p for p in parts[1:] if p]
        while tail:
            end = tail.index("]")
            name, _, value = tail[1:end].partition("=")
            self.attrs.append((name.strip(), value.strip().strip('"')))
            tail = tail[end + 1:]
        self.text = spec

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.tokens:
            have = el.attrs.get("class", "").split()
            if any(t not in have for t in self.tokens):
                return False
        for name, value in self.attrs:
            if el.attrs.get(name) != value:
                return False
        return True


def _candidates(scope: Element, selector: Selector):
    """Descendants of ``scope`` that can match: those with the selector's tag, if it has one."""
    if selector.tag is None:
        return scope.iter()
    same = scope.doc.by_tag.get(selector.tag, [])
    lo = bisect_right(same, scope.start, key=lambda el: el.start)
    return (el for el in same[lo:] if el.start < scope.end) if lo < len(same) else iter(())


def find_all(scope: Element, selector: Selector) -> list[Element]:
    return [el for el in _candidates(scope, selector) if selector.matches(el)]


def find(scope: Element, selector: Selector) -> Element | None:
    for el in _candidates(scope, selector):
        if selector.matches(el):
            return el
    return None


def find_chain(scope: Element | None, chain: list[Selector]) -> Element | None:
    """First match of each selector inside the previous one's first match."""
    for selector in chain:
        if scope is None:
            return None
        scope = find(scope, selector)
    return scope


def chain(spec: str) -> list[Selector]:
    """``"div.a div.b"`` -> a scoped chain; each step looks inside the previous match."""
    out, buf, depth = [], "", 0
    for ch in spec:
        if ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        if ch == " " and depth == 0:
            if buf:
                out.append(Selector(buf))
            buf = ""
        else:
            buf += ch
    if buf:
        out.append(Selector(buf))
    return out
