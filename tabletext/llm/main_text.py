"""The article of a web page, without the menus, adverts and forms around it.

A page's text is judged by its tag paths: all paragraphs of an article lie under
the same path, and hold long text with punctuation, unlike a menu's entries.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.stored import judged_once, with_package
from tabletext.sources.tables import table_path

KEPT_SHARE = 0.25  # of the strongest path's score
STEP = 0.8  # what is left of a score one element up or down
ARTICLE_EDGE = 0.1  # the same at the border of an article

# Elements that begin a block of text of their own.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no part of an article.
APART = set("""aside audio button canvas datalist dialog footer head iframe map math menu nav noscript object option select
    svg template video""".split())
# Words in an element's class, id or role that say the same.
APART_WORDS = set("""ad ads advert advertisement advertising adverts alert alerts banner breadcrumb breadcrumbs comment
    commentlist comments consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead
    menu menubar modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo
    promoted promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription teaser toolbar topbar widget widgets""".split())
ARTICLE_WORDS = set("article body content entry main post story text".split())
# An open element that the start of another one ends, and the elements beyond which it stays open.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|textarea|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<more>(?:[^<>"']++|"[^"]*"|'[^']*')*+(?=[<>]|\Z)|[^<>]*)>? | <[!?/][^<>]*>?""",
                     re.X | re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WITH_OTHERS = re.compile(r"\b(?:has|with|no|without)[-_]\S*", re.I)  # "has-sidebar" is not the sidebar
_WORDS = re.compile("[A-Za-z]+")
_HUMPS = re.compile("[A-Z]?[a-z]+|[A-Z]+")  # the words of "navBar"
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？؟،।]")


class Path:
    """All elements of a page that lie under the same tags, and the text directly in them."""

    def __init__(self, parent: Path | None, tag: str, names: str, hidden: bool = False):
        names = _WITH_OTHERS.sub("", names)
        words = {word.lower() for pattern in (_WORDS, _HUMPS) for word in pattern.findall(names)}
        inside = parent is not None and parent.inside
        edge = tag in ("article", "main") or not inside and tag in ("div", "section", "td") and bool(words & ARTICLE_WORDS)
        self.parent, self.tag, self.below = parent, tag, {}
        self.inside = inside or edge
        self.step = ARTICLE_EDGE if edge and not inside else STEP
        self.form = (tag == "form" or parent is not None and parent.form) and not edge
        own = tag in APART or hidden or tag not in ("html", "body", "main") and bool(words & APART_WORDS)
        # The header of a page is not part of its article, but an article's own header is.
        own |= not inside and (tag == "header" or "header" in words)
        self.apart = own or parent is not None and parent.apart
        self.blocks = self.chars = self.linked = self.marks = 0
        self.score = 0.0

    def child(self, tag: str, attributes: str) -> Path:
        key = tag, attributes
        if key not in self.below:
            names = " ".join(filter(None, (value for found in _NAMES.findall(attributes) for value in found)))
            self.below[key] = Path(self, tag, names, bool(attributes) and bool(_HIDDEN.search(attributes)))
        return self.below[key]


def text_blocks(html: str) -> tuple[list[Path], list[tuple[Path, str]]]:
    """The tag paths of ``html``, outer ones first, and its blocks of text in page order."""
    path = Path(None, "", "")
    open_tags: list[tuple[str, Path]] = []  # each open element and the path around it
    opened: dict[str, int] = {}
    blocks, parts, linked, place = [], [], 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            path.blocks += 1
            path.chars += len(text)
            path.linked += min(linked, len(text))
            path.marks += len(_PUNCTUATION.findall(text))
            blocks.append((path, text))
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        nonlocal path
        if not any(opened.get(tag) for tag in tags):
            return
        for k in range(len(open_tags) - 1, -1, -1):
            if open_tags[k][0] in tags:
                break
            if open_tags[k][0] in within:
                return
        if any(tag in BLOCKS or tag in APART for tag, _ in open_tags[k:]):
            end_block()
        for tag, _ in open_tags[k:]:
            opened[tag] -= 1
        path = open_tags[k][1]
        del open_tags[k:]

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text))
            linked += len(parts[-1].strip()) if opened.get("a") else 0

    for found in _MARKUP.finditer(html):
        read(html[place:found.start()])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            close({tag})
            continue
        if tag in BLOCKS:
            if path.tag == "p":
                close({"p"})
            if tag in ENDED_BY:
                close(*ENDED_BY[tag])
            end_block()
        elif tag == "a":
            close({"a"}, BLOCKS)
        elif tag == "br":
            parts.append(" ")
        elif tag in APART:
            end_block()
        if tag not in EMPTY:
            open_tags.append((tag, path))
            opened[tag] = opened.get(tag, 0) + 1
            if tag in BLOCKS or tag in APART:
                path = path.child(tag, found["more"])
    read(html[place:])
    end_block()
    while path.parent:
        path = path.parent
    paths = [path]
    for path in paths:
        paths.extend(path.below.values())
    return paths, blocks


def main_text(html: str) -> str:
    """The article in ``html``: its blocks of text, one a line.

    Per tag path, the text and the punctuation of an average block are
    multiplied. Scores are smoothed along the tree of paths, so that a heading
    or a short list beside strong paragraphs is kept with them, while the border
    of an article lets little through. Paths with less than :data:`KEPT_SHARE`
    of the highest score are dropped, as are those that are mostly links and
    those marked as no part of an article.
    """
    paths, blocks = text_blocks(html)
    fit = [path for path in paths if not (path.apart or path.form or path.linked * 2 > path.chars)]
    for path in fit:
        if path.blocks:
            path.score = (path.chars - path.linked) * (path.blocks + path.marks) / path.blocks ** 2
    least = KEPT_SHARE * max((path.score for path in fit), default=0)
    for path in reversed(paths[1:]):
        path.parent.score = max(path.parent.score, path.score * path.step)
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * path.step)
    chosen = {id(path) for path in fit if path.score >= least}
    return "\n".join(text for path, text in blocks if id(path) in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` (``html``) with the column ``main_text``
    appended (replacing one of that name); see :func:`main_text`.

    Character references are decoded, and white space inside a block, line
    breaks included, is one space. Markup that is cut off or not closed is read
    as far as it goes. Null and empty pages, and pages without an article, give
    an empty text; repeated rows give equal ones.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html or "") for html in pages.to_pylist()], pa.string())

    return with_package(pages).drop("main_text").withColumn("main_text", judged_once(extract)("html"))


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every row of the ``pages`` table, and its length."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.length("main_text").cast("long").alias("n_chars"))
