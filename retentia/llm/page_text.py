"""The main text of web pages, found by the ratios of their tag paths.

Every piece of text has a path of tags from the root to it. The text of an article sits under few
paths that hold much text and punctuation each; menus and notices sit under many short pieces. Per
path, the mean text length is weighted by the mean number of punctuation marks; the values are
smoothed along the page, and what exceeds a share of the highest one marks the elements that hold
the article. Everything readable in those elements is returned, headings included. Elements whose tag,
class, id or role says that they are something else (menus, adverts, comments ...) aren't read, unless
they are wrapped around the article itself, as forms and layout elements of whole pages are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

# Tags whose content isn't part of an article.
SKIPPED = set("""aside button canvas dialog embed fieldset footer form frame head iframe input label map menu nav
    noscript object option select svg template""".split())
# Of these, the ones that are also wrapped around whole pages.
WRAPPERS = {"fieldset", "form"}
# Tags whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that shape text within a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id or role that mark other parts of a page.
OTHER_PARTS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|
    disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo\w*|related|replies|share|
    sharing|sidebar|site-header|page-header|social|sponsor\w*|subscribe|taboola|toolbar|widget)(?:$|[\s_-])""", re.X | re.I)
# Words in names that say what stands beside an element: with-sidebar, no-comments.
BESIDE = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S+", re.I)
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)

_TOKEN = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？…]")

THRESHOLD = 0.2       # of the highest smoothed value
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _without_other_parts(blocks: list[tuple], doubtful: set[int]) -> list[tuple]:
    """The blocks outside of ``doubtful`` elements, or in those that are wrapped around the article.

    Such an element holds the article or main element with most of the page's running text, or three
    quarters of that text if no article or main element has text outside of it.
    """
    held, marked, total = dict.fromkeys(doubtful, 0), dict.fromkeys(doubtful, 0), 0
    other: set[int] = set()
    for path, elements, text in blocks:
        if path[-1] in HEADINGS:
            continue
        article = max((e for name, e in zip(path, elements) if name in ("article", "main")), default=0)
        around = doubtful.intersection(elements)
        if article and len(other) < len(doubtful):
            other |= doubtful - around
        if _PUNCTUATION.search(text):
            total += len(text)
            for e in around:
                held[e] += len(text)
                marked[e] += len(text) if e < article else 0
    other = {e for e in doubtful if 2 * marked[e] <= total and (e in other or 4 * held[e] <= 3 * total)}
    return [x for x in blocks if other.isdisjoint(x[1])]


def text_blocks(html: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """(tag path, the elements on it by number, text) of each block outside of other parts of the page."""
    out, stack, skipping = [], [("", 0)], 0      # skipping: depth of the element that isn't read
    doubtful: set[int] = set()                   # elements that are another part or a wrapper
    words: list[str] = []
    path: tuple | None = None
    at = number = 0

    def close() -> None:
        nonlocal path
        text = " ".join(unescape("".join(words)).split())
        if text and path is not None:
            out.append((tuple(x for x, _ in path), tuple(x for _, x in path), text))
        words.clear()
        path = None

    def read(text: str) -> None:
        nonlocal path
        if text and not skipping:
            if path is None and not text.isspace():
                path = tuple(x for x in stack if x[0] not in INLINE)
            words.append(text)

    while True:
        found = _TOKEN.search(html, at)
        read(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name, ending = found[2].lower(), bool(found[1])
        if name == "br":
            read(" ")
        if name not in INLINE:
            close()
        if ending:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if name in INLINE and stack[k][0] not in INLINE:
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            if name not in INLINE:
                closes = CLOSED_BY.get(name, set()) | {"p"}
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in closes:
                        del stack[k:]
                        break
                    if stack[k][0] not in INLINE:
                        break
            number += 1
            stack.append((name, number))
            said = BESIDE.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])))
            if not skipping and name not in ("html", "body", "main", "article") and (name in SKIPPED or said and OTHER_PARTS.search(said)):
                if name in SKIPPED - WRAPPERS or READERS.search(said):
                    skipping = len(stack)
                else:
                    doubtful.add(number)
        if skipping and len(stack) < skipping:
            skipping = 0
    close()
    return _without_other_parts(out, doubtful) if doubtful else out


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line breaks between them; empty if there are none.

    White space within a block is one space. Character references are decoded.
    """
    blocks = text_blocks(html) if html else []
    if not blocks:
        return ""
    sums: dict[tuple, list[int]] = {}
    for path, _, text in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += len(text)
        s[2] += len(_PUNCTUATION.findall(text))
    ratio = {path: length / n * (1 + marks / n) for path, (n, length, marks) in sums.items()}
    raw = [ratio[path] for path, _, _ in blocks]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip([raw[0], *raw], raw, [*raw[1:], raw[-1]])]
    least = THRESHOLD * max(smooth)
    chosen = [k for k, x in enumerate(smooth) if x >= least and blocks[k][0][-1] not in HEADINGS] or range(len(blocks))

    # the innermost element that holds most of the chosen text
    held: dict[int, int] = {}
    depth: dict[int, int] = {}
    for k in chosen:
        inner = blocks[k][1] if blocks[k][0][-1] in ("", "body", "article", "main", "div", "section") else blocks[k][1][:-1]
        for level, element in enumerate(inner):
            held[element] = held.get(element, 0) + len(blocks[k][2])
            depth[element] = level
    home = max((e for e in held if 2 * held[e] > held[0]), key=depth.__getitem__)
    for path, elements, _ in blocks:   # an article or main element around it is the whole article
        if home in elements:
            outer = [e for name, e in zip(path, elements) if name in ("article", "main") and e <= home]
            break
    if outer:
        return "\n\n".join(text for _, elements, text in blocks if outer[-1] in elements)

    # without one, the article may go on outside: in the elements around other text of its kind
    homes, single = {home}, set()
    for k in chosen:
        path, elements, _ = blocks[k]
        if raw[k] >= least and home not in elements:
            level = len(path) - (1 if path[-1] in ("div", "section") else 2)
            if level > 0 and path[level] not in ("html", "body"):
                homes.add(elements[level])
            else:
                single.add(k)
    kept = [k in single or not homes.isdisjoint(elements) for k, (_, elements, _) in enumerate(blocks)]
    for k in range(len(blocks) - 2, -1, -1):   # a heading belongs to what follows it
        kept[k] = kept[k] or kept[k + 1] and blocks[k][0][-1] in HEADINGS
    return "\n\n".join(text for (_, _, text), keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, text and n_chars (its characters) for every row of ``pages``.

    Null, empty and textless pages give an empty text. Pages cut off in the middle are read as far as
    they go. Repeated rows are read each. Other columns are neither read nor returned.
    """
    source = pages.select(F.col(html_col).cast("string").alias("_html"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    names = schema.names

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                texts = [main_text(x.as_py()) for x in part.column(0)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=names)

    return source.mapInArrow(extract, schema)
