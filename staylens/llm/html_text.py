"""Main text of web pages by tag-path ratios.

Every piece of text is filed under its root-to-leaf path of block tags. For
each path, text length and punctuation per piece are summed: article
paragraphs share one path with long, punctuated pieces, while menus and
notices have short ones. Ratios are smoothed with those of the enclosing
paths and fused into one score. Paths that score well show where the article
is; everything in the blocks around them is kept, so that short items, table
cells and captions stay with their paragraphs.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import by_batch, read

# Share of the page's best score that a path needs.
THRESHOLD = 0.15
# Share of the well-scoring text that the article's outermost block holds.
WHOLE = 0.9
# Outside article and main, blocks with more than this share of their text in links are menus.
LINKED = 0.8

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template svg math".split())
# Tags that never hold article text.
ASIDE = frozenset("nav footer aside form button select menu dialog fieldset object audio video canvas head".split())
# Words in class, id or role that mark menus, adverts, notices and comments.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promoted promotion recommended related reply replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Blocks of running text. Of what lies directly in the page's body, only these go with its paragraphs.
TEXT = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption blockquote pre details summary".split()
)
# Those of them that mark what readers wrote, which can be longer than the article.
REPLIES = frozenset("comment comments disqus reply replies respond".split())
# Names that never stand for the layout around an article: what readers wrote, adverts and notices.
FOREIGN = REPLIES | frozenset(
    "ad ads adv advert adverts advertisement advertising consent cookie cookies newsletter notice notification popup promo "
    "promoted promotion signup sponsor sponsored subscribe subscription".split()
)
# Characters a piece in the blocks of running text.
RUNNING = 40
# Such words don't count on these tags.
UNNAMED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
# Share of its score that a path inside a block with such a name keeps.
NAMED = 0.1
# An opening tag that ends an open tag of these names.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "body": ("head",),
}
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[A-Za-z][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")


class _Path:
    """All blocks with the same tags and names from the root down; ``skip`` if their text is never part of an article.

    Sums are pieces, characters outside links, punctuation marks and
    characters: ``own`` of the text directly in these blocks, ``near`` of that
    up to two levels below. ``chosen`` paths score well; ``good`` is their text
    in and below this one. ``names`` are those that mark menus and the like;
    ``share`` is what they leave of the score, here or further up.
    """

    __slots__ = ("tag", "parent", "below", "skip", "article", "names", "share", "marks", "holds", "own", "near", "score", "chosen", "good", "within")

    def __init__(self, tag: str, parent: _Path | None, names: set[str]):
        self.tag, self.parent, self.below = tag, parent, {}
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.names = names & ASIDE_NAMES
        self.share, self.marks, self.holds = 1.0, 0, False
        own_header = tag == "header" and not self.article
        self.skip = bool(parent and parent.skip) or tag in ASIDE or own_header
        self.own, self.near = [0, 0, 0, 0], [0, 0, 0, 0]
        self.score, self.chosen, self.good, self.within = 0.0, False, 0, 0

    def enclosing(self) -> list[_Path]:
        """The two paths around this one, as far as there are any."""
        return [p for p in (self.parent, self.parent and self.parent.parent) if p]


def text_blocks(page: str) -> tuple[list[_Path], list[tuple[_Path, str, int]]]:
    """All paths, each after those around it, and the pieces of visible text outside menus and the like.

    Pieces are in order: path, text, characters in links.
    """
    out: list[tuple[_Path, str, int]] = []
    stack = [_Path("", None, set())]
    paths = stack[:]
    n_open: Counter[str] = Counter()  # of each tag on the stack
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_piece() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not stack[-1].skip:
            out.append((stack[-1], text, linked))
        parts.clear()
        linked = 0

    def close_block() -> str:
        tag = stack.pop().tag
        n_open[tag] -= 1
        return tag

    while at < len(page):
        match = _TAG.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        closing = bool(match[1])
        if tag in RAW:
            if not closing and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        close_piece()
        if tag in VOID:
            continue
        if closing:
            while n_open[tag]:
                if close_block() == tag:
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
            close_block()
            if stack[-1].tag in ENDS.get(tag, ()):
                close_block()
        names = {w for n in _NAMES.finditer(match[3]) for w in re.split(r"[^a-z0-9]+", (n[1] or n[2] or n[3] or "").lower()) if w}
        key = (tag, *sorted(names)[:2], *sorted(names & ASIDE_NAMES))
        path = stack[-1].below.get(key)
        if not path:
            path = stack[-1].below[key] = _Path(tag, stack[-1], names)
            paths.append(path)
        stack.append(path)
        n_open[tag] += 1
    close_piece()
    return paths, out


def _mark_asides(paths: list[_Path]) -> None:
    """Set ``share`` of every path: none for menus and the like beside a marked article.

    A name never counts on a block that holds the page's article, or most of
    its punctuated text. Beside a marked article that takes nearly all of the
    text, more than an advert has, and replies never pass for the article. The
    same holds for replies, adverts and notices wherever a block without a
    name has running text, however long they are.
    """
    for path in reversed(paths):
        path.marks += path.own[2]
        if path.parent:
            path.parent.marks += path.marks
    marked = False
    for tag in ("article", "main"):
        leading = max((p for p in paths if p.tag == tag and not p.names), key=lambda p: p.marks, default=None)
        marked |= leading is not None
        while leading and not leading.holds:
            leading.holds = True
            leading = leading.parent
    plain = {None}  # paths outside blocks with such a name; a layout's name doesn't count on what holds most of the page
    running = False
    for path in paths:
        layout = not path.names & FOREIGN and 2 * path.marks > paths[0].marks
        if path.parent in plain and (not path.names or path.tag in UNNAMED or layout):
            plain.add(path)
            running |= path.own[2] > 0 and path.own[1] >= RUNNING * path.own[0]
    for path in paths:
        rest = paths[0].marks - path.marks
        foreign = running and bool(path.names & FOREIGN)
        most = path.marks > 9 * (rest + 1) and not path.names & REPLIES if marked or foreign else path.marks > rest
        named = bool(path.names) and path.tag not in UNNAMED and not path.holds and not most
        own = 1.0 if not named else 0.0 if foreign or (marked and not path.article) else NAMED
        path.share = min(own, path.parent.share if path.parent else 1.0)


def _mark_containers(paths: list[_Path]) -> None:
    """Set ``within`` of every path: 2 in a block of the article, 1 for running text beside paragraphs in the page's body."""
    for path in reversed(paths):
        if path.parent:
            path.parent.good += path.good
    whole = [p for p in paths if p.below and p.good >= WHOLE * paths[0].good]
    around = {p.parent for p in paths if p.chosen} | set(whole[-1:])
    for path in paths:
        up = path.parent.within if path.parent else 0
        path.within = up if (up == 2 or path.tag in TEXT) and path.share == 1 else 0
        if path in around and path.share == 1:
            path.within = max(path.within, 1 if path.tag in ("", "html", "body") else 2)


def main_text(page: str | None) -> str:
    """Article text of one page, one block a line; empty if there is none."""
    paths, blocks = text_blocks(page or "")
    for path, text, linked in blocks:
        values = (1, max(0, len(text) - linked), len(_PUNCTUATION.findall(text)), len(text))
        for total in (path.own, *[p.near for p in path.enclosing()]):
            for i, v in enumerate(values):
                total[i] += v
    _mark_asides(paths)
    used = [p for p in paths if p.own[0]]
    for path in used:
        around = [path.own, *[p.near for p in path.enclosing()]]
        length = sum(t[1] / t[0] for t in around) / len(around)
        marks = sum(t[2] / t[0] for t in around) / len(around)
        path.score = length * (1 + marks) * (2 if path.article else 1) * path.share
    least = THRESHOLD * max((p.score for p in used), default=0)
    for path in used:
        path.chosen = path.score >= least
        path.good = path.own[1] if path.chosen else 0
    _mark_containers(paths)

    def kept(path: _Path) -> bool:
        menu = not path.article and path.own[3] - path.own[1] > LINKED * path.own[3]
        return path.chosen or (path.within > 0 and not menu)

    return "\n".join(text for path, text, _ in blocks if kept(path))


def _page_batches():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h.as_py()) for h in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )

    return work


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text.

    A null or empty page, and one without article text, gives an empty text.
    Broken markup is read as far as it goes. Repeated rows stay; an empty
    table gives an empty result.
    """
    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return by_batch(pages.select(*columns), _page_batches, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page of a dataset folder, with its length in code points."""
    return extract_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
