"""Main text of web pages, found where most pages of a host have it.

Each page's containers are scored by the text they hold outside menus, adverts
and other surroundings, and the page votes for the path of its best one. Paths are
made of tags and classes without digits, so they are alike on all pages of a
template. Votes are counted per host, and every page is then read again at its
host's winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.session import materialize

CONTAINERS = frozenset("body div section article main td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote center dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: Elements that are never part of the main text, whatever they hold.
LEFT_OUT = frozenset(
    "nav footer aside menu dialog script style noscript template iframe object svg canvas button select textarea"
    " title head".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of these kinds, unless one of the others stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in a class, id or role that mark an element as surroundings.
SURROUNDINGS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright crumbs disqus footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice notices pagination popup promo promoted promotion reactions recommended related replies"
    " respond responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
    " kommentar kommentare commentaire commentaires comentario comentarios werbung anzeige anzeigen publicite publicidad".split()
)
#: Words that say what form an element has. Within an article, a name of other words beside those above is a topic:
#: ``related-posts`` is surroundings there, ``related-work`` isn't.
LAYOUT = frozenset(
    "area articles bar block body box button buttons card cards container content count form group icon icons inner item items"
    " label links list main module more outer panel post posts row section slot stories story text this thread title unit user"
    " users wrap wrapper".split()
)
#: A class or id of these words only is a site's header, as the element of that name is.
SITE_HEADER = frozenset("header site page top main global".split())
#: First words of classes that tell what a page has, not what an element is.
TELLS = frozenset("has no with without is not".split())
#: A container is a page's best if it is the innermost one that holds this share of the page's own text.
MOST = 2 / 3

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Container:
    path: str
    parent: int
    own: int = 0
    headline: bool = False


@dataclass
class Marked:
    """An element whose class, id or role names surroundings."""

    parent: int
    only: bool  # Its names have no other words.
    chars: int = 0


@dataclass
class Core:
    """An article or main element, and the marked element it stands in."""

    tag: str
    marked: int
    chars: int = 0


def read_page(html: str) -> tuple[list[Container], list[tuple[int, str]]]:
    """The containers of a page, and its blocks of text with the container each stands in.

    Surroundings are left out, but not an element that is only named like them and
    holds the main text. Tolerates unclosed and misplaced tags. White space in a
    block becomes one space, and character references are decoded.
    """
    containers, blocks, marked, cores = _read(html, frozenset())
    if wrappers := _wrappers(marked, cores):
        containers, blocks, _, _ = _read(html, wrappers)
    return containers, blocks


def _wrappers(marked: list[Marked], cores: list[Core]) -> frozenset[int]:
    """The marked elements that hold the page's article or main element or, on pages without, most of its text."""

    def above(i: int) -> list[int]:
        found = []
        while i:
            found.append(i)
            i = marked[i].parent
        return found

    if any(core.chars and not core.marked for core in cores):
        return frozenset()
    # Readers' comments can be articles too, so an article has to outweigh the text outside.
    held = [
        core for core in cores if core.chars and (
            core.tag == "main" or core.chars > marked[0].chars and not any(marked[i].only for i in above(core.marked)))
    ]
    if held:
        return frozenset(above(max(held, key=lambda core: (core.tag == "main", core.chars)).marked))
    total = [m.chars for m in marked]
    for i in range(len(marked) - 1, 0, -1):
        total[marked[i].parent] += total[i]
    return frozenset(
        i for i in range(1, len(marked)) if total[i] and total[i] >= (1 if marked[i].only else MOST) * total[0]
    )


def _read(html: str, wrappers: frozenset[int]) -> tuple[list[Container], list[tuple[int, str]], list[Marked], list[Core]]:
    """Reads a page without its surroundings; marked elements whose numbers are in ``wrappers`` are none."""
    containers, blocks = [Container("", -1)], []
    marked, cores = [Marked(-1, False)], []
    # Tag, container, left out, marked element (none where nothing counts), article or main element.
    stack: list[tuple[str, int, bool, int | None, int | None]] = [("", 0, False, 0, None)]
    words: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(words).split()):
            blocks.append((stack[-1][1], text))
            containers[stack[-1][1]].own += max(0, len(text) - linked)
            containers[stack[-1][1]].headline |= stack[-1][0] == "h1"
        words.clear()
        linked = 0

    def close(tags: set[str], until: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                flush()
                del stack[depth:]
                return
            if stack[depth][0] in until:
                return

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        _, _, out, mark, core = stack[-1]
        if mark is not None and (chars := 0 if in_link else len(text.strip())):
            marked[mark].chars += chars
            if core is not None and cores[core].marked == mark:
                cores[core].chars += chars
        if text and not out:
            words.append(unescape(text))
            linked += len(text) if in_link else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS and tag not in LEFT_OUT:
            continue
        if closing:
            close({tag}, set())
            continue
        if tag in BLOCKS:
            flush()
            close({"p"}, CONTAINERS)
            if tag in CLOSES:
                close(*CLOSES[tag])
        if tag in VOID:
            continue
        _, _, out, mark, core = stack[-1]
        inside = any(entry[0] in ("article", "main") for entry in stack)
        if tag in LEFT_OUT or tag == "header" and not inside:
            out, mark = True, None
        elif mark is not None and (names := _surroundings(tag, attributes, inside)):
            marked.append(Marked(mark, names == "only"))
            mark = len(marked) - 1
            out = out or mark not in wrappers
        if tag in ("article", "main") and mark is not None and core is None:
            cores.append(Core(tag, mark))
            core = len(cores) - 1
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        parent = stack[-1][1]
        if tag in CONTAINERS and not out:
            containers.append(Container(f"{containers[parent].path}>{_name(tag, attributes)}", parent))
            parent = len(containers) - 1
        stack.append((tag, parent, out, mark, core))
    flush()
    return containers, blocks, marked, cores


def _surroundings(tag: str, attributes: str, inside: bool) -> str | None:
    """Whether a class, id or role names surroundings: ``only`` them, or ``also`` something else.

    ``inside`` tells whether the element stands in an article or main element. A form
    is surroundings unless it holds the page's text, as it does where one form is
    put around all of a page.
    """
    if tag == "form":
        return "also"
    if tag in ("html", "body", "main", "header") or not attributes:
        return None
    found = None
    for _, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            parts = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            if not parts or parts[0] in TELLS:
                continue
            if tag == "article":
                # Only articles within an article can be surroundings, such as its readers' comments.
                if inside and SURROUNDINGS.issuperset(parts):
                    return "only"
            elif not SURROUNDINGS.isdisjoint([*parts, "".join(parts)]) or (not inside and "header" in parts and SITE_HEADER.issuperset(parts)):
                if SURROUNDINGS.issuperset(parts):
                    return "only"
                if not inside or (SURROUNDINGS | LAYOUT).issuperset(parts):
                    found = "also"
    return found


def _name(tag: str, attributes: str) -> str:
    """A tag with its classes, without digits and in order."""
    classes = [v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes) if k.lower() == "class"]
    return ".".join([tag, *sorted({re.sub(r"\d+", "", c) for c in " ".join(classes).split()} - {""})])


def totals(containers: list[Container]) -> list[int]:
    """The text outside links in each container and all below it."""
    total = [c.own for c in containers]
    for i in range(len(containers) - 1, 0, -1):
        total[containers[i].parent] += total[i]
    return total


def widened(containers: list[Container], total: list[int], i: int) -> int:
    """The outermost container around ``i`` that adds text to it; an article or main element is whole by itself.

    Anything may stand beside a container right below the body, so the body is
    taken only if it has text of its own.
    """
    best = above = i
    while above > 0:
        tag = containers[above].path.rpartition(">")[2].partition(".")[0]
        if tag in ("article", "main"):
            return above
        if containers[above].own if tag == "body" else total[above] > total[best]:
            best = above
        above = containers[above].parent
    return best


def best_container(containers: list[Container]) -> int:
    """The innermost container with most of the page's text outside links, or the article around it.

    Without an article, it is the element for main content around it, or else the
    one below the body that also holds its headline.
    """
    total, best = totals(containers), 0
    for i in range(1, len(containers)):
        if total[i] and total[i] >= MOST * total[0]:
            best = i
    above, around = best, {}
    while above >= 0:
        tag = containers[above].path.rpartition(">")[2].partition(".")[0]
        if tag in ("article", "main"):
            around[tag] = above
        elif containers[above].headline and tag not in ("", "body"):
            around["headline"] = above
        above = containers[above].parent
    return around.get("article", around.get("main", around.get("headline", best)))


def text_at(containers: list[Container], blocks: list[tuple[int, str]], path: str | None) -> str:
    """The blocks below ``path``, joined by line breaks; on a page without that path, those of its best container.

    Containers around it that hold more of the text are taken whole.
    """
    inside = [c.path == path for c in containers]
    if not any(inside):
        inside[best_container(containers)] = True
    total = totals(containers)
    for i in [i for i, found in enumerate(inside) if found]:
        inside[widened(containers, total, i)] = True
    for i, c in enumerate(containers):
        inside[i] = inside[i] or (c.parent >= 0 and inside[c.parent])
    return "\n".join(text for container, text in blocks if inside[container])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path that most pages of each host in ``pages(host, html)`` vote for.

    Votes are counted before they are brought together, so a large host is no
    burden. Pages without text do not vote; ties go to the first path in order.
    """

    @F.pandas_udf("string")
    def vote(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            found = [read_page(html or "") for html in batch]
            yield pd.Series([c[best_container(c)].path if blocks else None for c, blocks in found], dtype=object)

    votes = pages.select("host", vote("html").alias("path")).where("path is not null").groupBy("host", "path").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return votes.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page: its main text, and the number of characters of that.

    A null or empty page, or one of surroundings only, has an empty text. Pages
    without a host are one group of their own. Repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.col(html_col).alias("html"))
    paths = materialize(winning_paths(rows), "host-paths")

    @F.pandas_udf("string")
    def extract(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, wins in parts:
            yield pd.Series([text_at(*read_page(h or ""), p) for h, p in zip(htmls, wins)], dtype=object)

    return (
        rows.join(paths, "host", "left").select("page_id", "url", extract("html", "path").alias("text"))
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    )
