"""Web pages as sequences of text blocks with the path of tags that leads to each.

A block is a run of text that no block-level tag interrupts. Tags are read as they stand: missing end
tags, stray end tags and text without any tag are all taken as browsers do, roughly.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from zlib import crc32

#: Comments, elements whose content isn't text of the page, tags, and declarations.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|template|textarea|iframe|object|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^'">]++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<attrs2>[^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group, unless one of ``HOLDS`` lies between.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDS = frozenset("ul ol dl table div section article aside main nav header footer form blockquote td th li dd select body".split())
PATH_SIZE = 1024
WORD_SIZE = 512
KEPT_PATHS = 50_000


class Path:
    """An element with all that it lies in, and hashed features of their tags and names."""

    __slots__ = ("parent", "tag", "features", "children", "number")

    def __init__(self, parent: Path | None, tag: str, attrs: str, number: int):
        self.parent, self.tag, self.number, self.children = parent, tag, number, {}
        names = {p.lower() for found in NAMES.findall(attrs) for p in NAME_PART.findall("".join(found))} if attrs else set()
        own = {tag, *(f".{n}" for n in names)}
        self.features = (parent.features if parent else frozenset()) | {crc32(x.encode()) % PATH_SIZE for x in own}

    def nearest(self) -> frozenset[int]:
        """The features with the element itself told apart from what it lies in."""
        return self.features | {crc32(f"in {self.tag}".encode()) % PATH_SIZE}


@dataclass(slots=True)
class Block:
    text: str
    path: Path
    linked: int


class Reader:
    """Cuts pages into blocks. Paths are shared between pages, since most pages repeat a few."""

    def __init__(self) -> None:
        self.paths: list[Path] = [Path(None, "", "", 0)]

    def _inside(self, at: Path, tag: str, attrs: str) -> Path:
        child = at.children.get((tag, attrs))
        if child is None:
            child = at.children[tag, attrs] = Path(at, tag, attrs, len(self.paths))
            self.paths.append(child)
        return child

    def blocks(self, page: str) -> list[Block]:
        """All blocks with text, in page order."""
        out: list[Block] = []
        at = self.paths[0]
        text: list[str] = []
        linked = links = 0

        def flush() -> None:
            nonlocal text, linked
            if text:
                joined = " ".join("".join(text).split())
                if joined:
                    out.append(Block(joined, at, min(linked, len(joined))))
                text, linked = [], 0

        def add(run: str) -> None:
            nonlocal linked
            run = html.unescape(run) if "&" in run else run
            text.append(run)
            if links:
                linked += len(run)

        place = 0
        for token in TOKEN.finditer(page):
            if token.start() > place:
                add(page[place : token.start()])
            place = token.end()
            tag = token["tag"] or token["tag2"]
            if not tag:
                continue
            tag = tag.lower()
            ends = token["end"] or token["end2"]
            if tag == "br":
                text.append(" ")
            elif tag in INLINE:
                if tag == "a":
                    links = 0 if ends else 1
            elif ends:
                flush()
                links = 0
                up = at
                while up.parent and up.tag != tag:
                    up = up.parent
                at = up.parent or at
            else:
                flush()
                links = 0
                if tag in ENDS or at.tag == "p":
                    up, closes = at, ENDS.get(tag, "p").split()
                    while up.parent and up.tag not in closes and up.tag not in HOLDS:
                        up = up.parent
                    if up.tag in closes:
                        at = up.parent
                if tag not in VOID:
                    at = self._inside(at, tag, token["attrs"] or token["attrs2"] or "")
        if place < len(page):
            add(page[place:])
        flush()
        return out

    def forget(self) -> None:
        """Drop the paths once there are many; call it between pages whose blocks are no longer needed."""
        if len(self.paths) > KEPT_PATHS:
            self.__init__()
