"""Reading and stamping XML documents: revise dates and field lists.

In portal metadata documents the revise date lives at
``<root>/dataIdInfo/idCitation/date/reviseDate``, taking the first matching child
at each level.  A document is never rebuilt: the
parser only tells the byte positions of these elements, and the date is written
between them, so everything else stays byte for byte.  These helpers run inside
Arrow-batched pandas functions; Spark distributes the documents.
"""

from __future__ import annotations

import re
from xml.parsers import expat
from xml.sax.saxutils import escape

import pandas as pd

REVISE_PATH = ("dataIdInfo", "idCitation", "date", "reviseDate")
START_TAG = re.compile(rb"""<[^\s/>]+(?:[^"'>]|"[^"]*"|'[^']*')*>""")
DECLARATION = re.compile(r"""\s*<\?xml\s[^>]*\?>""")
ENCODING = re.compile(r"""(\sencoding\s*=\s*)(?:"[^"]*"|'[^']*')""")


class RevisePlaces:
    """Where the elements of the path stand in a document, the root first.

    ``tags`` and ``ends`` hold the byte positions of each element's start and end
    tag, as far as the path exists; ``date`` is the text of the last one up to its
    first child, and ``date_end`` where that text ends."""

    def __init__(self, document: bytes):
        self.tags, self.ends, self.date, self.date_end = [], [], "", None
        self._depth = 0
        self._parser = expat.ParserCreate("utf-8")
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._parser.CharacterDataHandler = self._text
        self._parser.CommentHandler = self._parser.ProcessingInstructionHandler = self._date_stops
        self._parser.Parse(document, True)

    @property
    def _in_date(self) -> bool:
        return len(self.tags) > len(REVISE_PATH) and self.date_end is None

    def _date_stops(self, *_) -> None:
        if self._in_date:
            self.date_end = self._parser.CurrentByteIndex

    def _start(self, name: str, _) -> None:
        self._date_stops()
        level = len(self.tags)
        parent_open = level == self._depth and not self.ends
        if parent_open and (level == 0 or (level <= len(REVISE_PATH) and name == REVISE_PATH[level - 1])):
            self.tags.append(self._parser.CurrentByteIndex)
        self._depth += 1

    def _end(self, _) -> None:
        self._date_stops()
        self._depth -= 1
        # The path's elements close from the last to the root.
        if self._depth == len(self.tags) - len(self.ends) - 1:
            self.ends.append(self._parser.CurrentByteIndex)

    def _text(self, text: str) -> None:
        if self._in_date:
            self.date += text


def _places(document: bytes) -> RevisePlaces | None:
    try:
        return RevisePlaces(document)
    except (expat.ExpatError, ValueError):
        return None


def _declared(text: str) -> str:
    """The document with a declaration that names UTF-8, if it names an encoding."""
    found = DECLARATION.match(text)
    if found is None:
        return '<?xml version="1.0" encoding="UTF-8"?>\n' + text
    declaration = found[0]
    named = ENCODING.search(declaration)
    if named and named[0].split("=")[1].strip(" \"'").lower() != "utf-8":
        declaration = ENCODING.sub(r'\1"UTF-8"', declaration)
    return declaration + text[found.end() :]


def stamp(text: str | None, date_text: str) -> str | None:
    """The document with reviseDate set to ``date_text``, creating missing
    elements as last children; None when the document is null or malformed.

    Text and comments after a child of reviseDate stay.  Names are compared as
    written, so a prefix is part of a name."""
    if text is None:
        return None
    document = _declared(text.removeprefix("﻿")).encode("utf-8", "replace")
    places = _places(document)
    if places is None:
        return None
    have = len(places.tags)  # the root included
    missing = REVISE_PATH[have - 1 :]
    new = escape(date_text)
    for name in reversed(missing):
        new = f"<{name}>{new}</{name}>"
    tag = START_TAG.match(document, places.tags[-1])
    if tag[0].endswith(b"/>"):
        name = re.match(rb"<([^\s/>]+)", tag[0])[1]
        start, end, added = tag.end() - 2, tag.end(), b">" + new.encode() + b"</" + name + b">"
    elif missing:
        start = end = places.ends[0]
        added = new.encode()
    else:
        start, end, added = tag.end(), places.date_end, new.encode()
    return (document[:start] + added + document[end:]).decode("utf-8")


def revise_date(text: str | None) -> str | None:
    """Text of the first reviseDate along the path, None if any step is missing."""
    places = None if text is None else _places(text.encode("utf-8", "replace"))
    return places.date if places and len(places.tags) > len(REVISE_PATH) else None


def stamp_series(docs: pd.Series, date_text: str) -> pd.Series:
    return docs.map(lambda d: stamp(d, date_text) if isinstance(d, str) else None)


def revise_date_series(docs: pd.Series) -> pd.Series:
    return docs.map(lambda d: revise_date(d) if isinstance(d, str) else None)


FIELD_TAG, FIELD_NAME_TAG = "GPFieldInfoEx", "Name"


def field_names(text: str | None) -> list[str]:
    """The names of the fields that a geodatabase item's definition describes: the
    first name directly inside each field element.  None at all in a null or malformed
    document; undeclared prefixes are no fault."""
    names: list[str] = []
    path: list[str] = []
    named: list[bool] = []  # per open element, whether its name was found
    reading = 0  # depth of the name element being read

    def start(tag: str, _) -> None:
        nonlocal reading
        if tag == FIELD_NAME_TAG and path and path[-1] == FIELD_TAG and not named[-1]:
            named[-1] = True
            names.append("")
            reading = len(path) + 1
        path.append(tag)
        named.append(False)

    def end(_) -> None:
        nonlocal reading
        reading = 0 if len(path) == reading else reading
        path.pop()
        named.pop()

    def characters(part: str) -> None:
        if reading and len(path) == reading:
            names[-1] += part

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    try:
        parser.Parse((text or "").encode("utf-8", "replace"), True)
    except expat.ExpatError:
        return []
    return names
