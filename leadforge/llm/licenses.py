"""Licence scan: identifier tags and notice phrases by Aho-Corasick, expressions by shunting yard."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import texts
from leadforge.llm.worker import row_blocks, text_buffer, worker_state

ship_by_value(__name__)

# Phrases that name a licence outright, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases of licence notices, with their labels.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "proprietary",
}
# Phrases that show a notice grants something, rather than naming a licence in passing.
GRANT_PHRASES = ("licensed under", "released under", "distributed under", "under the terms of")
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]+)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
# Licence families by the start of an identifier, the more special ones first.
FAMILIES = ("agpl", "lgpl", "gpl", "apache", "mit", "mpl", "epl", "bsd", "cc0", "cc-by-nc", "cc-by-nd", "cc-by", "isc", "unlicense")

PRECEDENCE = {"with": 3, "and": 2, "or": 1}
ACCEPTED = frozenset({"apache", "mit", "bsd", "isc", "cc0", "cc-by", "unlicense"})
SCHEMA = (
    "doc_id long, n_words long, base_starts array<long>, base_labels array<string>, "
    "labels array<string>, expressions array<string>, accepted boolean, score double"
)


def family(identifier: str) -> str:
    name = identifier.lower()
    return next((f for f in FAMILIES if name.startswith(f)), name)


def to_postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order; None if it isn't well formed.

    Reads as far as the expression goes, so a comment's end after it does no harm.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = False  # whether the last item ended an operand
    for item in EXPRESSION_TOKEN.findall(expression):
        rank = PRECEDENCE.get(item.lower())
        if rank:
            if not operand:
                return None
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= rank:
                output.append(waiting.pop())
            waiting.append(item.lower())
            operand = False
        elif item == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting or not operand:
                return None
            waiting.pop()
        elif operand:
            break
        elif item == "(":
            waiting.append(item)
        else:
            output.append(item)
            operand = True
    if not operand or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> tuple[list[str], bool] | None:
    """(licence families named, whether accepted ones satisfy the expression); None if malformed.

    AND needs both sides, OR either.  WITH keeps its licence's answer: an exception
    only adds permissions.
    """
    postfix = to_postfix(expression)
    if postfix is None:
        return None
    stack: list[tuple[list[str], bool]] = []
    for item in postfix:
        if item not in PRECEDENCE:
            stack.append(([family(item)], family(item) in accepted))
            continue
        (right, right_ok), (left, left_ok) = stack.pop(), stack.pop()
        if item == "with":
            stack.append((left, left_ok))
        else:
            stack.append((left + right, left_ok and right_ok if item == "and" else left_ok or right_ok))
    return stack[0]


class Scanner:
    """Finds all phrases in one pass over a text's words."""

    def __init__(self):
        import ahocorasick

        self.search = ahocorasick.Automaton()
        found: dict[str, tuple[str, str, int]] = {p: ("base", label, p.count(" ") + 1) for p, label in BASE_PHRASES.items()}
        found |= {p: ("notice", label, p.count(" ") + 1) for p, label in NOTICE_PHRASES.items()}
        found |= {p: ("grant", "", 0) for p in GRANT_PHRASES}
        found[TAG_PHRASE] = ("tag", "", 0)
        for phrase, what in found.items():
            self.search.add_word(f" {phrase} ", what)
        self.search.make_automaton()
        word = lambda b: b > 127 or chr(b).isalnum()
        self.fold = bytes(ord(chr(b).lower()) if b < 128 and word(b) else b if word(b) else 32 for b in range(256))

    def __call__(self, raw: bytes) -> tuple:
        words = raw.translate(self.fold).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        starts, base, more, kinds = [], set(), set(), set()
        at = passed = 0  # words that end before the place reached
        for end, (kind, label, size) in self.search.iter(line):
            kinds.add(kind)
            if kind == "base":
                passed += line.count(" ", at, end)
                at = end
                starts.append(passed - size)
                base.add(label)
            elif label:
                more.add(label)
        expressions, accepted = [], None
        for written in TAG.findall(raw.decode("utf-8", "replace")) if "tag" in kinds else ():
            if answer := evaluate(written):
                expressions.append(written.strip())
                more.update(answer[0])
                accepted = answer[1] and accepted is not False
        labels = base | more
        if not expressions and labels:
            accepted = labels <= ACCEPTED
        score = 1.0 if expressions else 0.0 if not labels else 0.9 if "grant" in kinds else 0.5
        return len(words), starts, sorted(base), sorted(labels), expressions, accepted, score


def scan(docs: DataFrame) -> DataFrame:
    """What each whole text says of its licence, one row per row of ``docs``.

    Words are runs of ASCII letters (folded to lower case), digits and non-ASCII
    characters.  ``base_starts`` holds the first word of each place where a base
    phrase stands, from 0.  ``labels`` adds those of other notices and of
    identifier tags.  ``accepted`` tells whether every licence found is in the
    accepted families (null if none is found).  ``score`` is 1 for a readable
    identifier tag, 0.9 for a phrase with a granting notice, 0.5 for a phrase
    alone, 0 for none.  A null or empty text has no words and no labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = worker_state("licence_scanner", Scanner)
        types = pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()), ("base_starts", pa.list_(pa.int64())),
            ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
            ("expressions", pa.list_(pa.string())), ("accepted", pa.bool_()), ("score", pa.float64()),
        ])
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            found = [scanner(raw[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            columns = [batch.column(0), *(pa.array([f[k] for f in found], types[k + 1].type) for k in range(7))]
            yield pa.RecordBatch.from_arrays(columns, schema=types)

    return texts(docs).mapInArrow(run, SCHEMA)
