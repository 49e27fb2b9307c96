"""Plain-Python statements of the extraction rules, used as brute-force references."""

from __future__ import annotations

import re

STRICT = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b")
RELAXED = re.compile(
    r"\b[A-Za-z0-9._%+-]+(?:\s*(?:\(at\)|\(@\)|\[@\]|@)\s*)[A-Za-z0-9.-]+"
    r"(?:\s*(?:\(dot\)|\(.\)|\[.\]|\.)\s*)[A-Za-z]{2,}\b",
    re.IGNORECASE,
)
IMAGE = re.compile(r"\.(png|jpg|jpeg|gif|bmp)$", re.IGNORECASE)


def _cut(x):
    x = re.sub(r"^[^A-Za-z0-9]+", "", x)
    return re.sub(r"[^A-Za-z0-9._%+-]+$", "", x)


def strict(text):
    out = set()
    for m in STRICT.findall(text):
        e = _cut(m)
        if STRICT.match(e) and not IMAGE.search(e):
            out.add(e)
    return sorted(out)


def relaxed(text):
    out = set()
    for m in RELAXED.findall(text):
        e = _cut(m)
        for a in ("(at)", "(@)", "[@]"):
            e = e.replace(a, "@")
        for d in ("(dot)", "(.)", "[.]"):
            e = e.replace(d, ".")
        e = re.sub(r"\s+", "", e)
        if "@" in e and "." in e and not IMAGE.search(e):
            out.add(e)
    return sorted(out)


HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<script\b[^>]*>.*?(?:</script\s*>|\Z)", re.S | re.I)
HIDDEN_ALL = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b[^>]*>.*?(?:</script\s*>|\Z)|<style\b[^>]*>.*?(?:</style\s*>|\Z)", re.S | re.I
)


def scan(html):
    """Split markup into ("text", characters) and ("tag", name, attributes), one character at a time."""
    out, text, i = [], "", 0
    while i < len(html):
        if html[i] != "<" or i + 1 == len(html) or not (html[i + 1].isascii() and html[i + 1].isalpha() or html[i + 1] in "/!?"):
            text += html[i]
            i += 1
            continue
        start, i, attributes, word = i, i + 1, [], ""
        while i < len(html) and html[i] != ">":
            if html[i] == "=":
                j = i + 1
                while j < len(html) and html[j].isspace():
                    j += 1
                end = html.find(html[j], j + 1) if j < len(html) and html[j] in "\"'" else -1
                if end > 0:
                    names = word.replace("/", " ").replace('"', " ").split()
                    attributes.append((names[-1].lower() if names else "", html[j + 1 : end]))
                    word, i = " ", end + 1
                    continue
            word += html[i]
            i += 1
        if i == len(html):  # never closed: not a tag
            text += html[start]
            i = start + 1
            continue
        out += [("text", text), ("tag", re.split(r"[\s/>]", html[start + 1 : i] + ">")[0].lower(), attributes)]
        text, i = "", i + 1
    return [*out, ("text", text)]


def anchors(html):
    tags = [x for x in scan(HIDDEN.sub(" ", html)) if x[0] == "tag" and x[1] == "a"]
    return [next(v for n, v in x[2] if n == "href") for x in tags if any(n == "href" for n, _ in x[2])]


def visible_words(html):
    import html as _html

    text = " ".join(x[1] for x in scan(HIDDEN_ALL.sub(" ", html)) if x[0] == "text")
    return [w for w in re.split(r"\s+", _html.unescape(text)) if w]
