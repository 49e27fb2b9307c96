"""E-mail extraction as column expressions (whole text, no chunking).

Two patterns are used by the lead jobs:

* strict: plain addresses only;
* relaxed: also obfuscated forms such as ``(at)``, ``(@)``, ``[@]``, ``(dot)``,
  ``(.)`` and ``[.]`` with blanks around them, normalized to plain addresses.

Both run as built-in regex expressions so they stay inside whole-stage codegen.
``(?U)`` makes ``\\b`` and ``\\s`` Unicode-aware, so a word boundary next to a
letter such as ``ä`` behaves as in Python's ``re``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strict address pattern.
STRICT_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"

# The relaxed pattern: '@' may be written (at), (@) or [@], '.' may be written
# (dot), (.) or [.], each with optional blanks around it; matched ignoring case.
RELAXED_PATTERN = (
    r"\b[A-Za-z0-9._%+-]+(?:\s*(?:\(at\)|\(@\)|\[@\]|@)\s*)"
    r"[A-Za-z0-9.-]+(?:\s*(?:\(dot\)|\(.\)|\[.\]|\.)\s*)[A-Za-z]{2,}\b"
)

# Characters of the part before '@'.  A search looks once per unbroken run of them:
# at the run's first word boundary, or where the last match ended.  Whether '@'
# follows is the same from anywhere in the run, so a long run without one is read once.
_LOCAL = r"[A-Za-z0-9._%+-]"
_ONCE_PER_RUN = rf"(?:\G|(?<!{_LOCAL}))(?>{_LOCAL}*?\b)"


def _search(flags: str, pattern: str) -> str:
    """``pattern`` as group 1, tried once per run."""
    return f"(?{flags}){_ONCE_PER_RUN}({pattern.replace(_LOCAL + '+', _LOCAL + '++', 1)})"


# Obfuscations replaced (case-sensitively) after a relaxed match.
AT_FORMS = ["(at)", "(@)", "[@]"]
DOT_FORMS = ["(dot)", "(.)", "[.]"]

# File name endings that look like addresses but are images.
IMAGE_SUFFIX = r"(?i)\.(png|jpg|jpeg|gif|bmp)$"

_LEAD_CUT = r"^[^A-Za-z0-9]+"
_TRAIL_CUT = r"[^A-Za-z0-9._%+-]+$"


def _cut(x: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(x, _LEAD_CUT, ""), _TRAIL_CUT, "")


def strict_emails(text: Column) -> Column:
    """Sorted distinct strict-pattern addresses in ``text`` (case kept)."""
    candidates = F.regexp_extract_all(text, F.lit(_search("U", STRICT_PATTERN)), F.lit(1))
    cut = F.transform(candidates, _cut)
    kept = F.filter(
        cut,
        lambda e: e.rlike("^(?U)" + STRICT_PATTERN) & ~e.rlike(IMAGE_SUFFIX),
    )
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))


def _normalize_relaxed(x: Column) -> Column:
    out = _cut(x)
    for form in AT_FORMS:
        out = F.replace(out, F.lit(form), F.lit("@"))
    for form in DOT_FORMS:
        out = F.replace(out, F.lit(form), F.lit("."))
    return F.regexp_replace(out, r"(?U)\s+", "")


def relaxed_emails(text: Column) -> Column:
    """Sorted distinct addresses in ``text`` including obfuscated forms, normalized."""
    candidates = F.regexp_extract_all(text, F.lit(_search("iU", RELAXED_PATTERN)), F.lit(1))
    normalized = F.transform(candidates, _normalize_relaxed)
    kept = F.filter(
        normalized,
        lambda e: (F.instr(e, "@") > 0) & (F.instr(e, ".") > 0) & ~e.rlike(IMAGE_SUFFIX),
    )
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))


def email_domain(email: Column) -> Column:
    """Text after the last '@', lower case."""
    return F.lower(F.substring_index(email, "@", -1))
