"""Column expressions for free text typed by officers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, the no-break space included.
_WHITESPACE_RUN = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def normalize_text(col: Column | str) -> Column:
    """Upper-case, every white-space run made one space, both ends trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.upper(c), _WHITESPACE_RUN, " "))


# Offence categories read from the normalised charge text, first match wins:
# (category, words that mark it).
CHARGE_CATEGORIES = [
    ("speed", ["SPEED", "VELOCIDAD"]),
    ("alcohol", ["INTOXICATED", "OPEN CONTAINER"]),
    ("licence", ["LICENSE"]),
    ("insurance", ["FINANCIAL RESPONSIBILITY", "INSURANCE"]),
    ("seat_belt", ["SEAT BELT"]),
]


def charge_category(charge: Column | str) -> Column:
    """Offence category of a raw charge; ``other`` when no word marks it and
    ``missing`` for a NULL charge. Case and spacing never change it."""
    raw = F.col(charge) if isinstance(charge, str) else charge
    text = normalize_text(raw)
    expr = F.when(raw.isNull(), F.lit("missing"))
    for category, words in CHARGE_CATEGORIES:
        cond = None
        for w in words:
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit("other"))


def word_pattern(term: str) -> str:
    """A regular expression matching ``term`` as a whole word, ignoring case.

    Neighbours must be non-letters or the ends of the text, so ``SIGN`` does
    not match ``SIGNAL``. Written without look-arounds so the same pattern
    runs in Java's and RE2's engines.
    """
    return r"(?i)(^|[^\p{L}])" + term + r"([^\p{L}]|$)"


def contains_word(col: Column | str, term: str) -> Column:
    """True when ``term`` occurs in the text as a whole word (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(word_pattern(term))


def zip5(col: Column | str) -> Column:
    """Five-digit ZIP from ``12345`` or ``12345-6789``; ``00000``, other
    text and NULL give NULL. Leading zeros are kept."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^[0-9]{5}(-[0-9]{4})?\z") & (F.substring(c, 1, 5) != "00000")
    return F.when(ok, F.substring(c, 1, 5))


def equals_folded(col: Column | str, word: str) -> Column:
    """Trimmed text equals ``word`` without regard to case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c)) == word.lower()
