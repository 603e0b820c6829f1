"""Text expressions: tokens, word-list splitting and character tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of Unicode letters, marks, decimal digits,
#: underscore and ZERO WIDTH NON-JOINER (U+200C), which joins Persian word parts.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_\x{200C}]+"

#: Any run of Unicode white space, no-break space included.
WHITESPACE_PATTERN = r"(?U)\s+"


def lower_letters(text: Column) -> Column:
    """``text`` with each letter lower-cased on its own.

    Lower-casing whole words would make two characters of a dotted capital I and
    a final form of a sigma that ends a word.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def tokens(text: Column) -> Column:
    """Array of lower-cased tokens of ``text``, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lower_letters)


def lower_term(term: str) -> str:
    """A single term lower-cased as :func:`tokens` does it."""
    return "".join("i" if letter == "\u0130" else letter.lower() for letter in term)


def raw_tokens(text: Column) -> Column:
    """Array of tokens of ``text`` as written."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def whitespace_terms(line: Column) -> Column:
    """Split a line on white space, dropping empty pieces."""
    return F.filter(F.split(line, WHITESPACE_PATTERN), lambda t: t != "")


def char_class(chars) -> str:
    """A regular-expression character class matching any of ``chars`` exactly."""
    return "[" + "".join("\\x{%04X}" % ord(ch) for ch in chars) + "]"


def contains_any(text: Column, chars) -> Column:
    """True when ``text`` contains any of the characters; NULL text gives False."""
    if not chars:
        return F.lit(False)
    return F.coalesce(text.rlike(char_class(chars)), F.lit(False))


def is_listed(value: Column, terms) -> Column:
    """Whether ``value`` is one of ``terms``; a null value is not."""
    return F.coalesce(value.isin(list(terms)), F.lit(False))


def any_listed(values: Column, terms) -> Column:
    """Whether any element of the array ``values`` is one of ``terms``."""
    return F.coalesce(F.exists(values, lambda v: is_listed(v, terms)), F.lit(False))
