"""Text predicates and the review-cleaning expression, all JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space, as Python's str.isspace() defines them:
# ASCII controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE/PARAGRAPH SEPARATOR, NNBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
WS = f"[{WHITESPACE_CLASS}]"
NON_WS = f"[^{WHITESPACE_CLASS}]"
# Unicode word characters: letters, numbers and underscore.
WORD = "[\\p{L}\\p{N}_]"


def has_text(text: Column | str) -> Column:
    """True when the text holds at least one non-white-space character; null text is false."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.rlike(NON_WS), F.lit(False))


def clean_text(text: Column | str) -> Column:
    """Normalize review text for scoring and term extraction.

    In order: strip outer white space; blank out URLs (``http://``,
    ``https://`` or ``www.`` followed by non-space characters, case-sensitive),
    ``@mentions`` and single-line ``<...>`` tags; turn newlines into spaces;
    collapse a run of one repeated ``! ? . ,`` to one; blank out everything but
    ASCII letters, digits, white space and ``.,!?'``; lower-case; collapse
    white space and strip. Null becomes the empty string.

    As all white space ends up as single spaces, one expression blanks it out
    together with the other characters, and the outer spaces go last.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.coalesce(t, F.lit(""))
    t = F.regexp_replace(t, f"https?://{NON_WS}+|www\\.{NON_WS}+", " ")
    t = F.regexp_replace(t, f"@{WORD}+", " ")
    t = F.regexp_replace(t, "<[^\\n>]*>", " ")
    t = F.regexp_replace(t, "([!?.,])\\1+", "$1")
    # Java matches \\w much faster than ranges of letters and digits; the underscore is all that it has besides.
    t = F.regexp_replace(F.replace(t, F.lit("_"), F.lit(" ")), "[^\\w.,!?']+", " ")
    return F.trim(F.lower(t))


def term_tokens(clean: Column | str) -> Column:
    """Tokens for term counting: maximal runs of two or more ASCII letters or digits."""
    col = F.col(clean) if isinstance(clean, str) else clean
    return F.regexp_extract_all(col, F.lit("[a-z0-9]{2,}"), 0)


def cloud_words(clean: Column | str) -> Column:
    """Words for the word cloud: runs of letters, digits and apostrophes starting with a letter or digit, two or more long."""
    col = F.col(clean) if isinstance(clean, str) else clean
    return F.regexp_extract_all(col, F.lit("[a-z0-9][a-z0-9']+"), 0)


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Remove every token equal to one of ``words``, keeping order and repeats."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(words))))


def with_bigrams(tokens: Column) -> Column:
    """Unigrams followed by the bigrams of adjacent tokens joined with one space."""
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.zip_with(tokens, rest, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, F.filter(pairs, lambda x: x.isNotNull()))
