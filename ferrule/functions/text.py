"""Comment normalisation and tokenisation as built-in regex expressions.

``normalize_text`` runs, in order: delete ASCII punctuation, lower-case,
squeeze runs of three or more equal letters or digits to one, and mask digit
runs as ``1``. Each step is one regex pass over the whole text, so every run
is rewritten independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \p{Punct} in Java regex is exactly the 32 printable ASCII characters that are
# neither letter, digit nor space; other symbols such as ¿ are kept.
_ASCII_PUNCT = r"\p{Punct}"
_REPEAT = r"([\p{L}\p{N}])\1{2,}"
_DIGITS = r"\p{Nd}+"
_TOKEN = r"(?U)\S+"

# Contractions written with spaced apostrophes and their folded forms, applied
# in this order. After punctuation removal none of them can match any more, so
# normalize_text does not apply them; they are kept for raw text.
CONTRACTIONS = [
    ("i ' m", "im"), ("you ' re", "youre"), ("didn ' t", "didnt"), ("can ' t", "cant"),
    ("haven ' t", "havent"), ("won ' t", "wont"), ("isn ' t", "isnt"), ("don ' t", "dont"),
    ("doesn ' t", "doesnt"), ("aren ' t", "arent"), ("weren ' t", "werent"),
    ("wouldn ' t", "wouldnt"), ("ain ' t", "aint"), ("shouldn ' t", "shouldnt"),
    ("wasn ' t", "wasnt"), (" ' s", "s"), ("wudn ' t", "wouldnt"), (" .. ", " ... "),
    ("couldn ' t", "couldnt"),
]

# Characters that form the punctuation runs squeezed by squeeze_punctuation.
_RUN_SET = r"""[-/\\()!"+,&?'.]"""


def strip_punctuation(c: Column) -> Column:
    return F.regexp_replace(c, _ASCII_PUNCT, "")


def fold_contractions(c: Column) -> Column:
    out = c
    for old, new in CONTRACTIONS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def squeeze_repeats(c: Column) -> Column:
    """A run of three or more identical letters or digits becomes one."""
    return F.regexp_replace(c, _REPEAT, "$1")


def mask_digits(c: Column) -> Column:
    """Each run of Unicode decimal digits becomes ``1``."""
    return F.regexp_replace(c, _DIGITS, "1")


def squeeze_punctuation(c: Column) -> Column:
    """A punctuation run of two or more starting ``..`` becomes ``...``; any other
    run becomes its first character."""
    start = f"(?<!{_RUN_SET})"
    dots = F.regexp_replace(c, f"{start}\\.\\.{_RUN_SET}*", "...")
    return F.regexp_replace(dots, f"{start}(?!\\.\\.)({_RUN_SET}){_RUN_SET}+", "$1")


def normalize_text(c: Column) -> Column:
    """Punctuation removed, lower-cased, letter runs squeezed, digit runs masked.
    NULL stays NULL."""
    return mask_digits(squeeze_repeats(F.lower(strip_punctuation(c))))


def tokenize(c: Column) -> Column:
    """Maximal runs of non-white-space characters; NULL or blank text gives []."""
    return F.coalesce(F.regexp_extract_all(c, F.lit(_TOKEN), 0), F.array().cast("array<string>"))


def pad_sequence(ids: Column, n: int, pad: Column | int) -> Column:
    """Keep the first ``n`` ids and pad on the right with ``pad`` to exactly ``n``."""
    pad_col = pad if isinstance(pad, Column) else F.lit(pad)
    return F.slice(F.concat(ids, F.array_repeat(pad_col, n)), 1, n)


def token_line(tokens: Column) -> Column:
    """Token-file line: every token followed by one comma; [] gives ''."""
    return F.concat(F.array_join(tokens, ","), F.when(F.size(tokens) > 0, F.lit(",")).otherwise(F.lit("")))


def line_tokens(line: Column) -> Column:
    """Inverse of :func:`token_line`."""
    parts = F.split(line, ",")
    return F.slice(parts, 1, F.size(parts) - 1)
