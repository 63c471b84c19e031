"""Linkage keys for comparing chart strings with catalogue strings.

All keys are native column expressions (regex, translate, replace), so they run
inside whole-stage code generation and can be used inside array lambdas.
Every removal step removes substrings, not whole words, and the steps run in a
fixed order: the order changes the result (``T-he`` becomes ``the`` only
because ``the`` is removed before ``-``).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters both keys delete at the end; '/' is kept, '+' only in album keys.
KEY_PUNCTUATION = ",-~;\"'><`!()[]{}.:?"

# Brackets that mark an artist alias: square brackets and U+2329 / U+232A
# (written as escapes because normalisation turns them into U+3008 / U+3009).
ALIAS_OPEN = "[\u2329"
ALIAS_CLOSE = "]\u232a"

# Latin letters that do not decompose into a base letter plus marks.
_SINGLE_FOLDS = {
    "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d",
    "Ð": "D", "ð": "d", "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T",
    "ŧ": "t", "Ŀ": "L", "ŀ": "l", "ƀ": "b", "Ɨ": "I", "ɨ": "i",
}
# Latin letters that fold to two letters.
_MULTI_FOLDS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH", "ĳ": "ij", "Ĳ": "IJ", "ẞ": "SS",
}
# Blocks holding Latin letters with diacritics.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _latin_fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: each Latin letter with
    diacritics maps to its base ASCII letter, by canonical decomposition."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in _SINGLE_FOLDS or ch in _MULTI_FOLDS:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for ch, base in _SINGLE_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _latin_fold_table()


def fold_latin(c: Column) -> Column:
    """Fold Latin letters with diacritics to ASCII, whether the mark is part of the character or
    follows it; other scripts stay as they are."""
    out = F.translate(c, _FOLD_SRC, _FOLD_DST)
    for ch, repl in _MULTI_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(repl))
    return F.regexp_replace(out, r"(?<=[A-Za-z])[\u0300-\u036F]+", "")


def _delete_chars(c: Column, chars: str) -> Column:
    return F.translate(c, chars, "")


def album_key(c: Column) -> Column:
    """Key of an album title.

    Remove every innermost ``(...)`` group in one pass, remove from a ``[`` to
    the last ``]`` reachable without a parenthesis, trim, fold Latin letters,
    lower-case, remove spaces and ``&``, remove ``the``, remove ``and``, then
    remove the punctuation (``/`` and ``+`` stay).
    """
    s = F.regexp_replace(c, r"\([^()]*\)", "")
    s = F.trim(s)
    s = F.regexp_replace(s, r"\[[^()]*\]", "")
    s = F.trim(s)
    s = F.lower(fold_latin(s))
    s = _delete_chars(s, " &")
    s = F.replace(s, F.lit("the"), F.lit(""))
    s = F.replace(s, F.lit("and"), F.lit(""))
    return _delete_chars(s, KEY_PUNCTUATION)


def artist_alias(c: Column) -> Column:
    """Resolve bracketed aliases in an artist credit.

    A credit without an opening bracket stays as it is, outer spaces included.  Any other is split on `` / ``; a part holding an opening bracket is replaced
    by the text from its first opening bracket to its last closing bracket (or
    to the end when the bracket is never closed); parts are trimmed and joined
    again with `` / ``.
    """
    open_cls = "[" + "\\[" + ALIAS_OPEN[1:] + "]"
    close_cls = "[" + "\\]" + ALIAS_CLOSE[1:] + "]"
    closed = open_cls + "(.*)" + close_cls
    unclosed = open_cls + "(.*)$"

    def one(p: Column) -> Column:
        return F.trim(
            F.when(~p.rlike(open_cls), p)
            .when(p.rlike(closed), F.regexp_extract(p, closed, 1))
            .otherwise(F.regexp_extract(p, unclosed, 1))
        )

    return F.when(~c.rlike(open_cls), c).otherwise(F.array_join(F.transform(F.split(c, " / "), one), " / "))


def artist_key(c: Column) -> Column:
    """Key of an artist credit: alias, fold Latin letters, lower-case, remove
    ``the `` and ``and ``, then remove spaces, ``&``, ``+`` and the punctuation."""
    s = F.lower(fold_latin(artist_alias(c)))
    s = F.replace(s, F.lit("the "), F.lit(""))
    s = F.replace(s, F.lit("and "), F.lit(""))
    return _delete_chars(s, " &+" + KEY_PUNCTUATION)


def lookup_album(c: Column) -> Column:
    """Title used for a lyrics lookup: when it ends in ')', drop every innermost
    ``(...)`` group in one pass and trim."""
    return F.when(c.endswith(")"), F.trim(F.regexp_replace(c, r"\([^()]*\)", ""))).otherwise(c)


def lookup_artist(c: Column) -> Column:
    """Artist used for a lyrics lookup: `` / `` becomes `` & ``."""
    return F.replace(c, F.lit(" / "), F.lit(" & "))
