"""Column expressions for cleaning and splitting play text.

Every function here takes and returns ``pyspark.sql.Column`` objects built
only from built-in Spark SQL functions, so the work stays in the JVM and
inside whole-stage code generation; no row ever visits a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten token delimiters, in the order of the splitting passes.
DELIMITERS: tuple[str, ...] = ("[", "]", "(", ")", " ", ",", "!", ".", ";", ":")

# Trimming removes every character whose code point is U+0020 or lower.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

BYTE_ORDER_MARK = "\ufeff"

# Line terminators of text files: CRLF, CR or LF.
LINE_BREAK_PATTERN = "\r\n|\r|\n"

_CLASS_SPECIALS = set("[]\\^-&")
_REGEX_SPECIALS = set("[]\\^-&.$|?*+{}()")


def _class(chars: Sequence[str], negate: bool = False) -> str:
    body = "".join("\\" + c if c in _CLASS_SPECIALS else c for c in chars)
    return "[" + ("^" if negate else "") + body + "]"


def _literal(char: str) -> str:
    return "\\" + char if char in _REGEX_SPECIALS else char


def token_pattern(delimiters: Sequence[str] = DELIMITERS, keep_empty: bool = True) -> str:
    """Java regex whose matches, in order, are the tokens of a phrase.

    Splitting a phrase by each delimiter in turn, where every split drops
    its trailing empty pieces but keeps leading and inner ones, yields
    the non-empty runs of non-delimiters plus some empty tokens. An empty
    token is born in pass ``k`` at a position holding delimiter ``d_k``
    when the previous character is the start of the text or one of the
    first ``k`` delimiters, and the run of ``d_k`` starting there is
    followed by a character that is none of the first ``k`` delimiters
    (otherwise the empties would be trailing and dropped). An empty
    phrase yields one empty token. One regex captures all of this, so a
    single ``regexp_extract_all`` replaces ten array passes.

    The regex looks only one character past a delimiter, so its time is
    linear. That is exact once ``shorten_silent_runs`` has run: then a
    repeated ``d_k`` always belongs to a run that yields empty tokens.
    """
    alternatives = [_class(delimiters, negate=True) + "+"]
    if keep_empty:
        alternatives.append(r"\A\z")
        empty = []
        for k in range(1, len(delimiters) + 1):
            outside = _class(delimiters[:k], negate=True)
            same = _literal(delimiters[k - 1])
            empty.append("(?<!" + outside + ")(?=" + same + "(?:" + same + "|" + outside + "))")
        # Most delimiters follow a word, where nothing empty is born, so that is tested first.
        alternatives.append("(?<!" + _class(delimiters, negate=True) + ")(?:" + "|".join(empty) + ")")
    return "|".join(alternatives)


def shorten_silent_runs(phrase: Column, delimiters: Sequence[str] = DELIMITERS) -> Column:
    """Cut runs of one delimiter that yield no empty token to a single character.

    These are the runs of ``d_k`` before the end of the phrase or before one
    of the first ``k`` delimiters. The tokens stay the same.
    """
    runs = []
    for k in range(1, len(delimiters) + 1):
        same = _literal(delimiters[k - 1])
        runs.append("(?<!" + same + ")" + same + "++(?!" + _class(delimiters[:k], negate=True) + ")")
    doubled = "(?=(" + _class(delimiters) + ")\\1)"
    shortened = F.regexp_replace(phrase, F.lit(doubled + "(?:" + "|".join(runs) + ")"), F.lit("$1"))
    # Few phrases have two equal delimiters side by side, and looking for them is much cheaper than the pattern.
    return F.when(phrase.rlike("(" + _class(delimiters) + ")\\1"), shortened).otherwise(phrase)


def delimiter_class(delimiters: Sequence[str] = DELIMITERS) -> str:
    """Regex character class matching any delimiter."""
    return _class(delimiters)


def strip_bom_and_cr(line: Column) -> Column:
    """Remove one leading U+FEFF and one trailing CR, as a line reader would."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 2147483647)).otherwise(line)
    return _drop_last_char_if(no_bom, "\r")


def _drop_last_char_if(text: Column, suffix: str) -> Column:
    return F.when(text.endswith(suffix), F.left(text, F.char_length(text) - 1)).otherwise(text)


def is_hidden_path(path: Column) -> Column:
    """True when the file's base name starts with '_' or '.', which file readers skip."""
    base = F.substring_index(path, "/", -1)
    return base.startswith("_") | base.startswith(".")


def is_kept_line(line: Column) -> Column:
    """A line is kept when it is non-empty and its first character is not '<'.

    The test runs on the raw line, before trimming, so indented markup and
    whitespace-only lines are kept.
    """
    return (line != "") & ~line.startswith("<")


def trim_phrase(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (not U+00A0)."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def ltrim_controls(text: Column) -> Column:
    """Strip leading characters up to U+0020."""
    return F.ltrim(text, F.lit(TRIM_CHARS))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def tokens(phrase: Column, keep_empty: bool = True, delimiters: Sequence[str] = DELIMITERS) -> Column:
    """Array of the phrase's tokens, in order (see ``token_pattern``)."""
    text = shorten_silent_runs(phrase, delimiters) if keep_empty else phrase
    return F.regexp_extract_all(text, F.lit(token_pattern(delimiters, keep_empty)), 0)


def to_word(token: Column) -> Column:
    """Words are lower-cased tokens; phrases keep their case.

    Lower-casing must not depend on the JVM's default locale (a Turkish
    locale would turn ``I`` into a dotless ``ı``). ASCII tokens take Spark's
    ASCII fast path, which is locale-free. Other tokens are lower-cased
    under the ``UNICODE`` collation (ICU root-locale full case mapping, so
    a word-final capital sigma becomes ``ς``), then returned to binary
    collation so grouping and ordering stay byte-wise.
    """
    ascii_only = F.octet_length(token) == F.char_length(token)
    unicode_lower = F.collate(F.lower(F.collate(token, "UNICODE")), "UTF8_BINARY")
    return F.when(ascii_only, F.lower(token)).otherwise(unicode_lower)


def plain_words(text: Column) -> Column:
    """Array of the text's non-empty words, in order."""
    # ASCII text is lower-cased at once, which gives the same words.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, tokens(F.lower(text), keep_empty=False)).otherwise(F.transform(tokens(text, keep_empty=False), to_word))


def split_text_lines(text: Column) -> Column:
    """Array of the lines of a text, split at CRLF, CR or LF.

    A final terminator starts no line, an empty text has no lines and a
    null text gives null (no lines once exploded).
    """
    body = (
        F.when(text.endswith("\r\n"), F.left(text, F.char_length(text) - 2))
        .when(text.endswith("\n") | text.endswith("\r"), F.left(text, F.char_length(text) - 1))
        .otherwise(text)
    )
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK_PATTERN, -1))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, each maximal invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
