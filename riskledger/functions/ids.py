"""Account id cleaning for routing.

The routing jobs compare ids after this cleaning, in this order:
null to '', Unicode NFKC, delete zero-width characters and the byte-order mark,
strip surrounding white space, lower case.

Every step is a built-in string function working on character sets, not a regular
expression, so it stays cheap on billions of ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted outright: zero-width space, zero-width non-joiner,
# zero-width joiner (U+200B-U+200D) and the byte-order mark (U+FEFF).
INVISIBLE = "\u200b\u200c\u200d\ufeff"

# Unicode white space, as Python's str.isspace() defines it: ASCII tab to carriage
# return, the four ASCII separators U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and the ideographic space U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def nfkc(c: Column) -> Column:
    """Unicode NFKC normalisation, done in the JVM by ICU (bundled with Spark).

    NFKC leaves pure ASCII text unchanged, so the call is skipped for it (a value is
    ASCII when its byte length equals its character length); clean ids are ASCII hex,
    which keeps the common path free of reflection.
    """
    return F.when(_non_ascii(c), _normalize(c)).otherwise(c)


def _normalize(c: Column) -> Column:
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True for null or a value made only of white space."""
    return c.isNull() | (strip_space(c) == F.lit(""))


def _non_ascii(c: Column) -> Column:
    return F.octet_length(c) != F.length(c)


def clean_id(c: Column) -> Column:
    """The cleaned routing form of an account id; null becomes ''.

    NFKC and the deletion of invisible characters only change non-ASCII text, so both
    run in one branch taken only by such values.
    """
    text = F.coalesce(c, F.lit(""))
    unicode_text = F.translate(_normalize(text), INVISIBLE, "")
    text = F.when(_non_ascii(text), unicode_text).otherwise(text)
    return F.lower(strip_space(text))


# ---------------------------------------------------------------- packed ids

def packed_id(c: Column) -> Column:
    """The id in as few bytes as keep it exact, for shuffles; ``unpacked_id`` gives it back.

    Ids written in lower-case hex take half their length, any other text stays as it is. The first
    byte tells the two apart, so different ids are never equal when packed.
    """
    is_hex = c.rlike(r"^(?:[0-9a-f]{2})+\z")
    return F.when(is_hex, F.concat(F.expr("X'01'"), F.unhex(c))).otherwise(F.concat(F.expr("X'00'"), c.cast("binary")))


def unpacked_id(c: Column) -> Column:
    """The id that ``packed_id`` packed."""
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.expr("X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
