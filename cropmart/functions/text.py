"""Name cleaning for product and region text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither a letter (with its combining marks) nor a digit and is
# not a space: after such a character a new word starts.
_BREAK = r"([^\p{L}\p{N}\p{M} ])"


def clean_name(col: Column | str) -> Column:
    """Trim spaces and title-case every word of a name.

    Leading and trailing spaces are removed (tabs are kept).  Every letter
    that starts a word is upper-cased and every other letter lower-cased; a
    word starts at the beginning or after any character that is neither a
    letter nor a digit, so ``sweet-POTATOES`` becomes ``Sweet-Potatoes`` and
    ``ol'kanu`` becomes ``Ol'Kanu``.  NULL stays NULL and the cleaning is
    idempotent.

    Spark's ``initcap`` only starts words after a space, so a space is put
    after every other word-breaking character, ``initcap`` runs, and the
    added spaces are taken out again.  All three steps are built-in
    expressions and stay inside whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(F.lower(F.trim(c)), _BREAK, "$1 ")
    named = F.regexp_replace(F.initcap(spaced), _BREAK + " ", "$1")
    # Lower-casing splits the letter İ into i and a dot; put an upper-cased one together again.
    return F.replace(named, F.lit("I\u0307"), F.lit("\u0130"))
