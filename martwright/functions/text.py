"""Text helpers that stay inside Spark's expression engine."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters or decimal digits in any script; every
# other character separates words.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
# Text whose words are parted by spaces and hyphens only, as most labels are.
_PLAIN = r"^[A-Za-z0-9 \-]*\z"


def space_trim(c: Column) -> Column:
    """Strip U+0020 spaces from both ends; tabs and other blanks stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Unlike Spark's ``initcap``, which only starts a word after a space, a word
    here starts after any character that is neither a letter nor a digit, so
    ``north-east`` becomes ``North-East`` and ``o'neil`` becomes ``O'Neil``.
    Plain text goes through ``initcap``, with a space after each hyphen meanwhile,
    which costs a fraction of taking the text apart.
    """
    plain = F.replace(F.initcap(F.replace(c, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))
    pieces = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 0)
    titled = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.rlike(_PLAIN), plain).when(c.isNotNull(), F.array_join(titled, ""))
