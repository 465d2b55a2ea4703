"""Column expressions for the shop's text rules.

Every rule is a composition of built-in Spark functions, so it runs inside
whole-stage code generation on the executors.  Casts are ``try_cast``: with
ANSI mode on, a plain cast of a bad number would fail the whole job, while
the catalogue keeps a NULL and records the failure instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site base of the shop; a book's key is its URL with this base deleted.
SITE_BASE = "https://www.bookshop.example"

# Unicode white space as Python's str.strip() sees it: ASCII controls \t..\r,
# the separators \x1c-\x1f, space, NEL, no-break space, ogham space mark,
# the en quad..hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

NO_BREAK_SPACE = "\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def book_key(url: str | Column, base: str = SITE_BASE) -> Column:
    """URL -> catalogue key: strip, delete every occurrence of the base, NULL if empty."""
    key = F.replace(strip(url), F.lit(base), F.lit(""))
    return F.when(key != "", key)


def absolute_url(href: str | Column, base: str = SITE_BASE) -> Column:
    """Prefix a relative link with the site base; links starting with http stay."""
    h = _col(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(base), h))


def decimal_comma(c: str | Column) -> Column:
    """Rating text such as ``4,5``: strip, comma to point, to double."""
    return _try_cast(F.replace(strip(c), F.lit(","), F.lit(".")), "double")


def _try_cast(c: Column, dtype: str) -> Column:
    # Numbers are read as Python reads them: surrounding Unicode white space
    # (which Spark's cast would keep, apart from ASCII) is ignored.
    return strip(c).try_cast(dtype)


def grouped_int(c: str | Column) -> Column:
    """Vote count such as ``12 345``: delete spaces, to int."""
    return _try_cast(F.replace(_col(c), F.lit(" "), F.lit("")), "int")


def plain_int(c: str | Column) -> Column:
    """Review or quote count: strip, to int."""
    return _try_cast(strip(c), "int")


def drop_last(c: Column, n: int) -> Column:
    """All but the last ``n`` characters (empty when the text is shorter)."""
    return F.substring(c, F.lit(1), F.length(c) - n)


def price(c: str | Column, prefix: str, subscription: bool = False) -> Column:
    """Printed price -> double.

    Delete the prefix, strip, comma to point, drop the last two characters
    (the space and the currency sign), delete spaces, to double.  A
    subscription text shorter than its prefix (``Читать``) means 0.0.
    """
    raw = _col(c)
    s = strip(F.replace(raw, F.lit(prefix), F.lit("")))
    s = F.replace(s, F.lit(","), F.lit("."))
    s = drop_last(s, 2)
    s = F.replace(s, F.lit(" "), F.lit(""))
    value = _try_cast(s, "double")
    if subscription:
        return F.when(F.length(raw) < len(prefix), F.lit(0.0)).otherwise(value)
    return value


def page_count(c: str | Column) -> Column:
    """Volume text ``Объем: 320 стр.`` -> 320: the stripped text up to the next стр."""
    raw = _col(c)
    found = F.regexp_extract(raw, "(?s)Объем:(.+?)стр", 1)
    return F.when(found != "", _try_cast(strip(found), "int"))


def age_limit(c: str | Column) -> Column:
    """Age text ``16+`` -> 16."""
    return _try_cast(strip(F.replace(_col(c), F.lit("+"), F.lit(""))), "int")


def listing_year(c: str | Column) -> Column:
    """Listing date ``05 марта 2020`` -> 2020: the last four characters of the stripped text."""
    return _try_cast(F.right(strip(c), F.lit(4)), "int")


def free_text_year(c: str | Column) -> Column:
    """Writing or translation year, keeping the shop rule's quirks.

    Strip, delete every ``г`` with the character after it and strip.  A text of 6
    or 7 characters is a range such as ``1985-87``: join its first two and
    last two characters.  Otherwise take the last four characters.
    """
    s = strip(F.regexp_replace(strip(c), "(?s)г.", ""))
    n = F.length(s)
    picked = F.when((n == 6) | (n == 7), F.concat(F.left(s, F.lit(2)), F.right(s, F.lit(2)))) \
        .otherwise(F.right(s, F.lit(4)))
    return _try_cast(picked, "int")


def file_size(c: str | Column) -> Column:
    """File size ``12 MB`` -> 12: strip, drop the last three characters, strip, to int."""
    return _try_cast(strip(drop_last(strip(c), 3)), "int")


def no_break_to_space(c: str | Column) -> Column:
    return F.translate(_col(c), NO_BREAK_SPACE, " ")


def label_list(c: str | Column, label: str, trailer: str = "Редактировать") -> Column:
    """``Жанр: a, bРедактировать`` -> ["a", "b"].

    Delete the label, split on commas, strip each piece, then delete the
    trailing edit link text from the last piece.  Empty pieces stay.
    """
    pieces = F.transform(
        F.split(F.replace(_col(c), F.lit(label), F.lit("")), ",", -1), lambda p: strip(p))
    last = F.size(pieces) - 1
    return F.transform(
        pieces,
        lambda p, i: F.when(i == last, F.replace(p, F.lit(trailer), F.lit(""))).otherwise(p),
    )


def key_sql(col: str, base: str = SITE_BASE) -> str:
    """The key rule as DuckDB SQL over the column ``col`` (for reference queries)."""
    stripped = f"regexp_replace({col}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
    return f"nullif(replace({stripped}, '{base}', ''), '')"
