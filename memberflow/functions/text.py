"""Text expressions: labels, multi-value lists, postal codes, address blocks and markup escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator byte of multi-valued custom fields: values are wrapped in and separated by 0x01.
LIST_SEP = "\x01"


def blank(c: Column) -> Column:
    """NULL or the empty string."""
    return c.isNull() | (c == "")


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def short_type_label(label: Column) -> Column:
    """Second ':'-separated part of a type label, trimmed; the whole label when it has no ':'."""
    return F.coalesce(F.trim(F.get(F.split(label, ":"), 1)), label)


def vendor_label(label: Column) -> Column:
    return F.concat(short_type_label(label), F.lit(" Fund"))


def chapter_label(name: Column, nick: Column) -> Column:
    """Directory label of a chapter: ``Name (Nick)``, or ``Name`` when the nickname is blank."""
    return F.when(blank(nick), name).otherwise(F.concat(name, F.lit(" ("), nick, F.lit(")")))


def decode_list(c: Column, sep: str = LIST_SEP) -> Column:
    """0x01-wrapped text to a list of its non-empty parts, in order."""
    return F.array_remove(F.split(c, sep, -1), "")


def encode_list(c: Column, sep: str = LIST_SEP) -> Column:
    """A list back to the wrapped text form: separator, parts joined by it, separator."""
    return F.concat(F.lit(sep), F.array_join(c, sep), F.lit(sep))


def zip_number(postal_code: Column) -> Column:
    """The leading run of digits of a trimmed postal code, as a number; NULL when there is none.

    ZIP territories compare codes numerically, so '02134', '2134' and '02134-0001' are one code.
    """
    digits = F.regexp_extract(F.trim(postal_code), r"^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))


def escape_html(c: Column) -> Column:
    """Entity-encode the five markup characters, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def nonblank_or_null(c: Column) -> Column:
    return F.when(not_blank(c), c)


def address_block(name: Column, street: Column, supplemental: Column, city: Column, state: Column,
                  postal: Column, suffix: Column, country: Column) -> Column:
    """Printable address: one line per non-blank part, joined by newlines.

    The city line is ``city, state postal`` with ``-suffix`` when a suffix is present; NULL parts are
    left out of it.
    """
    postal_full = F.concat_ws("", postal, F.when(not_blank(suffix), F.concat(F.lit("-"), suffix)))
    city_line = F.concat_ws("", city, F.lit(", "), state, F.lit(" "), postal_full)
    lines = F.array(*(nonblank_or_null(x) for x in (name, street, supplemental, city_line, country)))
    return F.array_join(F.filter(lines, lambda x: x.isNotNull()), "\n")


def digits_or_null(c: Column) -> Column:
    """A trimmed text read as an integer when it consists of digits only."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
