"""Text cleaning and heading splitting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it (the White_Space property): tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def collapse_space(col: Column) -> Column:
    """Every run of white space made one space, then trimmed."""
    return trim_space(F.regexp_replace(col, f"{WHITE_SPACE}+", " "))


def heading_title(heading: Column) -> Column:
    """Everything before the last hyphen, hyphens kept; empty when there is none."""
    parts = F.split(heading, "-", -1)
    return F.array_join(F.slice(parts, 1, F.size(parts) - 1), "-")


def heading_id(heading: Column) -> Column:
    """The last hyphen-separated part, split on '#', first piece dropped, rest joined."""
    last = F.element_at(F.split(heading, "-", -1), -1)
    pieces = F.split(last, "#", -1)
    return F.array_join(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), "")


def text_pieces(col: Column, width: int) -> Column:
    """Every ``width`` consecutive characters of a text, in order, repeats included; NULL if there are none."""
    # The characters are bound once, as an outer array of one: named in the inner function, they would be split again for each piece.
    pieces = F.transform(F.array(F.split(col, "")), lambda chars: F.transform(
        F.sequence(F.lit(0), F.char_length(col) - width), lambda i: F.concat(*[F.get(chars, i + k) for k in range(width)])))
    return F.when(F.char_length(col) >= width, pieces[0])
