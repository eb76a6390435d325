"""Text clean-up expressions for raw station files, sheets and web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German umlauts and sharp s spelled out in ASCII, as used in URL slugs.
UMLAUT_SPELLINGS = [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")]

# The broken character that replaces 'ü' in the station sheet export.
BROKEN_U_UMLAUT = "¸"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove every space character (U+0020), inner ones included."""
    return F.replace(col_of(c), F.lit(" "), F.lit(""))


def transliterate(c: Column | str) -> Column:
    """Spell out lower-case umlauts and sharp s (ä→ae, ö→oe, ü→ue, ß→ss)."""
    return replace_literals(c, UMLAUT_SPELLINGS)


def state_slug(c: Column | str) -> Column:
    """URL slug of a state name: lower case, then umlauts spelled out."""
    return transliterate(F.lower(col_of(c)))


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case (one word, unlike initcap)."""
    c = col_of(c)
    return F.concat(F.upper(F.left(c, F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def replace_literals(c: Column | str, pairs: list[tuple[str, str]]) -> Column:
    """Apply literal (not regex) substring replacements in order."""
    out = col_of(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def repair_umlaut(c: Column | str) -> Column:
    """Undo the export fault that turns 'ü' into U+00B8."""
    return replace_literals(c, [(BROKEN_U_UMLAUT, "ü")])


def reorder_spa_name(c: Column | str) -> Column:
    """'Bergzabern, Bad' becomes 'Bad Bergzabern'; other names are unchanged."""
    c = col_of(c)
    suffix = ", Bad"
    prefix = F.left(c, F.char_length(c) - F.lit(len(suffix)))
    return F.when(c.endswith(suffix), F.concat(F.lit("Bad "), prefix)).otherwise(c)
