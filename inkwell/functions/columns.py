"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so it stays
inside the JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text flags read as true / false; anything else falls to the caller's default.
TRUE_WORDS = ("TRUE", "YES", "Y", "1")
FALSE_WORDS = ("FALSE", "NO", "N", "0")

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim blanks; an empty string becomes NULL."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# Marks the word starts added by ``title_case``; a private-use character, not in real text.
_WORD_MARK = "\ue000"


def title_case(c: ColumnOrName) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    Unlike plain ``initcap`` (which only looks at spaces) this gives ``Non-Fiction`` and
    ``E-Book``: a marked space is put after every non-letter, ``initcap`` starts a word
    there, and the marked spaces are taken out again. Letters with a distinct title form
    (such as the digraph ``ǆ``) take that form.
    """
    low = F.lower(col(c))
    spaced = F.regexp_replace(low, r"([^\p{L}])", "$1" + _WORD_MARK + " ")
    return F.regexp_replace(F.initcap(spaced), _WORD_MARK + " ", "")


def to_flag(c: ColumnOrName, default: bool = True, true_words: Sequence[str] = TRUE_WORDS,
            false_words: Sequence[str] = FALSE_WORDS) -> Column:
    """Read a text flag in any case; unknown text and NULL give ``default``."""
    u = F.upper(F.trim(col(c)))
    return (
        F.when(u.isin(*true_words), F.lit(True))
        .when(u.isin(*false_words), F.lit(False))
        .otherwise(F.lit(default))
    )


def parse_iso_date(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` text; other forms and impossible dates give NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def to_number(c: ColumnOrName, type_name: str) -> Column:
    """Cast trimmed text to a number type; text that does not parse becomes NULL."""
    return clean_text(c).try_cast(type_name)


def floor_zero(c: ColumnOrName) -> Column:
    """NULL or negative becomes 0."""
    v = col(c)
    return F.when(v.isNull() | (v < 0), F.lit(0).cast("double")).otherwise(v)


def floor_zero_long(c: ColumnOrName) -> Column:
    v = col(c)
    return F.when(v.isNull() | (v < 0), F.lit(0).cast("long")).otherwise(v)


def magnitude(c: ColumnOrName) -> Column:
    """Absolute value; NULL becomes 0."""
    return F.coalesce(F.abs(col(c)), F.lit(0.0))


def positive_or_null(c: ColumnOrName) -> Column:
    """Values of 0 or less become NULL (page counts, print runs)."""
    v = col(c)
    return F.when(v > 0, v)


def clamp(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL."""
    v = col(c)
    return F.when(v.isNull(), v).when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)


def null_outside(c: ColumnOrName, lo: float, hi: float) -> Column:
    """NULL when outside [lo, hi]; the bounds themselves are kept."""
    v = col(c)
    return F.when(v.between(lo, hi), v)


def percent_to_fraction(c: ColumnOrName) -> Column:
    """A value above 1 is a percentage and is divided by 100."""
    v = col(c)
    return F.when(v > 1, v / 100.0).otherwise(v)


def date_key(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` as an integer; NULL for a NULL date."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(col(c), "month")


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half away from zero on the decimal form of the value."""
    return F.round(col(c), scale)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, 0 when den is not positive or NULL."""
    d = col(den)
    return F.when(d > 0, col(num).cast("double") / d).otherwise(F.lit(0.0))


def pct(num: ColumnOrName, den: ColumnOrName, scale: int = 2) -> Column:
    """round(100 * num / den, scale), 0 when den is not positive."""
    d = col(den)
    return F.when(d > 0, F.round(100.0 * col(num) / d, scale)).otherwise(F.lit(0.0))


def bands(value: ColumnOrName, rules: Iterable[tuple[str, object, str]], otherwise: str) -> Column:
    """First matching band wins; NULL falls to ``otherwise``.

    ``rules`` holds (operator, bound, label) with operators ``>=``, ``>``, ``<=``, ``<``, ``==``.
    """
    v = col(value)
    ops = {
        ">=": lambda b: v >= b,
        ">": lambda b: v > b,
        "<=": lambda b: v <= b,
        "<": lambda b: v < b,
        "==": lambda b: v == b,
    }
    expr = None
    for op, bound, label in rules:
        cond = ops[op](bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def quarter_label(c: ColumnOrName) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col(c)).cast("string"))


def year_quarter(c: ColumnOrName) -> Column:
    d = col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def lower_eq(c: ColumnOrName, text: str) -> Column:
    """Case-insensitive comparison with a literal."""
    return F.lower(col(c)) == text.lower()


__all__ = [
    "TRUE_WORDS", "FALSE_WORDS", "col", "clean_text", "title_case", "to_flag", "parse_iso_date",
    "to_number", "floor_zero", "floor_zero_long", "magnitude", "positive_or_null", "clamp",
    "null_outside", "percent_to_fraction", "date_key", "month_start", "round_half_up", "safe_div",
    "ratio_or_zero", "pct", "bands", "quarter_label", "year_quarter", "lower_eq",
]
