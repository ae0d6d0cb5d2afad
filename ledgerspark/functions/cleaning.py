"""Column expressions that clean and convert printed ledger values.

Every helper returns a native Catalyst expression (no Python UDF), so the
cleaning of billions of cells stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: the White_Space
# property, the Z separators and the ASCII information separators 0x1C-0x1F.
_WS = r"[\s\x{1C}-\x{1F}\p{Z}]"
TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# Decimal scale used before rounding to cents, so that rounding happens once
# on the exact printed value.
_EXACT = "decimal(38,12)"
MONEY = "decimal(18,2)"


def clean_text(col: Column) -> Column:
    """Null becomes '' and surrounding Unicode white space is removed."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), TRIM_PATTERN, "")


def clean_cells(cells: Column) -> Column:
    """Apply :func:`clean_text` to every element of an array of cells."""
    return F.transform(cells, clean_text)


def cell(cells: Column, n: int) -> Column:
    """Cleaned text of 0-based cell ``n``; '' when the row is narrower."""
    return clean_text(F.get(cells, n))


def raw_cell(cells: Column, n: int) -> Column:
    """Untrimmed cell ``n`` (null when missing or empty)."""
    return F.get(cells, n)


def kind(kinds: Column, n: int) -> Column:
    """Kind tag of cell ``n``: 's' text or empty, 'n' number, 'd' datetime."""
    return F.coalesce(F.get(kinds, n), F.lit("s"))


def is_blank(col: Column) -> Column:
    return col == F.lit("")


def date_like(c0: Column) -> Column:
    """True for all digits, three digit groups joined by '/', or a first word
    made of three digit groups joined by '-' (input already trimmed)."""
    return (
        c0.rlike(r"^[0-9]+$")
        | c0.rlike(r"^[0-9]+/[0-9]+/[0-9]+$")
        | F.substring_index(c0, " ", 1).rlike(r"^[0-9]+-[0-9]+-[0-9]+$")
    )


def _pad2(col: Column) -> Column:
    # Left zero padding to at least 2 characters, never truncating.
    return F.when(F.length(col) < 2, F.lpad(col, 2, "0")).otherwise(col)


def _dmy(day: Column, month: Column, year: Column) -> Column:
    return F.concat_ws("/", _pad2(day), _pad2(month), year)


def normalize_ledger_date(c0: Column) -> Column:
    """Rewrite the account ledger's mixed date spellings as dd/MM/yyyy.

    First match wins: datetime text (year-month-day first word), three '-'
    groups with a 4-digit year first or last, three '/' groups day-first with
    '20' before a 2-digit year, bare digits of length 8, 6, 5 or 4; anything
    else is returned unchanged. No calendar check is made.
    """
    first_word = F.substring_index(c0, " ", 1)
    ymd_re = r"^([0-9]+)-([0-9]+)-([0-9]+)$"
    dash_re = r"^([0-9]+)-([0-9]+)-([0-9]+)$"
    slash_re = r"^([0-9]+)/([0-9]+)/([0-9]+)$"

    def grp(col, pattern, i):
        return F.regexp_extract(col, pattern, i)

    slash_year = grp(c0, slash_re, 3)
    return (
        F.when(c0 == "", F.lit(""))
        .when(
            c0.contains("-") & c0.contains(":") & first_word.rlike(ymd_re),
            _dmy(grp(first_word, ymd_re, 3), grp(first_word, ymd_re, 2), grp(first_word, ymd_re, 1)),
        )
        .when(
            c0.rlike(dash_re) & (F.length(grp(c0, dash_re, 1)) == 4),
            _dmy(grp(c0, dash_re, 3), grp(c0, dash_re, 2), grp(c0, dash_re, 1)),
        )
        .when(
            c0.rlike(dash_re) & (F.length(grp(c0, dash_re, 3)) == 4),
            _dmy(grp(c0, dash_re, 1), grp(c0, dash_re, 2), grp(c0, dash_re, 3)),
        )
        .when(
            c0.rlike(slash_re),
            _dmy(
                grp(c0, slash_re, 1),
                grp(c0, slash_re, 2),
                F.when(F.length(slash_year) == 2, F.concat(F.lit("20"), slash_year)).otherwise(slash_year),
            ),
        )
        .when(
            c0.rlike(r"^[0-9]{8}$"),
            F.concat_ws("/", F.substring(c0, 1, 2), F.substring(c0, 3, 2), F.substring(c0, 5, 4)),
        )
        .when(
            c0.rlike(r"^[0-9]{6}$"),
            F.concat_ws("/", F.substring(c0, 1, 2), F.substring(c0, 3, 2), F.concat(F.lit("20"), F.substring(c0, 5, 2))),
        )
        .when(
            c0.rlike(r"^[0-9]{5}$"),
            F.concat_ws(
                "/",
                F.concat(F.lit("0"), F.substring(c0, 1, 1)),
                F.substring(c0, 2, 2),
                F.concat(F.lit("20"), F.substring(c0, 4, 2)),
            ),
        )
        .when(
            c0.rlike(r"^[0-9]{4}$"),
            F.concat_ws(
                "/",
                F.concat(F.lit("0"), F.substring(c0, 1, 1)),
                F.concat(F.lit("0"), F.substring(c0, 2, 1)),
                F.concat(F.lit("20"), F.substring(c0, 3, 2)),
            ),
        )
        .otherwise(c0)
    )


def datetime_cell_to_dmy(text: Column) -> Column:
    """A datetime cell written 'yyyy-MM-dd HH:mm:ss' as dd/MM/yyyy."""
    return F.concat_ws("/", F.substring(text, 9, 2), F.substring(text, 6, 2), F.substring(text, 1, 4))


def datetime_cell_to_period(text: Column) -> Column:
    """A datetime cell written 'yyyy-MM-dd HH:mm:ss' as yyyyMM."""
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2))


def normalize_party_date(c0: Column, c0_kind: Column, pivot: int = 50) -> Column:
    """Party-ledger date: a datetime cell as dd/MM/yyyy, or exactly six digits
    read DDMMYY where years above ``pivot`` are 19xx and others 20xx; else null."""
    yy = F.substring(c0, 5, 2)
    century = F.when(yy.cast("int") > F.lit(pivot), F.lit("19")).otherwise(F.lit("20"))
    return (
        F.when(c0_kind == "d", datetime_cell_to_dmy(c0))
        .when(
            c0.rlike(r"^[0-9]{6}$"),
            F.concat_ws("/", F.substring(c0, 1, 2), F.substring(c0, 3, 2), F.concat(century, yy)),
        )
    )


def due_date(text: Column, text_kind: Column) -> Column:
    """A due date cell as a date: a datetime cell, or text written dd/MM/yyyy
    that is a real day; else null."""
    return F.when(text_kind == "d", F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).otherwise(full_date(text))


def full_date(text: Column) -> Column:
    """Text written exactly dd/MM/yyyy as a date; null when it is no real day."""
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))


def _round_cents(text: Column) -> Column:
    """Exact decimal text rounded half-up to cents; null when not a number."""
    exact = text.try_cast(_EXACT)
    return F.round(exact, 2).try_cast(MONEY)


def ledger_amount(text: Column) -> Column:
    """Account-ledger amount: French or dot-decimal text, symbols ignored.

    Remove all white space; with a comma, drop the dots and turn commas into
    dots; otherwise drop the dots when there are several; keep digits, '.'
    and '-'; read the number, rounded half-up to cents. Failure gives 0.
    """
    t = F.coalesce(text, F.lit(""))
    normalized = (
        F.when(t.contains(","), F.translate(t, ",.", "."))
        .when(F.length(t) - F.length(F.translate(t, ".", "")) > 1, F.translate(t, ".", ""))
        .otherwise(t)
    )
    # White space goes with the other symbols. What is kept is a number or fails to
    # convert, so that each amount passes one pattern only.
    kept = F.regexp_replace(normalized, r"[^0-9.\-]", "")
    return F.coalesce(_round_cents(kept), F.lit(0).cast(MONEY))


def party_amount(text: Column, text_kind: Column) -> Column:
    """Party-ledger amount: a number cell is its number; text drops ASCII
    spaces and every dot (thousands marks) and reads commas as decimal points.
    Failure gives 0; rounded half-up to cents."""
    t = F.coalesce(text, F.lit(""))
    as_text = F.translate(F.translate(F.translate(t, " ", ""), ".", ""), ",", ".")
    number_re = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = F.when(
        text_kind == "n",
        F.when(t.rlike(number_re), _round_cents(t)),
    ).otherwise(F.when(as_text.rlike(number_re), _round_cents(as_text)))
    return F.coalesce(value, F.lit(0).cast(MONEY))


def flat_amount(text: Column) -> Column:
    """Amount of a flat (headed) table: decimal text to cents, blank 0, else 0."""
    t = F.coalesce(text, F.lit(""))
    return F.coalesce(
        F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), _round_cents(t)),
        F.lit(0).cast(MONEY),
    )


def is_flat_amount_error(text: Column) -> Column:
    """True when a trimmed flat amount is non-blank and not a plain decimal
    (optional sign, digits, optional '.' and digits)."""
    return (text != "") & ~text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def flat_amount_strict(text: Column) -> Column:
    """Flat amount accepted at warehouse load: blank 0, plain decimal to cents."""
    return F.when(text == "", F.lit(0).cast(MONEY)).otherwise(_round_cents(text))


# Accounting classes of the French chart by first digit of the account.
ACCOUNT_CLASSES = {
    "1": "Classe 1 - Capitaux",
    "2": "Classe 2 - Immobilisations",
    "3": "Classe 3 - Stocks",
    "4": "Classe 4 - Tiers",
    "5": "Classe 5 - Trésorerie",
    "6": "Classe 6 - Charges",
    "7": "Classe 7 - Produits",
    "8": "Classe 8 - Comptes spéciaux",
    "9": "Classe 9 - Analytique",
}
OTHER_CLASS = "Autre"


def account_class(compte: Column) -> Column:
    """Accounting class from the first character of an account number."""
    mapping = F.create_map(*[x for k, v in ACCOUNT_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.substring(F.coalesce(compte, F.lit("")), 1, 1)), F.lit(OTHER_CLASS))


def day_first_date(text: Column) -> Column:
    """dd/MM/yyyy text (one-digit day or month allowed) as a date; a 2-digit
    year or an impossible date gives null."""
    t = F.coalesce(text, F.lit(""))
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))


def yyyymm(col: Column) -> Column:
    return F.date_format(col, "yyyyMM")
