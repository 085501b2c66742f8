"""Column expressions that clean and type the raw text of a cut.

Every function takes and returns a ``Column`` built from native Spark
expressions, so the cleaning stays inside whole-stage code generation and
never leaves the JVM. The rules are deliberately narrow: a value either has
one of the accepted shapes or becomes NULL; nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight business columns of a cut, in file order.
BUSINESS_COLUMNS = (
    "id_cliente",
    "date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
)

# Columns that identify a transaction (its key) and columns whose change is a correction.
KEY_COLUMNS = ("id_cliente", "movement_date", "product", "fund", "type")
VALUE_COLUMNS = ("amount", "description", "commercial_name")

# Direction synonyms, after trimming and lower-casing.
INFLOW_WORDS = ("entrada", "in")
OUTFLOW_WORDS = ("salida", "out")
INFLOW = "entrada"
OUTFLOW = "salida"

# Hash format: NULL parts are written as this marker and parts are joined by the separator.
NULL_MARKER = "~"
SEPARATOR = "|"

# ASCII whitespace; a no-break space is deliberately not part of it.
_ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# \z anchors at the very end: Java's $ would also accept a trailing newline.
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim ASCII spaces at both ends; an empty result becomes NULL. Case is kept."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def has_client(raw_id: Column | str) -> Column:
    """True when the raw client id carries something besides spaces."""
    return blank_to_null(raw_id).isNotNull()


def parse_movement_date(raw: Column | str) -> Column:
    """Text starting with a valid YYYY-MM-DD, or exactly DD/MM/YYYY, as a date; else NULL.

    The input is not trimmed, and impossible calendar dates become NULL.
    """
    c = _col(raw)
    return (
        F.when(c.rlike(_ISO_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .when(c.rlike(_DMY_DATE), F.try_to_date(c, "dd/MM/yyyy"))
    )


def parse_amount(raw: Column | str) -> Column:
    """Text of the exact shape -?digits(.digits)? as decimal(18,2), rounded half away from zero.

    Signs other than a leading minus, leading dots, exponents, separators,
    currency marks and padding give NULL, as does overflow.
    """
    c = _col(raw)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(AMOUNT_TYPE))


def normalize_fund(raw: Column | str) -> Column:
    """Collapse ASCII whitespace runs to one space, trim, blank to NULL, lower-case."""
    collapsed = F.regexp_replace(_col(raw), _ASCII_WHITESPACE_RUN, " ")
    return F.lower(blank_to_null(collapsed))


def normalize_type(raw: Column | str) -> Column:
    """Map direction synonyms to ``entrada`` or ``salida``; anything else is NULL."""
    word = F.lower(F.trim(_col(raw)))
    return (
        F.when(word.isin(*INFLOW_WORDS), F.lit(INFLOW))
        .when(word.isin(*OUTFLOW_WORDS), F.lit(OUTFLOW))
    )


def normalize_commercial_name(raw: Column | str) -> Column:
    """Trim, blank to NULL, lower-case; inner whitespace is kept."""
    return F.lower(blank_to_null(raw))


def cleaned_columns() -> list[Column]:
    """The eight cleaned business columns, computed from the raw text columns."""
    return [
        blank_to_null("id_cliente").alias("id_cliente"),
        parse_movement_date("date").alias("movement_date"),
        blank_to_null("product").alias("product"),
        parse_amount("amount").alias("amount"),
        blank_to_null("description").alias("description"),
        normalize_fund("fund").alias("fund"),
        normalize_type("type").alias("type"),
        normalize_commercial_name("commercial_name").alias("commercial_name"),
    ]


def _hash_part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_MARKER))


def fingerprint(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``, NULL written as ``~``.

    Dates print as YYYY-MM-DD and decimal(18,2) amounts with two decimals, so
    ``100`` and ``100.00`` hash alike.
    """
    return F.md5(F.concat_ws(SEPARATOR, *[_hash_part(_col(c)) for c in cols]))


def transaction_id() -> Column:
    """Identity hash of the cleaned key columns."""
    return fingerprint(*KEY_COLUMNS)


def row_hash() -> Column:
    """Change hash of the cleaned value columns."""
    return fingerprint(*VALUE_COLUMNS)
