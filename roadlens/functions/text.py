"""Text cleaning and lenient typing of export values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the export files, compared before stripping.
NULL_SENTINELS = ["NA", "N/A", "NA/NA", ""]

# White space removed around values: space, tab, LF, VT, FF, CR, the
# separators 0x1C-0x1F, NEL (0x85) and the no-break space (0xA0).
WS_CLASS = r"[\x09-\x0D\x1C-\x20\x85\xA0]"
STRIP_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+\z"

# Leading integer (optional sign and digits) and leading decimal number.
LEADING_INT = r"^[+-]?[0-9]+"
LEADING_REAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_REAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as a character set, for trimming without a regex.
WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def has_value(c: Column | str) -> Column:
    """Whether cleaning leaves a text: the value is there and is no sentinel."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(NULL_SENTINELS)


def clean_text(c: Column | str) -> Column:
    """Null for a missing value or an exact sentinel, else the stripped text.

    Sentinels are matched before stripping, so a padded `` NA `` stays the
    text ``NA`` and a field of blanks becomes empty text.
    """
    c = _col(c)
    return F.when(c.isNull() | c.isin(NULL_SENTINELS), F.lit(None).cast("string")).otherwise(
        strip_ws(c)
    )


def lenient_int(c: Column | str) -> Column:
    """The leading optional sign and digits as a long; 0 for junk; null stays null."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.coalesce(F.regexp_extract(c, LEADING_INT, 0).try_cast("long"), F.lit(0).cast("long")),
    )


def lenient_real(c: Column | str) -> Column:
    """Decimal comma read as a point, then the leading decimal number; 0.0 for junk."""
    c = F.translate(_col(c), ",", ".")
    return F.when(
        c.isNotNull(),
        F.coalesce(F.regexp_extract(c, LEADING_REAL, 0).try_cast("double"), F.lit(0.0)),
    )


def decimal_comma_number(c: Column | str) -> Column:
    """The whole text as a number, with `,` read as `.`; null when it is not one."""
    c = F.translate(_col(c), ",", ".")
    return F.when(c.rlike(WHOLE_REAL), c.try_cast("double"))


def yes_no_flag(c: Column | str, default: bool | None = None) -> Column:
    """``Sim`` is true, ``Não`` is false, anything else the default."""
    c = _col(c)
    return (
        F.when(c == "Sim", F.lit(True))
        .when(c == "Não", F.lit(False))
        .otherwise(F.lit(default).cast("boolean"))
    )


def strict_long(c: Column | str, what: str) -> Column:
    """A whole number as a long; a non-null value that is not one fails the job.

    Scientific notation such as ``1e+05`` is accepted when it is integral.
    """
    c = _col(c)
    as_decimal = c.try_cast("decimal(38,9)")
    value = F.coalesce(
        c.try_cast("long"),
        F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("long")),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(value.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), c)))
        .otherwise(value)
    )


def strict_date(c: Column | str, what: str) -> Column:
    """An ISO ``yyyy-MM-dd`` date; a non-null value that is not one fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(
            ~c.rlike(ISO_DATE),
            F.raise_error(F.concat(F.lit(f"{what} is not an ISO date: "), c)),
        )
        .otherwise(F.to_date(c, "yyyy-MM-dd"))
    )


def normalize_header_name(c: Column | str) -> Column:
    """Header field to column name: stripped, then each inner space as ``_``."""
    return F.translate(strip_ws(c), " ", "_")
