"""Typed views of raw transaction and user lines.

Inputs are DataFrames with a string column ``line`` (usually also ``src`` and
``line_no``, as the text reader gives them). The functions add typed columns
and validity flags; nothing is filtered, so callers decide whether a bad line
is skipped, set aside or fatal.

Transaction lines hold ``transaction_id quantity user_id price product`` and
user lines ``user_id email language country``; later fields are ignored.

Each field is read by one anchored regular expression over the line prefix.
The typed fields are produced once per line by a generator: Catalyst does not
copy a generator's expressions into the filters and projections above it, so
a line is parsed once however many checks use its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lines import SPACE_TAB_RUN, WHITESPACE_RUN, field_int, field_text, is_blank

TRANSACTION_FIELDS = ("transaction_id", "quantity", "user_id", "price", "product")
USER_FIELDS = ("user_id", "email", "language", "country")


def parse_once(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """``df`` plus the ``parsed`` columns, each evaluated exactly once per row."""
    record = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return df.select("*", F.inline(F.array(record)))


def _text(value: Column, repair: bool) -> Column:
    return F.make_valid_utf8(value) if repair else value


def purchases(
    lines: DataFrame,
    line: str = "line",
    fields: tuple[str, ...] = TRANSACTION_FIELDS,
    separator: str = WHITESPACE_RUN,
    repair: bool = False,
) -> DataFrame:
    """Add typed transaction columns and the flags ``blank``, ``valid`` and ``full``.

    ``valid`` (enough for the country jobs): not blank, and quantity and user id
    are integer text. ``full``: also transaction id and price are integer text
    and a product field exists (only when all five ``fields`` are read).
    ``fields`` names the typed columns to compute; quantity and user id are
    always read. ``separator`` lets the prefix reader split at spaces and tabs
    only. ``repair=True`` replaces invalid UTF-8 in the product text, for lines
    read from files without repair.
    """
    text = F.col(line)
    wanted = set(fields) | {"quantity", "user_id"}
    readers = {
        "transaction_id": lambda: field_int(text, 0, separator),
        "quantity": lambda: field_int(text, 1, separator),
        "user_id": lambda: field_int(text, 2, separator),
        "price": lambda: field_int(text, 3, separator),
        "product": lambda: _text(field_text(text, 4, separator), repair),
    }
    out = parse_once(lines, {name: read() for name, read in readers.items() if name in wanted})
    readable = F.col("quantity").isNotNull() & F.col("user_id").isNotNull()
    # A blank line has no fields, so a line with readable fields is never blank
    # and the blank test runs only on the few lines that fail to parse.
    out = out.withColumn("blank", F.when(readable, F.lit(False)).otherwise(is_blank(text)))
    out = out.withColumn("valid", readable)
    if wanted >= set(TRANSACTION_FIELDS):
        out = out.withColumn(
            "full",
            F.col("valid")
            & F.col("transaction_id").isNotNull()
            & F.col("price").isNotNull()
            & F.col("product").isNotNull(),
        )
    return out


def purchase_reason() -> Column:
    """Name of the first of fields 0 to 4 that fails, for a non-blank line that is not full."""
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("transaction_id"))
        .when(F.col("quantity").isNull(), F.lit("quantity"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("price").isNull(), F.lit("price"))
        .when(F.col("product").isNull(), F.lit("product"))
    )


def prefix_purchases(lines: DataFrame, line: str = "line") -> DataFrame:
    """The fast reader's view: quantity and user id from fields split at spaces and tabs only.

    Nothing after the user id is examined, so a line ending right after it is
    accepted. Blank lines are still flagged by the general blank rule.
    """
    return purchases(lines, line=line, fields=("quantity", "user_id"), separator=SPACE_TAB_RUN)


def shoppers(
    lines: DataFrame, line: str = "line", fields: tuple[str, ...] = USER_FIELDS, repair: bool = False
) -> DataFrame:
    """Add typed user columns and the flags ``blank`` and ``valid``.

    A valid user line has integer text in field 0 and a field 3 (the country).
    Email, language and country are kept exactly as written; ``repair=True``
    replaces invalid UTF-8 in them, for lines read from files without repair.
    ``fields`` names the typed columns to compute; user id and country are
    always read.
    """
    text = F.col(line)
    wanted = set(fields) | {"user_id", "country"}
    readers = {
        "user_id": lambda: field_int(text, 0),
        "email": lambda: _text(field_text(text, 1), repair),
        "language": lambda: _text(field_text(text, 2), repair),
        "country": lambda: _text(field_text(text, 3), repair),
    }
    out = parse_once(lines, {name: read() for name, read in readers.items() if name in wanted})
    valid = F.col("user_id").isNotNull() & F.col("country").isNotNull()
    # As for purchases: a line with a readable id is never blank.
    out = out.withColumn("blank", F.when(F.col("user_id").isNotNull(), F.lit(False)).otherwise(is_blank(text)))
    return out.withColumn("valid", valid)


def shopper_reason() -> Column:
    """Why a user line is rejected: ``blank``, ``bad_user_id`` or ``no_country``."""
    return (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("country").isNull(), F.lit("no_country"))
    )
