"""Deterministic identifiers for processes, releases, awards and regions."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, column


def prefix_id(key: ColumnOrName, prefix: Column | str) -> Column:
    """Build a process ID by joining the publisher prefix and key with one hyphen. Return null for a null key."""
    return F.concat(
        F.regexp_replace(F.lit(prefix), r"-\z", ""), F.lit("-"), column(key)
    )


def award_id(supplier: ColumnOrName, serial: ColumnOrName, lot: ColumnOrName) -> Column:
    """Join the supplier, row serial number and optional lot with hyphens. Return null for a null supplier."""
    supplier = column(supplier)
    return F.when(
        supplier.isNotNull(),
        F.concat_ws("-", supplier, column(serial).cast("string"), column(lot)),
    )


def cell_digest(columns: Sequence[ColumnOrName]) -> Column:
    """Compute a 64-bit hash of string columns.

    Spark's hash skips nulls, so each value is followed by a delimiter whose bytes cannot occur in valid text.
    This ensures that moving a value into an adjacent null column changes the digest.
    """
    delimiter = F.lit(-1)
    return F.xxhash64(*[part for col in columns for part in (column(col), delimiter)])


def release_id(
    publication_id: ColumnOrName, digest: ColumnOrName, serial: ColumnOrName
) -> Column:
    """Build a release ID from the publication ID and a 16-digit hex hash of the row digest and serial number.

    The serial number distinguishes otherwise identical rows.
    """
    hex_hash = F.lpad(
        F.lower(F.hex(F.xxhash64(column(digest), column(serial)))), 16, "0"
    )
    return F.concat(column(publication_id), F.lit("-"), hex_hash)


def release_tags(supplier: ColumnOrName) -> Column:
    """Return ``["tender", "award"]`` if the supplier is not null, otherwise ``["tender"]``."""
    return F.when(column(supplier).isNotNull(), F.lit(["tender", "award"])).otherwise(
        F.lit(["tender"])
    )


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts without a separator. Return null if any part is null."""
    return F.concat(*map(column, parts))


def composite_id(*parts: ColumnOrName) -> Column:
    """Build a collision-free composite ID by URL-encoding the parts and joining them with slashes.

    Return null if any part is null.
    """
    first, *rest = [F.url_encode(column(part)) for part in parts]
    return F.concat(first, *[F.concat(F.lit("/"), part) for part in rest])


def template_code(template: str, properties: ColumnOrName) -> Column:
    """Render a template such as ``{dept_code}-{district_code}`` from a struct or map of properties."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(column(properties)[field].cast("string"))
    return F.concat(*parts)
