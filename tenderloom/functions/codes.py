"""Map source labels to standard codes and flags. All comparisons are exact matches."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, column

# Dutch yes/no values used in the source worksheet.
YES = "Ja"
NO = "Nee"


def recode_codelist(label: ColumnOrName, codes: Mapping[str, object]) -> Column:
    """Look up a label in ``codes``, returning null if it is unmapped."""
    if not codes:
        return F.lit(None).cast("string")
    lookup_map = F.create_map(
        *[F.lit(part) for entry in codes.items() for part in entry]
    )
    return F.try_element_at(lookup_map, column(label))


def yes_no_to_bool(flag: ColumnOrName) -> Column:
    """Map ``YES`` to true, ``NO`` to false and any other value to null."""
    return recode_codelist(flag, {YES: True, NO: False})


def flag_to_code(flag: ColumnOrName, code: str) -> Column:
    """Map ``YES`` to ``code`` and any other value, including ``NO``, to null."""
    return F.when(column(flag) == YES, code)


def equals_to_flag(label: ColumnOrName, value: str) -> Column:
    """Return true on a match and null otherwise, since a different label does not imply that the flag is false."""
    return F.when(column(label) == value, True)


def flag_to_text(
    flag: ColumnOrName, match_value: str, match_text: str, default_text: str
) -> Column:
    """Return ``match_text`` if the flag equals ``match_value``, otherwise ``default_text`` (also for null flags)."""
    return F.when(column(flag) == match_value, match_text).otherwise(default_text)


def classify_by_set(
    label: ColumnOrName, categories: Mapping[str, Collection[str]]
) -> Column:
    """Return the name of the first category containing the label, or an empty string if none does."""
    label = column(label)
    return F.coalesce(
        *[F.when(label.isin(*members), name) for name, members in categories.items()],
        F.lit("")
    )


def tag_when(kind: ColumnOrName, value: str, tag: ColumnOrName) -> Column:
    """Return ``tag`` if ``kind`` equals ``value``, otherwise an empty string."""
    return F.when(column(kind) == value, column(tag)).otherwise("")
