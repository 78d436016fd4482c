"""Text clean-up expressions: missing-value tokens and Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MISSING_TOKENS

# Leading or trailing characters with the Unicode White_Space property
# (tab, line breaks, no-break space, ideographic space, ...). ``\z`` anchors at
# the true end of the text, so a final line break is stripped as well.
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def null_missing_tokens(col: Column) -> Column:
    """Null a value that is exactly one of the missing-value tokens; pass others unchanged."""
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing and case."""
    return F.regexp_replace(col, _OUTER_WHITE_SPACE, "")


def normalize_label(col: Column) -> Column:
    """Null becomes '' and surrounding white space goes (descriptions, countries)."""
    return strip_white_space(F.coalesce(col, F.lit("")))
