"""Label cleaning: the text of group and metric cells, and name normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space (tabs, no-break spaces, line breaks) plus the ASCII
# separators 0x1C-0x1F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(col: Column) -> Column:
    """Remove white space at both ends only; case and inner spaces stay."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def collapse_spaces(col: Column) -> Column:
    """Collapse every inner run of white space to one ASCII space."""
    return F.regexp_replace(col, r"(?U)[\s\x1c-\x1f]+", " ")


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form, so a decomposed accent equals its composed letter."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def canonical_name(col: Column) -> Column:
    """Comparison form of a name: NFC, inner white space collapsed, upper case."""
    return F.upper(collapse_spaces(nfc(col)))


def column_label(name: str) -> str:
    """Lower-case ASCII column label of a display name: 'IPÊ TELECOM' -> 'ipe_telecom'."""
    ascii_text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    out = "".join(ch if ch.isalnum() else "_" for ch in ascii_text.lower())
    return "_".join(part for part in out.split("_") if part)
