"""Key/value text lines for bulk loading: ``key TAB value``, one per line.

A line loads when it has a tab that is not its first character: the key is the text
before the first tab, the value everything after it (possibly empty, possibly holding more
tabs). Keys are kept exactly as written (no trimming or case folding). A trailing carriage
return is not part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import after_first, before_first, strip_cr


def read_key_values(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, key, value`` for every line that loads."""
    text = strip_cr("line")
    return (lines.where(F.instr(text, "\t") > 1)
            .select("file_name", "line_no", before_first(text, "\t").alias("key"),
                    after_first(text, "\t").alias("value")))


def key_value_rejects(lines: DataFrame) -> DataFrame:
    """Lines the load drops: ``no_tab`` (empty lines included) or ``empty_key``; as stored."""
    text = strip_cr("line")
    pos = F.instr(text, "\t")
    reason = F.when(pos == 0, F.lit("no_tab")).when(pos == 1, F.lit("empty_key"))
    return (lines.select("file_name", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))
