"""Days of sample dates, which collectors write in two forms."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"
DAY_AND_TIME = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
SHORT_DAY = rf"(?i)^\d\d-({MONTHS.replace(' ', '|')})-\d\d\z"


def sample_day(value: Column) -> Column:
    """The day of '2025-01-31 08:00:00' or '31-Jan-25'; any other text is no date (null)."""
    month = ((F.position(F.upper(F.substring(value, 4, 3)), F.lit(MONTHS)) + 3) / 4).cast("int").cast("string")
    written_out = F.concat(F.lit("20"), F.substring(value, 8, 2), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"),
                           F.substring(value, 1, 2))
    text = F.when(value.rlike(DAY_AND_TIME), F.substring(value, 1, 10)).when(value.rlike(SHORT_DAY), written_out)
    return text.try_cast("date")
