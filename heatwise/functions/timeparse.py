"""Parsing reading times.

A reading time is ISO text: ``YYYY-MM-DD``, then ``T`` or one space, then ``hh:mm:ss``,
optionally a fraction of 1 to 6 digits, optionally a zone ``Z`` or ``+hh:mm``/``-hh:mm``.
Text without a zone is UTC. Anything else gives null. The shape is checked with a regular
expression first, because Spark's string-to-timestamp cast accepts looser forms (one-digit
months, missing seconds, surrounding spaces, extra fraction digits).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column | str) -> Column:
    """The UTC instant a reading's timestamp text spells, or null when it is not valid.

    Text without a zone gets a ``Z`` appended, so the result does not depend on the session
    time zone. Impossible dates and times (month 13, 30 February, hour 99) give null through
    ``try_cast``.
    """
    t = F.col(text) if isinstance(text, str) else text
    zoned = F.when(t.rlike(HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME), zoned.try_cast("timestamp"))
