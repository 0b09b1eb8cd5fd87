"""Send-timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import SEND_TIMESTAMP_FORMAT, SEND_TIMESTAMP_SHAPE


def parse_send_timestamp(text: Column) -> Column:
    """ISO-8601 text with a zone to an instant, or NULL; never an error.

    The whole text must be ``yyyy-MM-dd'T'HH:mm:ss``, optionally a fraction of
    1 to 9 digits, then ``Z`` or ``+HH:MM``/``-HH:MM``, with a real date and
    time.  The shape test runs first so that lenient parser paths (for example
    words such as ``yesterday``) can never produce a value; digits beyond the
    microsecond are truncated.
    """
    return F.when(
        text.rlike(SEND_TIMESTAMP_SHAPE),
        F.try_to_timestamp(text, F.lit(SEND_TIMESTAMP_FORMAT)),
    )
