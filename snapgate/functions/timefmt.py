"""Wall-clock formatting of instants.

The metadata catalog takes New York wall time followed by a literal 'Z'
(``yyyy-MM-dd'T'HH:mm:ss'Z'``); the map portal the same without the 'Z'.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
WALL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def wall_time(spark: SparkSession, instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """An instant (``timestamp``) rendered as wall time in ``zone``, whatever the
    session time zone is."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    local = F.convert_timezone(F.lit(session_tz), F.lit(zone), instant.cast("timestamp_ntz"))
    return F.date_format(local, WALL_FORMAT)
