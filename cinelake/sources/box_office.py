"""Box-office files: whole CSV texts received as single values.

Each file is split into records and fields with JVM-side string functions,
so many files parse in parallel and no file goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN

# Record separators: CRLF, a bare CR or a bare LF.
RECORD_SEPARATOR = r"\r\n|\r|\n"
# One CSV field after its comma: a quoted field with doubled quotes inside, or bare text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def _field(fields, i: int):
    return F.get(fields, F.lit(i))


def scan_actor_benchmark(files: DataFrame) -> DataFrame:
    """Typed per-artist records of every received box-office file.

    Columns: file_name, received_at, record_no (1 for the first data
    record), actor, total_gross, number_of_movies, average_per_movie,
    top_movie, top_movie_gross. Decimal fields may end in a space; a field
    that is missing or not a number gives null.
    """
    records = files.select(
        "file_name",
        "received_at",
        F.posexplode(F.split(F.col("content"), RECORD_SEPARATOR)).alias("pos", "record"),
    ).where((F.col("pos") > 0) & (F.col("record") != ""))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_PATTERN), 1)
    parsed = records.select(
        "file_name",
        "received_at",
        F.col("pos").cast("int").alias("record_no"),
        F.transform(fields, lambda f: _clean(f)).alias("f"),
    )

    def dec(i: int):
        v = _field(F.col("f"), i)
        return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("decimal(12,2)"))

    def integer(i: int):
        v = _field(F.col("f"), i)
        return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("int"))

    return parsed.select(
        "file_name",
        "received_at",
        "record_no",
        _field(F.col("f"), 0).alias("actor"),
        dec(1).alias("total_gross"),
        integer(2).alias("number_of_movies"),
        dec(3).alias("average_per_movie"),
        _field(F.col("f"), 4).alias("top_movie"),
        dec(5).alias("top_movie_gross"),
    )


def _clean(f):
    """Field text without surrounding spaces; quoted fields lose their quotes
    and doubled quotes become one."""
    t = F.btrim(f, F.lit(" "))
    quoted = t.startswith(F.lit('"')) & t.endswith(F.lit('"')) & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, F.btrim(inner, F.lit(" "))).otherwise(t)
