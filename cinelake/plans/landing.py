"""Raw landed JSON Lines: parsing, quarantine and landing diagnostics.

Raw film records arrive as lines of JSON Lines files under
``.../YYYY/MM/DD/run-N/parte_K.json``. The landing day, run folder and file
number are read from the path, and each line is parsed once into typed
fields plus a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.json import computed_once, film_line_struct, parsed_once

# Files are parte_K.json, or as Spark names them, part-K-....json.
_PATH = r"(\d{4})/(\d{2})/(\d{2})/([^/]+)/part(?:e_|-)(\d+)[^/]*\.[A-Za-z]+$"


def path_landing_date(path: str = "landing_path"):
    """Landing day taken from the ``YYYY/MM/DD`` folders of a path."""
    p = F.col(path)
    return F.make_date(
        F.regexp_extract(p, _PATH, 1).try_cast("int"),
        F.regexp_extract(p, _PATH, 2).try_cast("int"),
        F.regexp_extract(p, _PATH, 3).try_cast("int"),
    )


def path_run(path: str = "landing_path"):
    """Run folder name of a path, such as ``run-50000``."""
    return F.regexp_extract(F.col(path), _PATH, 4)


def path_part(path: str = "landing_path"):
    """File number K of ``parte_K``."""
    return F.regexp_extract(F.col(path), _PATH, 5).try_cast("int")


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Add ``landing_date``, ``run``, ``part`` and the parsed struct ``f`` to raw lines."""
    base = parsed_once(lines.select("landing_path", "line_no", "line"))
    # The typed struct is also computed once per row, so filters on its
    # reason or fields do not re-run the type checks.
    typed = computed_once(base, "f", film_line_struct("line", F.col("v")))
    return typed.select(
        "landing_path",
        "line_no",
        "line",
        path_landing_date().alias("landing_date"),
        path_run().alias("run"),
        path_part().alias("part"),
        "f",
    )


def readable_films(lines: DataFrame) -> DataFrame:
    """Parsed lines that are film records: quarantined lines removed."""
    return parse_landed_lines(lines).where(F.col("f.reason").isNull())


def landed_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as a film record, with the reason."""
    return parse_landed_lines(lines).where(F.col("f.reason").isNotNull()).select(
        "landing_path", "line_no", "line", "landing_date", F.col("f.reason").alias("reason")
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per landing day and reason: quarantined lines, the runs and files they
    came from, and their share of the day's lines. A daily health signal for
    the landing step."""
    p = parse_landed_lines(lines)
    per_day = p.groupBy("landing_date").agg(F.count(F.lit(1)).alias("_day_lines"))
    bad = p.where(F.col("f.reason").isNotNull()).groupBy("landing_date", F.col("f.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("run").alias("runs"),
        F.countDistinct("landing_path").alias("files"),
    )
    return bad.join(per_day, "landing_date").select(
        "landing_date", "reason", "lines", "runs", "files", (F.col("lines") / F.col("_day_lines")).alias("share")
    )


def landing_duplication_report(lines: DataFrame) -> DataFrame:
    """Per landed run: files, lines, distinct lines, films, repeated lines, and
    whether every file repeats all lines of the file before it (a run whose
    writer never reset its buffer).

    A run is cumulative when it has a file 1 and each file K >= 1 begins with
    every line of file K-1 in order. Lines are compared by position: line n of
    file K-1 must equal line n of file K, and file K must be at least as long.
    That is one self-join on (run, K-1 = K, line_no), so no run is collected
    into one task.
    """
    p = parse_landed_lines(lines)
    per_run = p.groupBy("run").agg(
        F.min("landing_date").alias("landing_date"),
        F.countDistinct("part").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line").alias("distinct_lines"),
        F.countDistinct(F.when(F.col("f.reason").isNull(), F.col("f.id"))).alias("films"),
        F.max(F.when(F.col("part") == 1, True).otherwise(False)).alias("has_file_1"),
    )
    cur = p.select("run", "part", "line_no", "line")
    prev = cur.select(
        "run",
        (F.col("part") + 1).alias("part"),
        "line_no",
        F.col("line").alias("prev_line"),
    )
    # Every line of file K-1 must reappear at the same line number in file K,
    # for each file K >= 1 that exists.
    files = p.select("run", "part").distinct()
    needed = prev.join(files, ["run", "part"], "inner").where(F.col("part") >= 1)
    broken = (
        needed.join(cur, ["run", "part", "line_no"], "left")
        .where(F.col("line").isNull() | (F.col("line") != F.col("prev_line")))
        .select("run")
        .distinct()
        .withColumn("broken", F.lit(True))
    )
    return (
        per_run.join(broken, "run", "left")
        .select(
            "landing_date",
            "run",
            "files",
            "lines",
            "distinct_lines",
            "films",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
            (F.col("has_file_1") & F.col("broken").isNull()).alias("cumulative"),
        )
    )


def dedupe_landed_films(lines: DataFrame) -> DataFrame:
    """Each film once per landed run: the readable line with the smallest file
    number, then line number. Repairs runs whose files repeat earlier lines."""
    p = readable_films(lines).where(F.col("f.id").isNotNull())
    w = Window.partitionBy("run", F.col("f.id")).orderBy("part", "line_no")
    return (
        p.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("run", F.col("f.id").alias("id"), "landing_date", "landing_path", "line_no", "line")
    )


# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----

# Landed lines with their landing day and whether they hold one JSON object.
LANDED_LINES_SQL = r"""
SELECT landing_path, line_no, line,
       make_date(CAST(regexp_extract(landing_path, '(\d{4})/(\d{2})/(\d{2})/([^/]+)/parte_(\d+)\.[A-Za-z]+$', 1) AS INTEGER),
                 CAST(regexp_extract(landing_path, '(\d{4})/(\d{2})/(\d{2})/([^/]+)/parte_(\d+)\.[A-Za-z]+$', 2) AS INTEGER),
                 CAST(regexp_extract(landing_path, '(\d{4})/(\d{2})/(\d{2})/([^/]+)/parte_(\d+)\.[A-Za-z]+$', 3) AS INTEGER)) AS landing_date,
       coalesce(json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) = 'OBJECT', false) AS is_object,
       CASE WHEN coalesce(json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) = 'OBJECT', false)
            THEN line ELSE '{}' END AS obj
FROM landed_movie_lines
"""

# A field is well typed when missing, JSON null, or of its JSON type.
_NUMBER_OK = "coalesce(json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)"
_BOOLEAN_OK = "coalesce(json_type(obj, '$.{f}') IN ('BOOLEAN', 'NULL'), true)"
_STRING_OK = "coalesce(json_type(obj, '$.{f}') IN ('VARCHAR', 'NULL'), true)"
WELL_TYPED_SQL = " AND ".join(
    [_NUMBER_OK.format(f=f) for f in ("Ano", "Genre_ID", "id", "vote_count", "budget", "runtime", "revenue", "popularity", "vote_average")]
    + [_BOOLEAN_OK.format(f="adult")]
    + [_STRING_OK.format(f=f) for f in ("title", "release_date", "imdb_id")]
)

# Landed lines that cannot be read as a film record, with the reason.
LANDED_LINE_QUARANTINE_SQL = f"""
WITH l AS ({LANDED_LINES_SQL})
SELECT landing_path, line_no, line, landing_date,
       CASE WHEN NOT is_object THEN 'not_json' ELSE 'bad_type' END AS reason
FROM l
WHERE NOT is_object OR NOT ({WELL_TYPED_SQL})
"""


_PATH_SQL = r"'(\d{4})/(\d{2})/(\d{2})/([^/]+)/parte_(\d+)\.[A-Za-z]+$'"

# Landed lines with run, file number, readability and the film id of readable lines.
RUN_LINES_SQL = f"""
WITH l AS ({LANDED_LINES_SQL})
SELECT *, regexp_extract(landing_path, {_PATH_SQL}, 4) AS run,
       CAST(regexp_extract(landing_path, {_PATH_SQL}, 5) AS INTEGER) AS part,
       is_object AND {WELL_TYPED_SQL} AS readable,
       CASE WHEN is_object AND {WELL_TYPED_SQL}
            THEN CAST(trunc(CAST(json_extract(obj, '$.id') AS DOUBLE)) AS BIGINT) END AS film_id
FROM l
"""

# Per landed run: files, lines, repeats, films and whether files repeat earlier ones.
LANDING_DUPLICATION_REPORT_SQL = f"""
WITH l AS ({RUN_LINES_SQL}),
files AS (SELECT DISTINCT run, part FROM l),
broken AS (
  SELECT DISTINCT p.run
  FROM l p JOIN files f ON f.run = p.run AND f.part = p.part + 1
  LEFT JOIN l c ON c.run = p.run AND c.part = p.part + 1 AND c.line_no = p.line_no
  WHERE c.line IS NULL OR c.line <> p.line
)
SELECT min(landing_date) AS landing_date, l.run, count(DISTINCT part) AS files, count(*) AS lines,
       count(DISTINCT line) AS distinct_lines, count(DISTINCT film_id) AS films,
       count(*) - count(DISTINCT line) AS repeated_lines,
       bool_or(part = 1) AND NOT bool_or(broken.run IS NOT NULL) AS cumulative
FROM l LEFT JOIN broken ON l.run = broken.run
GROUP BY l.run
"""

# Each film once per landed run: the readable line with the smallest file number, then line number.
DEDUPE_LANDED_FILMS_SQL = f"""
WITH l AS ({RUN_LINES_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run, film_id ORDER BY part, line_no) AS rn
  FROM l WHERE readable AND film_id IS NOT NULL
)
SELECT run, film_id AS id, landing_date, landing_path, line_no, line FROM r WHERE rn = 1
"""
