"""The main chain as one job: crawl the catalogue, land the films as raw files, clean the files into a trusted snapshot.

Every response is written to a log before anything is done with it. What the log holds is
never requested again, neither by a later step nor after a restart; a restart repeats at
most the requests of the one write that was cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.json import listing_body
from cinelake.plans import ingest, jobs, trusted
from cinelake.sources import api, files
from cinelake.sources.landed_text import read_landed_files
from cinelake.sources.responses import LiveApi, StoredApi

#: Folder of the raw film files below a lake's root.
RAW_FILMS = "raw/movies/json"
_DETAILS = "request_id long, id long, status int, body string, fetched_at timestamp"


def crawl_listings(
    source: LiveApi | StoredApi, log: str, run_id: int, years: tuple[int, ...] = api.DEFAULT_YEARS,
    genres: tuple[int, ...] = api.DEFAULT_GENRES, max_pages: int = api.MAX_PAGES,
) -> DataFrame:
    """Walk the listing of each year and genre page by page; all responses of the run, in the form of ``listing_pages``.

    Each round requests the next page of every walk that goes on and adds the responses to ``log``. A walk
    ends at a failed page, after a page that is the last by its own body, or after ``max_pages``."""
    spark, walks = source.spark, {(y, g): 1 for y in years for g in genres}
    while True:
        # One row for each walk: as many as there are years and genres asked for.
        pages = _log(spark, log, api.PAGE_SCHEMA).where(F.col("run_id") == run_id)
        body = listing_body("body")
        last = F.max_by(F.struct((F.col("status") == 200).alias("ok"), body["total_pages"].alias("total")), "page").alias("last")
        for r in pages.groupBy("Ano", "Genre_ID").agg(F.max("page").alias("page"), last).collect():
            ended = not r.last.ok or r.page >= max_pages or (r.last.total is not None and r.page >= r.last.total)
            walks[r.Ano, r.Genre_ID] = None if ended else r.page + 1
        requests = [(y, g, walks[y, g]) for y in years for g in genres if walks[y, g]]
        if not requests:
            return pages
        source.listing(run_id, requests).write.mode("append").parquet(log)


def crawl_details(source: LiveApi | StoredApi, log: str, films: DataFrame, writes: int = 1) -> DataFrame:
    """Details of every film id in ``films`` that ``log`` lacks, added to it; all responses for ``films``, in the form of ``detail_responses``.

    The ids are dealt into ``writes`` parts, each requested and written by itself, so that a restart loses less."""
    spark, ids = source.spark, films.select("id").where("id is not null").distinct()
    for part in range(writes):
        known = _log(spark, log, _DETAILS).select("id")
        wanted = ids.where(F.pmod(F.xxhash64("id"), F.lit(writes)) == part).join(known, "id", "left_anti")
        if not wanted.isEmpty():
            source.details(wanted).write.mode("append").parquet(log)
    return _log(spark, log, _DETAILS).join(ids, "id", "left_semi")


def _log(spark, path: str | None, schema) -> DataFrame:
    if path is None or not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def crawl_to_trusted(
    source: LiveApi | StoredApi, lake_root: str, day: str, collected_on: str, run_id: int = 1, years: tuple[int, ...] = api.DEFAULT_YEARS,
    genres: tuple[int, ...] = api.DEFAULT_GENRES, max_pages: int = api.MAX_PAGES,
) -> DataFrame:
    """Crawl listings and details, land one raw record for each film on ``day`` and clean the landed files into snapshot ``dt=<day>``, which is returned.

    Below ``lake_root``, responses go to ``responses/``, files of at most 100 records to ``raw/movies/json/YYYY/MM/DD/``, and
    films to ``trusted/movies/dt=<day>``. A rerun takes known responses from the log and replaces only this day's files and snapshot."""
    spark, root = source.spark, lake_root.rstrip("/")
    pages = crawl_listings(source, f"{root}/responses/listing", run_id, years, genres, max_pages)
    listed = ingest.film_listings(pages, max_pages)
    details = ingest.film_details(crawl_details(source, f"{root}/responses/details", listed))
    raw = listed.join(details.select("id", "budget", "imdb_id", "runtime", "revenue"), "id", "left").select(*ingest.RAW_FIELDS)

    folder = f"{RAW_FILMS}/{day.replace('-', '/')}"
    files.write_json_chunks(raw, f"{root}/{folder}/run-{run_id}")
    lines = read_landed_files(spark, root, folder)
    snapshots = f"{root}/trusted/movies"
    jobs.run_trusted_movies(lines, snapshots, f"{root}/trusted/quarantine", day, collected_on)
    columns = trusted.trusted_movies(lines, day, collected_on)
    return _log(spark, files.table_version(spark, f"{snapshots}/dt={day}"), columns.schema)
