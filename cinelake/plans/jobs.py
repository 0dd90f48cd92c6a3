"""Restartable jobs that write the lake's layers.

Each job writes only the folders it owns and records finished units (days,
steps) as marker folders, so a rerun skips finished work and a crash
redoes only the unfinished unit. Markers and outputs are written with
Spark's commit protocol, so a unit is either complete or absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.keys import lasting_ids
from cinelake.plans import catalog, charts, ingest, landing, model, trusted
from cinelake.sources import files


def _marker(spark: SparkSession, path: str) -> None:
    spark.range(1).write.mode("overwrite").parquet(path)


def _done(spark: SparkSession, path: str) -> bool:
    return files.path_exists(spark, f"{path}/_SUCCESS")


def landing_days(lines: DataFrame) -> list[str]:
    """The landing days present, from the paths (a list bounded by the calendar)."""
    days = lines.select(landing.path_landing_date().alias("d")).where("d IS NOT NULL").distinct()
    return sorted(str(r.d) for r in days.collect())


def _quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("f.reason").isNotNull()).select(
        "landing_path", "line_no", "line", "landing_date", F.col("f.reason").alias("reason")
    )


def _replace_day(rows: DataFrame, bad: DataFrame, snapshots_root: str, quarantine_root: str, day: str) -> None:
    """Write a landing day's films and quarantined lines in place of all that was
    written for that day before, whatever collection date it had. Whoever reads the
    snapshots meanwhile sees the day's earlier films."""
    writer = bad.drop("landing_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(f"{quarantine_root.rstrip('/')}/landing_date={day}")
    ordered = rows.orderBy("data_coleta_tmdb", "imdb_id")
    files.write_version(ordered, f"{snapshots_root.rstrip('/')}/dt={day}", by=("data_coleta_tmdb",))


def run_trusted_movies(
    lines: DataFrame, snapshots_root: str, quarantine_root: str, day: str, collected_on: str | None = None
) -> bool:
    """Write snapshot ``dt=<day>`` and the day's quarantined lines.

    A day without lines writes nothing and keeps earlier output.
    """
    day_lines = lines.where(F.col("landing_path").contains(trusted.day_path_fragment(day)))
    parsed = landing.parse_landed_lines(day_lines).where(F.col("landing_date") == F.lit(day).cast("date"))
    if parsed.isEmpty():
        return False
    rows = trusted.trusted_movies(lines, day, collected_on)
    _replace_day(rows, _quarantined(parsed), snapshots_root, quarantine_root, day)
    return True


def run_backfill(
    lines: DataFrame, snapshots_root: str, quarantine_root: str, progress_root: str, again: tuple[str, ...] = ()
) -> list[str]:
    """Build the snapshot of every landing day not yet finished, and of the days in ``again``.

    All of them are parsed together into a staging folder under ``progress_root``,
    range-partitioned so that a crowded day spreads over many tasks. Then each day
    takes its place by itself and is recorded as finished; a restart only builds
    the others.
    """
    spark, progress = lines.sparkSession, progress_root.rstrip("/")
    todo = [d for d in landing_days(lines) if d in again or not _done(spark, f"{progress}/day={d}")]
    if not todo:
        return []
    parsed = landing.parse_landed_lines(lines).where(F.col("landing_date").isin([F.lit(d).cast("date") for d in todo]))
    rows = trusted.trusted_from_parsed(parsed).select(*trusted.TRUSTED_COLUMNS, F.col("landing_date").alias("dt"))

    def staged(df: DataFrame, name: str, by: str) -> DataFrame:
        df.write.mode("overwrite").partitionBy(by).parquet(f"{progress}/_staged/{name}")
        return spark.read.schema(df.schema).parquet(f"{progress}/_staged/{name}")

    rows = staged(rows.repartitionByRange("dt", "imdb_id"), "films", "dt")
    bad = staged(_quarantined(parsed), "quarantine", "landing_date")
    for d in todo:
        day = F.lit(d).cast("date")
        _replace_day(rows.where(F.col("dt") == day).drop("dt"), bad.where(F.col("landing_date") == day), snapshots_root, quarantine_root, d)
        _marker(spark, f"{progress}/day={d}")
    return todo


def run_star_schema(spark: SparkSession, snapshots_root: str, refined_root: str, until: str | None = None) -> DataFrame:
    """Write the dimensions and the fact from all snapshots (see :func:`write_star_schema`)."""
    merged = files.scan_snapshots(spark, snapshots_root)
    if until is not None:
        merged = merged.where(F.col("dt") <= F.lit(until).cast("date"))
    return write_star_schema(merged, refined_root)


def write_star_schema(merged: DataFrame, refined_root: str) -> DataFrame:
    """Write dim_orcamento, dim_receita, dim_popularidade and fato_filme from
    merged snapshots, which are read several times. The fact joins the dimensions
    as written, so every fact ID exists in its dimension. IDs stay from run to run,
    and are unique even where two rows' checksums collide."""
    spark, root = merged.sparkSession, refined_root.rstrip("/")
    dims = {"orcamento": model.dim_budget(merged), "receita": model.dim_revenue(merged), "popularidade": model.dim_popularity(merged)}
    written = []
    for value, rows in dims.items():
        path = f"{root}/dim_{value}"
        earlier = files.read_table(spark, path) if files.table_version(spark, path) else None
        written.append(files.write_table(lasting_ids(rows, ["id_filme", value], f"{value}_id", earlier), path))
    return files.write_table(model.fact_film(merged, tuple(written)), f"{root}/fato_filme")


def publish_star_schema(spark: SparkSession, refined_root: str, credits_path: str, database: str = "default") -> DataFrame:
    """Make the refined tables, the trusted credits and the serving view known to the session's catalog, and return the view.

    The view is made of the tables by name, so it can be queried wherever the catalog is known. Publishing again
    points the tables to their latest versions."""
    root = refined_root.rstrip("/")
    paths = {name: f"{root}/{name}" for name in ("dim_orcamento", "dim_receita", "dim_popularidade", "fato_filme")}
    for name, path in (paths | {"creditos": credits_path}).items():
        table, version = f"{database}.{name}", files.qualified(spark, files.table_version(spark, path))
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, version, "parquet")
    spark.sql(model.serving_view_statement(database))
    return spark.table(f"{database}.{model.VIEW_NAME}")


def run_current_catalog(spark: SparkSession, snapshots_root: str, state_root: str, until: str | None = None) -> DataFrame:
    """Upsert the snapshot days not yet applied into the current film table.

    Versions are complete folders ``v=<last day>``, with a counter behind it where
    days arrived late; ``_days`` lists the days in each. The upsert ("latest day,
    then largest value" per column) is associative and idempotent, so all days
    that the latest version lacks, late ones included, are merged in one pass;
    re-applying a day after a stop changes nothing. Returns the current table.
    """
    snaps = files.scan_snapshots(spark, snapshots_root)
    days = sorted(str(r.dt) for r in snaps.select("dt").distinct().collect())
    root = state_root.rstrip("/")
    versions = sorted(
        n[2:] for n in files.list_subfolders(spark, root) if n.startswith("v=") and _done(spark, f"{root}/{n}")
    )
    if until is not None:
        days, versions = ([d for d in x if d[:10] <= str(until)] for x in (days, versions))
    last = versions[-1] if versions else None
    listed = f"{root}/_days/{last}"
    applied = {r.day for r in spark.read.parquet(listed).collect()} if last and _done(spark, listed) else set()
    state = spark.read.parquet(f"{root}/v={last}") if last else None
    pending = [d for d in days if d not in applied]
    if pending:
        rows = snaps.where(F.col("dt").isin([F.lit(d).cast("date") for d in pending]))
        name = max([*pending, *applied])
        same = sum(v[:10] == name for v in versions)
        name = f"{name}.{same:04d}" if same else name
        catalog.upsert_catalog(state, rows).write.mode("overwrite").parquet(f"{root}/v={name}")
        listing = spark.createDataFrame([(d,) for d in {*pending, *applied}], "day string")
        listing.write.mode("overwrite").parquet(f"{root}/_days/{name}")
        state = spark.read.parquet(f"{root}/v={name}")
    if state is None:
        raise ValueError("no snapshot days to apply")
    return catalog.catalog_from_state(state)


def run_land_raw_movies(pages: DataFrame, responses: DataFrame, raw_root: str, run: int | None = None) -> None:
    """Land the raw film records as JSON Lines of at most 100 records, one
    folder per run under its landing year/month/day; a rerun replaces only
    that run's folder and an empty run writes nothing."""
    rows = ingest.raw_movies(pages, responses)
    if run is not None:
        rows = rows.where(F.col("run_id") == run)
    out = rows.select(
        *ingest.RAW_FIELDS,
        F.date_format("landing_date", "yyyy").alias("year"),
        F.date_format("landing_date", "MM").alias("month"),
        F.date_format("landing_date", "dd").alias("day"),
        F.col("run_id").alias("run"),
    )
    files.write_json_chunks(out, raw_root, max_records=100, by=["year", "month", "day", "run"])


def run_trusted_credits(credits_raw: DataFrame, out_path: str, show: bool = True) -> DataFrame:
    """Write the trusted credits table, replacing earlier output, and show
    five rows ordered by id and artist."""
    back = files.write_table(trusted.trusted_credits(credits_raw), out_path)
    if show:
        preview_rows(back, ["id", "nomeArtista"]).show(truncate=False)
    return back


def preview_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    return df.orderBy(*order).limit(n)


CHART_TABLES = {
    "popularity_by_actor": charts.popularity_by_actor,
    "releases_vs_popularity": charts.releases_vs_popularity,
    "revenue_vs_budget": charts.revenue_vs_budget,
    "budget_by_year": charts.budget_by_year,
    "top_revenue_films": charts.top_revenue_films,
    "genre_flows": charts.genre_flows,
    "trend_direction": charts.trend_direction,
    "yearly_variation": charts.yearly_variation,
}


def run_daily_refresh(lines: DataFrame, credits_raw: DataFrame, lake_root: str, day: str) -> DataFrame:
    """Refresh the lake for landing day ``day``: its snapshot and quarantine,
    the current table, the dimensions and fact, actor_films and every chart
    table over the days up to ``day``. Finished steps leave a marker under
    ``_steps/day=<day>``; a restart redoes only unfinished steps and a rerun
    changes nothing. Each day has charts of its own. Returns the day's revenue-versus-budget chart."""
    spark = lines.sparkSession
    root = lake_root.rstrip("/")
    steps, day_charts = f"{root}/_steps/day={day}", f"{root}/charts/day={day}"
    upto = lines.where(landing.path_landing_date() <= F.lit(day).cast("date"))

    def step(name: str, fn) -> None:
        if not _done(spark, f"{steps}/{name}"):
            fn()
            _marker(spark, f"{steps}/{name}")

    def trusted_days() -> None:
        # The day itself, plus any earlier landing day whose snapshot was never finished.
        run_backfill(upto, f"{root}/trusted/movies", f"{root}/trusted/quarantine", f"{root}/_steps/trusted", again=(day,))

    step("trusted", trusted_days)
    step("catalog", lambda: run_current_catalog(spark, f"{root}/trusted/movies", f"{root}/refined/current", day))
    step("star_schema", lambda: run_star_schema(spark, f"{root}/trusted/movies", f"{root}/refined", day))
    step("credits", lambda: run_trusted_credits(credits_raw, f"{root}/trusted/credits", show=False))

    def rebuild_charts() -> None:
        cat_versions = [
            n[2:] for n in files.list_subfolders(spark, f"{root}/refined/current") if n.startswith("v=") and n[2:12] <= day
        ]
        state = spark.read.parquet(f"{root}/refined/current/v={max(cat_versions)}")
        af = charts.actor_films(catalog.catalog_from_state(state), files.read_table(spark, f"{root}/trusted/credits"))
        af = files.write_table(af, f"{day_charts}/actor_films")
        for name, fn in CHART_TABLES.items():
            files.write_table(fn(af), f"{day_charts}/{name}")

    step("charts", rebuild_charts)
    return files.read_table(spark, f"{day_charts}/revenue_vs_budget")


def run_film_history(spark: SparkSession, snapshots_root: str, history_root: str) -> DataFrame:
    """Merge the snapshot days that the history lacks, and return the whole history.

    Each merge has a folder ``merges/m=<number>``: the intervals it closed, those
    still open, and last, so that it marks the merge as finished, the list of
    days in the history with the merge that holds each day's closed intervals. A
    merge that was stopped is not read, and the next run writes it anew. New days
    continue the open intervals; a day older than one already merged can change
    closed intervals as well, so the history is then rebuilt from all snapshots.
    """
    root = f"{history_root.rstrip('/')}/merges"
    snaps = files.scan_snapshots(spark, snapshots_root)
    done = sorted(n for n in files.list_subfolders(spark, root) if _done(spark, f"{root}/{n}/days"))
    merged = {r.day: r.merge for r in spark.read.parquet(f"{root}/{done[-1]}/days").collect()} if done else {}
    pending = sorted({str(r.dt) for r in snaps.select("dt").distinct().collect()} - set(merged))
    if pending:
        name = f"m={len(done):06d}"
        if merged and pending[0] > max(merged):
            new = snaps.where(F.col("dt").isin([F.lit(d).cast("date") for d in pending]))
            rows = catalog.merge_history(spark.read.parquet(f"{root}/{done[-1]}/open"), new)
            merged |= dict.fromkeys(pending, name)
        else:
            rows = catalog.film_history_scd2(snaps)
            merged = dict.fromkeys([*merged, *pending], name)
        rows.where(~F.col("is_current")).write.mode("overwrite").parquet(f"{root}/{name}/closed")
        rows.where("is_current").write.mode("overwrite").parquet(f"{root}/{name}/open")
        spark.createDataFrame(sorted(merged.items()), "day string, merge string").write.mode("overwrite").parquet(f"{root}/{name}/days")
        done.append(name)
    if not done:
        raise ValueError("no snapshot days to merge")
    still_open = spark.read.parquet(f"{root}/{done[-1]}/open")
    closed = spark.read.schema(still_open.schema).parquet(*(f"{root}/{m}/closed" for m in sorted(set(merged.values()))))
    return closed.unionByName(still_open)


def run_dedupe_landed_films(lines: DataFrame, out_root: str) -> None:
    """Write the repaired landing layer: each film once per landed run, as
    JSON Lines under ``landing_date=.../run=...``. The raw files are only
    read; a rerun replaces only the runs it writes."""
    repaired = landing.dedupe_landed_films(lines).select("line", "landing_date", "run")
    files.write_partitions(repaired.sortWithinPartitions("landing_date", "run"), out_root, ["landing_date", "run"], fmt="text")


def run_trusted_credits_all_artists(credits_raw: DataFrame, out_path: str) -> DataFrame:
    """Write the cleaned, typed credits of every artist, replacing earlier output."""
    return files.write_table(trusted.trusted_credits_all_artists(credits_raw), out_path)
