"""Where a crawl gets its responses: the live catalogue API, or responses stored earlier.

Both answer the same two questions: listing pages for a short list of (year, genre, page)
requests, and details for a table of film ids. Their answers have the columns of the raw
tables ``listing_pages`` and ``detail_responses``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cinelake.sources import api

# Ship the classes to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A listing request: release year, genre and page.
Request = tuple[int, int, int]


class LiveApi:
    """The catalogue API behind a ``fetch(kind, params)`` function, such as :func:`cinelake.sources.api.http_fetch` builds."""

    def __init__(self, spark: SparkSession, fetch: api.Fetch, retries: int = 3, backoff: float = 1.0, tasks: int = 8):
        self.spark, self.fetch, self.retries, self.backoff, self.tasks = spark, fetch, retries, backoff, tasks

    def listing(self, run_id: int, requests: list[Request]) -> DataFrame:
        self.spark.dataSource.register(_listing_source(self.fetch))
        reader = self.spark.read.format("catalogue_listing").option("run_id", run_id).option("tasks", self.tasks)
        return reader.option("requests", json.dumps(requests)).load()

    def details(self, ids: DataFrame) -> DataFrame:
        return api.fetch_film_details_api(ids, self.fetch, self.retries, self.backoff, self.tasks).drop("attempt")


def _listing_source(fetch: api.Fetch) -> type[DataSource]:
    """A Spark data source that requests listing pages, a group of requests in each partition."""

    class Reader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.run_id, self.tasks, self.requests = int(options["run_id"]), int(options["tasks"]), json.loads(options["requests"])

        def partitions(self) -> list[InputPartition]:
            return [InputPartition((i, self.requests[i :: self.tasks])) for i in range(min(self.tasks, len(self.requests)))]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            task, requests = partition.value
            request_ids = api.request_ids(task)
            for year, genre, page in requests:
                status, body = fetch("listing", {"year": year, "genre": genre, "page": page})
                yield next(request_ids), self.run_id, year, genre, page, status, body, api.now()

    class Listing(DataSource):
        @classmethod
        def name(cls) -> str:
            return "catalogue_listing"

        def schema(self):
            return api.PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(self.options)

    return Listing


class StoredApi:
    """Stored responses in the place of the API: a request gets its latest successful one, or fails without a body."""

    def __init__(self, pages: DataFrame, details: DataFrame):
        self.spark = pages.sparkSession
        self.pages = self._latest(pages, "Ano", "Genre_ID", "page").persist()
        self.stored_details = self._latest(details, "id")

    @staticmethod
    def _latest(responses: DataFrame, *request: str) -> DataFrame:
        response = F.struct("fetched_at", "request_id", "body")
        latest = responses.where("status = 200").groupBy(*request).agg(F.max_by(response, F.struct("fetched_at", "request_id")).alias("r"))
        return latest.select(*request, "r.*")

    @staticmethod
    def _answered(requests: DataFrame, stored: DataFrame, request: list[str]) -> DataFrame:
        found = requests.join(stored, request, "left")
        return found.withColumns({
            "status": F.when(F.col("request_id").isNull(), 0).otherwise(200),
            "request_id": F.coalesce("request_id", -F.abs(F.xxhash64(*request))),
            "fetched_at": F.coalesce("fetched_at", F.current_timestamp()),
        })

    def listing(self, run_id: int, requests: list[Request]) -> DataFrame:
        wanted = self.spark.createDataFrame(requests, "Ano long, Genre_ID long, page int")
        found = self._answered(wanted, self.pages, ["Ano", "Genre_ID", "page"]).withColumn("run_id", F.lit(run_id).cast("long"))
        return found.select([f.name for f in api.PAGE_SCHEMA])

    def details(self, ids: DataFrame) -> DataFrame:
        found = self._answered(ids.select("id").distinct(), self.stored_details, ["id"])
        return found.select("request_id", "id", "status", "body", "fetched_at")
