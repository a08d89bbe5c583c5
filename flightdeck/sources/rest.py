"""A paged REST source for the flights endpoint, on Spark's Python data source API.

The driver asks for the first page only to learn the total, plans ranges of
pages (``pages_per_task``, 10 by default), and executors fetch them in parallel. A
page answered with an HTTP error fails its task (Spark retries it), so a
run never silently lands a partial table. Each row is one raw response:
the page's offset, its status and body, and when it arrived, ready to be
landed as JSON and flattened. Several runs (each its own URL and total) can
be fetched in one read with the ``runs`` option, a JSON list of
``{"run_id", "url", "total"}`` objects; ``offsets`` in place of ``total``
names single pages, such as those that an earlier run missed.

Options: ``url`` (endpoint), ``access_key``, ``limit`` (page size),
``run_id``, ``timeout`` (seconds), ``url_template`` with the fields
``url``, ``access_key``, ``limit`` and ``offset`` when the endpoint takes
other parameter names, ``total`` to skip asking for the first page when
the record count is known, and ``errors``: ``raise`` (default) fails the
read on an HTTP error, ``record`` lands the failed page as a row with its
status and a null body, the way failed requests are kept for a refetch.

``stream_pages`` reads the same endpoint as a stream: each trigger asks how
many records there are now and fetches the pages filled since. The position
is the next page's offset, kept in the query's checkpoint, so a restart goes
on from there. ``total_url`` names the document to ask if it isn't the first page.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from flightdeck.schemas import RESPONSE_SCHEMA

DEFAULT_TEMPLATE = "{url}?access_key={access_key}&limit={limit}&offset={offset}"

# Pages are fetched in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class PagePartition(InputPartition):
    """A run's pages at ``offsets``, fetched one after another by one task."""

    offsets: list[int]
    run_id: int = 0
    url: str | None = None


def page_ranges(offsets: list[int], pages: int, run_id: int = 0, url: str | None = None) -> list[PagePartition]:
    return [PagePartition(offsets[at:at + pages], run_id, url) for at in range(0, len(offsets), pages)]


def page_url(options: dict, offset: int, url: str | None = None) -> str:
    template = options.get("url_template", DEFAULT_TEMPLATE)
    return template.format(url=url or options["url"], access_key=urllib.parse.quote(options.get("access_key", "")),
                           limit=int(options.get("limit", 100)), offset=offset)


def fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; HTTP errors raise (``urllib.error.HTTPError``)."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None) or 200
        return status, resp.read().decode("utf-8")


def fetch_or_record(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url``; an HTTP error becomes (status, None), as does a missing file (404).

    A timeout or refused connection says nothing about the page, so it raises.
    """
    try:
        return fetch(url, timeout)
    except urllib.error.HTTPError as err:
        return err.code, None
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            return 404, None
        raise


def record_total(options: dict, url: str) -> int:
    """How many records the endpoint holds, by the ``pagination`` of the document at ``url``."""
    _, body = fetch(url, float(options.get("timeout", 30)))
    return int(json.loads(body).get("pagination", {}).get("total", 0) or 0)


def read_range(options: dict, partition: PagePartition):
    """One raw response for each page of a partition."""
    get = fetch_or_record if options.get("errors", "raise") == "record" else fetch
    for offset in partition.offsets:
        status, body = get(page_url(options, offset, partition.url), float(options.get("timeout", 30)))
        response_id = (partition.run_id << 36) + offset  # apart for runs of up to 68 billion records
        yield (response_id, partition.run_id, datetime.now(timezone.utc), offset, status, body)


class FlightsPageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        limit, pages = int(self.options.get("limit", 100)), max(1, int(self.options.get("pages_per_task", 10)))

        def offsets(total: int) -> list[int]:
            return list(range(0, max(total, 1), limit))

        if "runs" in self.options:
            return [part for run in json.loads(self.options["runs"])
                    for part in page_ranges(run.get("offsets") or offsets(int(run["total"])), pages, int(run["run_id"]), run["url"])]
        if "total" in self.options:
            total = int(self.options["total"])
        else:
            total = record_total(self.options, page_url(self.options, 0))
        return page_ranges(offsets(total), pages, int(self.options.get("run_id", 0)))

    def read(self, partition: PagePartition):
        return read_range(self.options, partition)


class FlightsPageStreamReader(DataSourceStreamReader):
    """Pages in the order in which the endpoint fills them.

    A page counts once all its records are there: a page still filling up
    would have to be read again.
    """

    def __init__(self, options: dict):
        self.options = dict(options)
        self.limit = int(self.options.get("limit", 100))

    def initialOffset(self) -> dict:
        return {"offset": 0}

    def latestOffset(self) -> dict:
        total = record_total(self.options, self.options.get("total_url") or page_url(self.options, 0))
        return {"offset": total - total % self.limit}

    def partitions(self, start: dict, end: dict) -> list[PagePartition]:
        pages = max(1, int(self.options.get("pages_per_task", 10)))
        return page_ranges(list(range(start["offset"], end["offset"], self.limit)), pages, int(self.options.get("run_id", 0)))

    def read(self, partition: PagePartition):
        return read_range(self.options, partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: the endpoint keeps its pages."""


class FlightsRestSource(DataSource):
    """``format("flights_rest")``, read at once or as a stream: one raw response per page."""

    @classmethod
    def name(cls) -> str:
        return "flights_rest"

    def schema(self) -> StructType:
        return RESPONSE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return FlightsPageReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FlightsPageStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FlightsRestSource)


def read_pages(spark, url: str | None, access_key: str, limit: int = 100, run_id: int = 0, **options):
    """Fetch every page of the endpoint across executors as raw responses."""
    register(spark)
    reader = (spark.read.format("flights_rest").option("access_key", access_key)
              .option("limit", limit).option("run_id", run_id))
    if url is not None:
        reader = reader.option("url", url)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def stream_pages(spark: SparkSession, url: str, access_key: str, limit: int = 100, **options) -> DataFrame:
    """The endpoint's pages as a stream of raw responses, each page once."""
    register(spark)
    reader = spark.readStream.format("flights_rest").option("url", url).option("access_key", access_key).option("limit", limit)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
