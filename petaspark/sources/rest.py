"""REST feed pages as a Spark data source: one input partition per page, fetched in executors.

Rows have the layout of the stored page table (``fetch_id, page, requested_range, fetched_at,
body``), so fetched pages go through the same unwrapping as stored ones.  The URL is a template
with ``{page}``, ``{size}``, ``{start}`` and ``{end}``; any scheme ``urllib`` opens works, so pages
saved as files replay without a server.  Basic-auth credentials come from options.
"""

from __future__ import annotations

import base64
import datetime as dt
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "fetch_id bigint, page int, requested_range string, fetched_at timestamp_ntz, body string"


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class RestPagesReader(DataSourceReader):
    def __init__(self, schema, options):
        self.options = options
        self.pages = int(options.get("pages", "1"))
        self.start = options.get("start", "")
        self.end = options.get("end", "")
        if self.start and self.end and not self.start < self.end:
            raise ValueError("the requested range must start before it ends")

    def partitions(self):
        return [PagePartition(p) for p in range(1, self.pages + 1)]

    def read(self, partition):
        opts = self.options
        url = opts["url"].format(page=partition.page, size=opts.get("size", "1000"),
                                 start=urllib.parse.quote(self.start), end=urllib.parse.quote(self.end))
        request = urllib.request.Request(url)
        if opts.get("user"):
            token = base64.b64encode(f"{opts['user']}:{opts.get('password', '')}".encode()).decode()
            request.add_header("Authorization", f"Basic {token}")
        timeout = float(opts.get("timeout", "60"))
        with urllib.request.urlopen(request, timeout=timeout) as response:
            body = response.read().decode("utf-8")
        fetch_id = int(opts.get("fetch_base", "0")) + partition.page
        yield (fetch_id, partition.page, f"{self.start}|{self.end}", dt.datetime.now(), body)


class RestPagesSource(DataSource):
    @classmethod
    def name(cls):
        return "petaspark_rest_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return RestPagesReader(schema, self.options)


def read_rest_pages(spark, url: str, pages: int, start: str = "", end: str = "", **options):
    """Every page 1..pages of the feed as page rows (a failed fetch fails the job)."""
    spark.dataSource.register(RestPagesSource)
    reader = (spark.read.format(RestPagesSource.name()).option("url", url)
              .option("pages", str(pages)).option("start", start).option("end", end))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
