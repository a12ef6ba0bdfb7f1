"""A Spark data source that sends service requests and reads the answers as rows.

The requests are dealt over a few partitions, so no more than that many are
under way at once.  Every attempt gives a row, answered or not.  Rows exist only
while the source is read: write them to a table before using them twice, or the
requests are sent twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ANSWERS = "dt string, param_name string, param_value string, cur_page int, attempt int, fetched_at timestamp, status int, body string"


@dataclass(frozen=True)
class Request:
    """One page of a day's request, with the number of the attempt."""

    dt: str
    param_name: str | None
    param_value: str | None
    cur_page: int
    attempt: int = 1


#: Sends a request from an executor; gives status and body, or None without an answer.
Send = Callable[[Request], "tuple[int, str] | None"]


class Share(InputPartition):
    """The requests that one task sends, one after the other."""

    def __init__(self, requests: list[Request]):
        self.requests = requests


class RequestReader(DataSourceReader):
    def __init__(self, requests: list[Request], send: Send, at_once: int):
        self.requests, self.send, self.at_once = requests, send, at_once

    def partitions(self) -> list[InputPartition]:
        return [Share(self.requests[i::self.at_once]) for i in range(min(self.at_once, max(1, len(self.requests))))]

    def read(self, share: Share) -> Iterator[tuple]:
        for r in share.requests:
            status, body = self.send(r) or (None, None)
            yield r.dt, r.param_name, r.param_value, r.cur_page, r.attempt, dt.datetime.now(dt.timezone.utc), status, body


def read_answers(spark: SparkSession, requests: Iterable[Request], send: Send, at_once: int = 5) -> DataFrame:
    """Answers to ``requests``, at most ``at_once`` of them being sent at the same time.

    ``requests`` is a list on the driver, as long as the calendar of days it
    covers.  Spark may run a failed task again, so ``send`` must be safe to repeat.
    """
    asked = list(requests)

    class ServiceRequests(DataSource):
        @classmethod
        def name(cls) -> str:
            return "service_requests"

        def schema(self) -> str:
            return ANSWERS

        def reader(self, schema) -> DataSourceReader:
            return RequestReader(asked, send, at_once)

    spark.dataSource.register(ServiceRequests)
    return spark.read.format("service_requests").load()
