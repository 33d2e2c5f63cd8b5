"""Deliver rows as JSON messages to a receiver that may fail."""

from collections.abc import Callable, Iterator, Sequence
from http import client
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import encode
from tickloom.schemas import column_names
from tickloom.sources.tables import AppendTable, Partitioning

DELIVERED = "delivered"
FAILED = "failed"

# Sends one JSON message and raises if delivery fails. It is pickled and called on the executors.
Sender = Callable[[str], None]


class HttpSender:
    """Posts each message to a URL using one connection per task. Raises on an error status or a timeout."""

    def __init__(self, url: str, timeout_seconds: float = 10.0):
        self.url = urlsplit(url)
        self.timeout_seconds = timeout_seconds
        self._connection: client.HTTPConnection | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_connection": None}

    def __call__(self, message: str) -> None:
        if self._connection is None:
            connection_class = (
                client.HTTPSConnection
                if self.url.scheme == "https"
                else client.HTTPConnection
            )
            self._connection = connection_class(
                self.url.netloc, timeout=self.timeout_seconds
            )
        target = urlunsplit(("", "", self.url.path or "/", self.url.query, ""))
        try:
            self._connection.request(
                "POST", target, message.encode(), {"Content-Type": "application/json"}
            )
            response = self._connection.getresponse()
            response.read()
        except (OSError, client.HTTPException):
            # Close the connection so that the next request reconnects.
            self._connection.close()
            raise
        if response.status >= 300:
            raise ConnectionError(
                f"the receiver answered {response.status} {response.reason}"
            )


class DeliverySink:
    """Attempts delivery of each row once, in parallel, and stores the rows as JSON partitioned by outcome.

    Delivered rows go to ``outcome=delivered``. Failed rows are dead-lettered to ``outcome=failed`` with their
    error and do not block other rows. A single write populates both partitions, so each row is in exactly one.
    Without a sender, all rows are written directly to ``outcome=delivered``.

    A committed load is never resent. An interrupted load or task is resent on retry, so a remote receiver should
    deduplicate messages by key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sender: Sender | None = None
    ):
        self.sender = sender
        self.columns = column_names(schema)
        self._schema = f"{schema}, error string"
        partitioning = Partitioning(
            "outcome",
            "string",
            F.when(F.col("error").isNull(), DELIVERED).otherwise(FAILED),
        )
        self._table = AppendTable(spark, path, self._schema, partitioning, "json")

    def send(self, df: DataFrame, load_id: str) -> None:
        """Send the rows unless this load has already been committed."""
        if self.sender is None:
            self._table.append(
                df.withColumn("error", F.lit(None).cast("string")), load_id
            )
            return
        sender = self.sender
        messages = df.select(*self.columns, encode(*self.columns).alias("_message"))
        self._table.append(
            messages.mapInArrow(
                lambda batches: _send_batches(batches, sender), self._schema
            ),
            load_id,
        )

    def offered(self, load_id: str = "*") -> DataFrame:
        """Return delivery attempts with their ``outcome`` and ``error``, optionally for a single load."""
        return self._table.read(load_id)

    def delivered(self, load_id: str = "*") -> DataFrame:
        """Return the successfully delivered rows."""
        return (
            self.offered(load_id)
            .where(F.col("outcome") == DELIVERED)
            .select(*self.columns)
        )

    def last_delivered(self, keys: Sequence[str]) -> DataFrame:
        """Return the most recently delivered row for each key."""
        return self._table.read_latest(keys, F.col("outcome") == DELIVERED).select(
            *self.columns
        )

    def dead_letters(self) -> DataFrame:
        """Return the rows that failed delivery, with their ``error``."""
        return self.offered().where(F.col("outcome") == FAILED).drop("outcome")


def _send_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [
            _try_send(sender, message) for message in batch["_message"].to_pylist()
        ]
        yield batch.drop_columns("_message").append_column(
            "error", pa.array(errors, pa.string())
        )


def _try_send(sender: Sender, message: str) -> str | None:
    try:
        sender(message)
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return None
