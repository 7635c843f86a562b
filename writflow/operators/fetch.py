"""Fetch each request's document from a key-to-bytes store.

Two kinds of store are supported:

* a table `(locator, content)` with unique locators: the fetch is a left
  lookup join, which Spark plans as a shuffle join (or, under adaptive
  execution, a broadcast join once the runtime size of the store side is known
  to be small) and splits skewed locators across tasks;
* a remote service: `fetch_from_service` calls a user-supplied client on the
  executors, one client per task and one call per request.

A document that many requests name is repeated on the store side, one copy per
`REQUESTS_PER_COPY` requests, so that its requests, and the large rows they turn
into, are shared by several tasks.

Rows with a null locator never reach the store; they are failed fetches.
"""

from __future__ import annotations

import concurrent.futures
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from writflow.functions.binary import md5_hex, size_bytes
from writflow.schema import LOCATOR
from writflow.session import checkpoint_root, ship_package

DEFAULT_TIMEOUT_S = 300.0
BROADCAST_BYTES = 64 << 20
REQUESTS_PER_COPY = 500
# Only the most requested documents are copied; any other has less than this share (1/n) of all requests.
COPIED_DOCUMENTS = 10_000


def _lookup(requests: DataFrame, store_side: DataFrame, locator_col: str) -> DataFrame:
    """Left-join `store_side` (keyed by `_store_locator`) to every request, in one pass.

    A null locator would send all such rows to one shuffle partition, so it
    is replaced by a join key made from a hash of the row. That key is
    deterministic (a retried task sends each row to the same partition) and
    a row with a null locator is never counted as fetched, even if some store
    key happened to equal it.
    """
    loc = F.col(locator_col)
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in requests.columns]).cast("string"))
    keyed = requests.withColumn("_wf_key", F.coalesce(loc, salt))
    joined = keyed.join(store_side, F.col("_wf_key") == F.col("_store_locator"), "left").drop("_wf_key")
    return joined.withColumn("_store_locator", F.when(loc.isNotNull(), F.col("_store_locator")))


def _copies(requests: DataFrame, locator_col: str) -> DataFrame:
    """How many copies the most requested documents need."""
    counts = requests.where(F.col(locator_col).isNotNull()).groupBy(F.col(locator_col).alias("_hot")).count()
    hottest = counts.where(F.col("count") > REQUESTS_PER_COPY).orderBy(F.desc("count"), "_hot").limit(COPIED_DOCUMENTS)
    return hottest.select("_hot", F.ceil(F.col("count") / REQUESTS_PER_COPY).cast("int").alias("_copies"))


def attach_content(requests: DataFrame, store: DataFrame, locator_col: str = LOCATOR) -> DataFrame:
    """Add `fetched` and `content`: the stored bytes under each request's locator.

    The fetch succeeds when the locator equals a store locator exactly and the
    stored content is not null; empty content is a success. Requests that
    cannot be fetched (a null locator included) get `fetched` false and null
    content; every input row is kept. Requests must be a batch, not a stream.
    """
    hot = F.broadcast(_copies(requests, locator_col))
    own = F.xxhash64(*[F.col(c) for c in requests.columns])
    copies = F.coalesce("_copies", F.lit(1))
    # Rows without a locator are dealt out by their own hash and match nothing.
    key = F.coalesce(F.col(locator_col), F.concat(F.lit("\u0000"), own.cast("string")))
    dealt = requests.join(hot, F.col(locator_col) == F.col("_hot"), "left").select(
        *requests.columns, key.alias("_wf_key"), F.pmod(own, copies).cast("int").alias("_copy"))
    # With a fixed number of tasks, adaptive execution does not merge the partitions of these narrow rows.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = store.select(F.col("locator").alias("_store_locator"), "content").where("content IS NOT NULL")
    side = side.join(hot, F.col("_store_locator") == F.col("_hot"), "left").select(
        "_store_locator", "content", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_store_copy"))
    same = (F.col("_wf_key") == F.col("_store_locator")) & (F.col("_copy") == F.col("_store_copy")) & F.col(locator_col).isNotNull()
    joined = dealt.repartition(tasks, "_wf_key", "_copy").join(side, same, "left")
    return joined.select(*requests.columns, F.col("_store_locator").isNotNull().alias("fetched"), "content")


def asked_documents(requests: DataFrame, store: DataFrame, locator_col: str = LOCATOR) -> DataFrame:
    """The store entries whose locator some request names.

    The distinct locators are gathered first. While they take at most
    `BROADCAST_BYTES`, every task that reads the store gets them and drops the
    other entries at once, so content nobody asked for is never shuffled.
    """
    checkpoint_root(requests.sparkSession)
    asked = requests.select(F.col(locator_col).alias("_asked")).where("_asked IS NOT NULL").distinct().checkpoint()
    size = asked.agg(F.sum(F.octet_length("_asked") + 16)).first()[0] or 0
    side = F.broadcast(asked) if size <= BROADCAST_BYTES else asked
    return store.join(side, F.col("locator") == F.col("_asked"), "left_semi")


def store_digests(store: DataFrame) -> DataFrame:
    """`(locator, size, md5)` per store entry, computed where the store is read."""
    c = F.col("content")
    return store.select("locator", size_bytes(c).alias("size"), md5_hex(c).alias("md5"))


def attach_digests(requests: DataFrame, digests: DataFrame, locator_col: str = LOCATOR) -> DataFrame:
    """Add `fetched`, `size` and `md5` without moving any content.

    `digests` is `(locator, size, md5)` per store entry (see `store_digests`),
    so only a few dozen bytes per entry are shuffled instead of whole documents.
    """
    side = digests.select(F.col("locator").alias("_store_locator"), "size", "md5")
    out = _lookup(requests, side, locator_col)
    fetched = F.col("_store_locator").isNotNull() & F.col("size").isNotNull()
    return out.withColumns(
        {
            "fetched": fetched,
            "size": F.when(fetched, F.col("size")),
            "md5": F.when(fetched, F.col("md5")),
        }
    ).drop("_store_locator")


class DocumentClient(Protocol):
    """What `fetch_from_service` needs from a service client."""

    def fetch(self, locator: str, timeout: float) -> bytes | None: ...


def fetch_from_service(
    requests: DataFrame,
    client_factory: Callable[[], DocumentClient],
    locator_col: str = LOCATOR,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    partitions: int | None = None,
    max_batch_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `fetched`, `content` and `fetch_error` by calling a remote service.

    `client_factory` is pickled to the executors and called once per task; a
    factory that raises fails the job. Each request with a locator makes one
    call; a call that raises, returns None or exceeds `timeout_s` marks that
    request as not fetched and the others continue. There is no retry.
    `partitions` spreads the requests over that many tasks, which also caps
    the number of calls in flight. Output batches are flushed by bytes, since
    small requests turn into large replies.
    """
    ship_package(requests.sparkSession)
    if partitions:
        requests = requests.repartition(partitions)
    out_schema = T.StructType(
        requests.schema.fields
        + [
            T.StructField("fetched", T.BooleanType(), False),
            T.StructField("content", T.BinaryType(), True),
            T.StructField("fetch_error", T.StringType(), True),
        ]
    )
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType), True) for f in out_schema.fields]
    )

    def call(pool, client, loc):
        """One service call; returns (content, error text) and maybe a fresh pool."""
        if loc is None:
            return None, "null locator", pool
        future = pool.submit(client.fetch, loc, timeout_s)
        try:
            body = future.result(timeout=timeout_s)
        except concurrent.futures.TimeoutError:
            # The stuck call keeps its thread; later calls get a new one.
            pool.shutdown(wait=False, cancel_futures=True)
            return None, f"no reply within {timeout_s:g} s", concurrent.futures.ThreadPoolExecutor(1)
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}", pool
        if body is None:
            return None, "service returned nothing", pool
        return bytes(body), None, pool

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        pool = concurrent.futures.ThreadPoolExecutor(1)
        try:
            for batch in batches:
                locators = batch.column(locator_col).to_pylist()
                start, size = 0, 0
                contents: list[bytes | None] = []
                errors: list[str | None] = []
                for i, loc in enumerate(locators):
                    body, err, pool = call(pool, client, loc)
                    contents.append(body)
                    errors.append(err)
                    size += len(body) if body else 0
                    if size >= max_batch_bytes or i == len(locators) - 1:
                        part = batch.slice(start, i + 1 - start)
                        arrays = [part.column(j) for j in range(part.num_columns)] + [
                            pa.array([e is None for e in errors], pa.bool_()),
                            pa.array(contents, pa.large_binary()).cast(pa.binary()),
                            pa.array(errors, pa.string()),
                        ]
                        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                        start, size, contents, errors = i + 1, 0, [], []
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            close = getattr(client, "close", None)
            if close is not None:
                close()

    return requests.mapInArrow(run, out_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)
