"""Append order lines to the purchase fact as they land, instead of nightly
rebuilds. Order headers are a stream too: a line and its header may land in any
order, and whichever comes first waits in the state of the join. Lines and headers
that land again are dropped. Complete lines are resolved against the dimensions
like in the batch load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.plans.dimensions import DEFAULT_LOAD_TS
from strata.plans.facts import FACT_COLUMNS, order_lines, resolve_lines
from strata.sources.schemas import PO_HEADER, PO_LINE
from strata.streaming.common import ensure_sink, read_sink, run_to_end, write_batch

FACT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("employee_sk", T.LongType()),
    T.StructField("product_sk", T.LongType()),
    T.StructField("date_sk", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("subtotal", T.DecimalType(18, 2)),
    T.StructField("tax", T.DecimalType(18, 2)),
    T.StructField("freight", T.DecimalType(18, 2)),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def append_fact_stream(spark: SparkSession, lines_landing: str, headers_landing: str, sink: str, checkpoint: str,
                       employees: DataFrame, products: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                       files_per_batch: tuple[int, int] = (1, 1)) -> DataFrame:
    """Stream order-line and header files into the fact at ``sink``; returns the
    fact's rows. ``files_per_batch`` bounds the files of each that a batch takes."""
    ensure_sink(spark, sink, FACT)
    lines, headers = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(landing)
        for schema, files, landing in zip((PO_LINE, PO_HEADER), files_per_batch, (lines_landing, headers_landing), strict=True)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a lookup in a large dimension reads its lines twice
        resolved = resolve_lines(batch, employees, products, "as_of", load_ts)
        write_batch(resolved.select(*FACT_COLUMNS), sink, batch_id)
        batch.unpersist()

    run_to_end(order_lines(lines, headers.dropDuplicates(["purchase_order_id"])), handle, checkpoint)
    return read_sink(spark, sink, FACT).drop("batch_id")
