"""Daily orders and revenue per branch, kept current while sale versions
stream in.

A sale can be revised at any time (a later version moves it to another day or
changes its amount), so the stream's state is the current version of every
sale. Each micro-batch writes the sales whose current version it changed to its
own folder; a replayed batch overwrites that folder. The daily table adds up
each sale's last written version, so it does not depend on batch boundaries,
stops or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import casts as C
from tillwise.functions.json import attr, doc_id, parse
from tillwise.operators.branches import attach_branch
from tillwise.session import read_parquet_if_present, run_folder, use_utc
from tillwise.sources.tables import RAW_SCHEMA, Tables
from tillwise.streaming.ingest_stream import stream_table

SALE = ["tenant", "branch_id", "record_id"]
CURRENT_SCHEMA = (
    "tenant string, branch_id string, record_id string, "
    "version struct<extracted_at:timestamp,ingest_seq:bigint,payload_checksum:string>, "
    "sale struct<total:string,created:string>"
)


def current_sales(sales: DataFrame) -> DataFrame:
    """The latest version of every sale; of equal ones the larger position, then checksum."""
    doc = sales.where(F.col("entity") == "sales").select(
        *SALE,
        F.struct("extracted_at", "ingest_seq", "payload_checksum").alias("version"),
        parse(F.col("payload")).alias("doc"),
    )
    fields = F.struct(attr(F.col("doc"), "total").alias("total"), attr(F.col("doc"), "createdAt").alias("created"))
    versions = doc.where(doc_id(F.col("doc")).isNotNull()).select(*SALE, "version", fields.alias("sale"))
    return versions.groupBy(*SALE).agg(F.max("version").alias("version"), F.max_by("sale", "version").alias("sale"))


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_branch_day_sales(
    spark: SparkSession, raw_stream: DataFrame, work: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream. The state holds one row per sale ever seen, so
    unless the session names a state store, the RocksDB one is used: it keeps
    state on local disk with bounded memory instead of in the executor heap."""
    use_utc(spark)
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/sales/batch={batch_id}")

    writer = (
        current_sales(raw_stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_changed)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def branch_day_sales(spark: SparkSession, registry: DataFrame, work: str) -> DataFrame:
    """The daily table of registered branches from the sales written so far.
    Fails while a sale's current total or creation time does not cast."""
    if read_parquet_if_present(spark, f"{work}/sales") is None:
        return spark.createDataFrame([], "tenant string, id_branch_nro int, day date, orders bigint, revenue double")
    written = spark.read.schema(CURRENT_SCHEMA).parquet(f"{work}/sales")
    current = written.groupBy(*SALE).agg(F.max_by("sale", "version").alias("sale"))
    return (
        attach_branch(current, registry)
        .groupBy("tenant", "id_branch_nro", F.to_date(C.to_timestamp(F.col("sale.created"), "createdAt")).alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(C.to_double(F.col("sale.total"), "total")).alias("revenue"))
    )


def stream_branch_day_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw store of ``folder`` through the daily sales state until
    no more rows are available, and return the daily table."""
    work = run_folder(spark, "stream_branch_day_sales")
    start_branch_day_sales(spark, stream_table(spark, folder, "raw_records", RAW_SCHEMA), work).awaitTermination()
    return branch_day_sales(spark, Tables(spark, folder).branch_registry(), work)
