"""Stored records that the source no longer has.

Incremental loads only add versions, so a record deleted at the source stays in the
store and in every total. The latest pull that certainly lists everything tells
which ones are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.json import doc_id
from tillwise.operators.pulls import PULL_KEY, page_documents
from tillwise.plans.gold import raw_text
from tillwise.session import use_utc
from tillwise.sources.tables import Tables


def whole_pulls(pages: DataFrame) -> DataFrame:
    """The latest pull per branch and entity that ended well and has every page up to its end, each with a list of documents."""
    listed = F.json_array_length(F.get_json_object("body", "$.data")).isNotNull()
    is_page = F.col("status") == "page"
    pulls = pages.groupBy(*PULL_KEY).agg(
        F.max(F.when(F.col("status") == "done", F.col("page"))).alias("last"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.collect_set(F.when(is_page & listed, F.col("page"))).alias("good"),
        F.collect_set(F.when(is_page & ~listed, F.col("page"))).alias("bad"),
    )

    def within(name: str):
        return F.size(F.filter(name, lambda page: page.between(1, F.col("last"))))

    whole = pulls.where((F.col("failures") == 0) & (within("good") == F.col("last")) & (within("bad") == 0))
    return whole.groupBy("tenant", "branch_id", "entity").agg(F.max("extracted_at").alias("extracted_at"))


def source_deletions(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored records missing from the latest whole pull of their branch and entity, unless a version is as recent as that pull."""
    slices = ["tenant", "entity", "branch_id"]
    stored_name = F.regexp_replace("entity", "-", "_").alias("entity")
    pulls = whole_pulls(pages)
    present = page_documents(pages.join(pulls, list(PULL_KEY), "left_semi")).select("tenant", stored_name, "branch_id", doc_id(F.col("doc")).alias("record_id"))
    records = raw.where(raw_text("$.id").isNotNull()).groupBy(*slices, "record_id").agg(F.max("extracted_at").alias("last_extracted_at"))
    older = records.join(pulls.select("tenant", stored_name, "branch_id", F.col("extracted_at").alias("missing_at")), slices).where("last_extracted_at < missing_at")
    return older.join(present.distinct(), [*slices, "record_id"], "left_anti").select(*slices, "record_id", "last_extracted_at", "missing_at")


def source_deletions_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, folder)
    return source_deletions(t.api_pages(), t.raw_records())
