"""What changed in a page's table from one stored version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerank.functions import text
from tablerank.operators.ordered import bucketed_lag
from tablerank.presets import RECORD_FIELDS
from tablerank.session import checkpoint_dir
from tablerank.sources import pages


def table_changes(snapshots: DataFrame) -> DataFrame:
    """Rows added, removed or changed between consecutive versions of each URL's table.

    Successful snapshots with an allowed URL and a data table count, in the
    order of ``fetched_at`` and id.  Rows pair by their clean name; the n-th row
    of a name pairs with the n-th.  A row that only moved is no change.

    The parsed tables are checkpointed, since both the order of versions and
    the rows need them.  Every row is then sent to the two comparisons it takes
    part in, so no task holds a whole page or all versions of a URL.
    """
    checkpoint_dir(snapshots.sparkSession)
    fetched = snapshots.filter((F.col("http_status") == 200) & pages.url_reason("url").isNull())
    parsed = pages.parse_pages(fetched).filter("has_table").checkpoint()

    versions = fetched.select("snapshot_id", "url", "fetched_at").join(
        parsed.select("snapshot_id"), "snapshot_id", "left_semi"
    )
    month = F.date_trunc("month", "fetched_at")
    pairs = (
        bucketed_lag(versions, ["url"], month, ["fetched_at", "snapshot_id"], "snapshot_id", "previous_snapshot_id")
        .filter(F.col("previous_snapshot_id").isNotNull())
        .select("url", "snapshot_id", "previous_snapshot_id")
    )

    same_name = Window.partitionBy("_page", "country_clean").orderBy("rank")
    rows = (
        pages.slice_rows(pages.table_rows(parsed), max_records=None)
        .filter(pages.has_record_arity())
        .select(
            F.col("snapshot_id").alias("_page"),
            "rank",
            F.slice("cells", 1, len(RECORD_FIELDS)).alias("_cells"),
            text.clean_name(F.get("cells", F.lit(0))).alias("country_clean"),
        )
        .withColumn("occurrence", F.row_number().over(same_name).cast("long"))
        .drop("rank")
    )
    nothing = F.lit(None).cast("array<string>")
    newer = rows.join(pairs, F.col("_page") == F.col("snapshot_id")).select(
        *pairs.columns, "country_clean", "occurrence", nothing.alias("_old"), F.col("_cells").alias("_new")
    )
    older = rows.join(pairs, F.col("_page") == F.col("previous_snapshot_id")).select(
        *pairs.columns, "country_clean", "occurrence", F.col("_cells").alias("_old"), nothing.alias("_new")
    )
    compared = newer.unionByName(older).groupBy(*pairs.columns, "country_clean", "occurrence").agg(
        F.max("_old").alias("old_cells"), F.max("_new").alias("new_cells")
    )
    change = (
        F.when(F.col("old_cells").isNull(), F.lit("added"))
        .when(F.col("new_cells").isNull(), F.lit("removed"))
        .when(F.col("old_cells") != F.col("new_cells"), F.lit("changed"))
    )
    return compared.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *pairs.columns, "country_clean", "occurrence", "change", "old_cells", "new_cells"
    )
