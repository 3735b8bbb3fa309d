"""Newsletter jobs: audiences, donors who never joined, and the postal newsletter list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import midnight, shift_overflow
from memberflow.operators import newsletter as nl
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.tables import Tables

AS_OF = config.DEFAULT_CLOCK.as_of


def newsletter_audiences(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Audience memberships per contact (current, complimentary, recently expired, donor)."""
    return nl.newsletter_audiences(Tables(spark, tables_dir), as_of)


def never_member_donors(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Contacts who gave in the last 18 months and never held a membership."""
    return nl.never_member_donors(Tables(spark, tables_dir), midnight(shift_overflow(as_of, -18)))


def newsletter_mailing_list(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Postal newsletter list for US and international recipients.

    Below ``out_dir`` the run writes one fully quoted CSV per audience segment and country class,
    each with a title line and a header, rows in postal-code order.
    """
    checkpoint_root(spark)
    rows = nl.newsletter_list(Tables(spark, tables_dir), as_of).checkpoint()
    keyed = rows.withColumn("file", F.concat_ws("_", "segment", F.coalesce("country_class", F.lit("unclassified"))))
    titles = keyed.select("file").distinct().withColumn(
        "title", F.concat(F.lit("Newsletter list "), F.col("file"), F.lit(f", {as_of.isoformat()}")))
    files.write_mailing_csv(keyed, f"{out_dir or work_dir(spark, 'newsletter-list')}/files", rows.columns,
                            ["postal_code", "contact_id"], titles, part="file")
    return rows
