"""Who keeps giving: donors of every year by what they did the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow import config
from memberflow.session import kept
from memberflow.sources.tables import Tables, distinct_payments


def yearly_gifts(t: Tables, types: tuple[int, ...]) -> DataFrame:
    """contact_id, year and the sum of its completed gifts of these contribution types."""
    gifts = distinct_payments(t.contribution.filter(
        (F.col("contribution_status_id") == config.COMPLETED) & (F.col("total_amount") > 0) & F.col("contribution_type_id").isin(*types)))
    return gifts.groupBy("contact_id", F.year("receive_date").alias("year")).agg(F.sum("total_amount").alias("amount"))


def donor_retention(t: Tables, types: tuple[int, ...] = config.DONATION_SEGMENTS["a"]) -> DataFrame:
    """Donors and amounts per year and status.

    'new' gave for the first time, 'retained' also the year before, 'returning' earlier but not the year before.
    'lapsed' gave the year before only; the amount is what they gave then.
    """
    years = kept(yearly_gifts(t, types), "yearly-gifts")
    last = years.agg(F.max("year")).first()[0]
    by_year = Window.partitionBy("contact_id").orderBy("year")
    before, after = F.lag("year").over(by_year), F.lead("year").over(by_year)
    gave = F.when(before.isNull(), "new").when(before == F.col("year") - 1, "retained").otherwise("returning")
    stays = F.coalesce(after == F.col("year") + 1, F.lit(False)) | (F.col("year") == F.lit(last))
    state = F.array(F.struct(F.col("year"), F.col("gave").alias("status")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit("lapsed").alias("status")))
    rows = years.withColumns({"gave": gave, "stays": stays}).select("amount", F.inline(F.when(F.col("stays"), F.slice(state, 1, 1)).otherwise(state)))
    return rows.groupBy("year", "status").agg(F.count(F.lit(1)).alias("donors"), F.sum("amount").cast("decimal(30,2)").alias("amount"))
