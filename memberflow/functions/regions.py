"""Region labels on payments, normalised to the fixed set the letters and feeds use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow import config


def normalize_region(region: Column) -> Column:
    """Upper-cased region kept when it is one of the listed regions, aliases mapped, else home.

    No trimming: a padded spelling is not a listed region and goes to the home region, as NULL does.
    """
    up = F.upper(region)
    out = F.when(up.isin(*config.KEPT_REGIONS), up)
    for alias, target in config.REGION_ALIASES.items():
        out = out.when(up == alias, F.lit(target))
    return out.otherwise(F.lit(config.HOME_REGION))
