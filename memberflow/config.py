"""Business codes and run settings.

The codes are the CRM's own values; jobs take them from here so that a deployment with other ids can
override them without touching the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Countries.
US = 1228
CANADA = 1039

# Contribution status meaning "completed".
COMPLETED = 1

# Membership statuses that never get a notice: pending, cancelled, deceased.
NO_NOTICE_STATUSES = (5, 6, 7)
EXPIRED_STATUS = 4
CANCELLED_STATUS = 6
REPAIRED_STATUS = 9
ACTIVE_STATUSES = (1, 2, 3)

# Membership types.
INDIVIDUAL, PATROLLER, AMBASSADOR, RETAILER, FAMILY, LIFETIME = 1, 2, 3, 4, 5, 6
CLUB, CORPORATE, PATROL_GROUP, PROMOTER, CHAPTER = 7, 8, 9, 10, 11
CANCELLED_DUPLICATE = 12
CERTIFICATION_TYPES = (14, 15, 16)
POSTAL_RENEWAL_TYPES = (1, 2, 3, 4, 5, 7, 8, 9, 10, 30)
EMAIL_RENEWAL_TYPES = (1, 2, 3, 4, 5, 7, 8, 9, 10)
LAPSED_EMAIL_TYPES = (1, 5)
# Types that are suppressed by a rival membership, and the types that count as rivals.
SUPPRESSIBLE_TYPES = (1, 2, 3, 5)
RIVAL_TYPES = (1, 2, 3, 5, 6)
INDIVIDUAL_OR_FAMILY = (1, 5)

# Option groups of the code lists.
GROUP_ACTIVITY_TYPE = 2
GROUP_CHAPTER_LIST = 45
GROUP_MEMBERSHIP_TYPE = 101
GROUP_CONTRIBUTION_TYPE = 102
GROUP_COUNTRY = 103
GROUP_CONTACT_SOURCE = 105

# Relationship types: primary contact of an organisation, employee of an organisation.
REL_PRIMARY_CONTACT = 17
REL_EMPLOYEE = 4

# Donation campaign segments: contribution type ids per in-house segment.
DONATION_SEGMENTS = {
    "a": (3, 5, 6, 8, 11, 18, 19, 25, 27, 44),
    "c": (23, 24, 43),
}
ANNUAL_CAMPAIGN_TYPE = 3
DONATION_FLOOR = dt.date(2010, 1, 1)
MAJOR_GIFT = 250  # Major-donor letters and the vendor/in-house cut-off both use 250.00.

# Dues contribution types.
INHOUSE_DUES_TYPES = (28, 30, 31, 32)
CORPORATE_DUES_TYPE = 30
PATROL_DUES_TYPE = 29
VENDOR_DUES_TYPES = (2, 28, 31, 32)
INDIVIDUAL_DUES_TYPE = 28
# Gift product ids: no gift at all for donations; gifts the vendor fulfils for dues.
NO_GIFT_PRODUCTS = (0, 27)
VENDOR_GIFT_PRODUCTS = (0, 3, 14)

# Regions: the home region, the affiliate with its own letters, and the labels kept on payments.
HOME_REGION = "NATIONAL"
AFFILIATE_REGION = "CASCADIA"
KEPT_REGIONS = ("NORTHEAST", "SOUTHEAST", "MIDWEST", "CASCADIA")
REGION_ALIASES = {"MID_ATLANTIC": "MID-ATLANTIC"}

# Chapter placeholders.
AT_LARGE = "At Large"
UNASSIGNED = "Unassigned"
MULTIPLE_CHAPTERS = "Multiple Chapters"
NO_GROUP = "No Group"

# Greeting used when an organisation has no person to address.
DEFAULT_GREETING = "Friend of the Trails"

# Reassigned revenue split between the national office and the chapter.
NATIONAL_SHARE = "0.6"
CHAPTER_SHARE = "0.4"
REASSIGN_FLOOR = dt.date(2011, 4, 1)

# Activity logged per reminder.
REMINDER_ACTIVITY_TYPE = 19

# Letter titles.
FULFILMENT_PREFIX = "Fulfillment: "


@dataclass(frozen=True)
class ChapterSpec:
    """A chapter being onboarded or tagged: names, import source and territory."""

    name: str
    nick: str
    source: str
    region: str = "SOUTHEAST"
    zips: tuple[str, ...] = ()
    use_prefix: bool = True
    use_source: bool = True
    use_zips: bool = True

    @property
    def label(self) -> str:
        return f"{self.name} ({self.nick})" if self.nick else self.name

    @property
    def id_prefix(self) -> str:
        return f"{self.nick}-"


# Sample territory used by the bundled chapter jobs.
SAMPLE_ZIPS = ("02045", "03118", "80302", "98101", "2139")

CEDAR_RIDERS = ChapterSpec(name="Cedar Riders", nick="CEDR", source="Import: CEDR Roster",
                           region="SOUTHEAST", zips=SAMPLE_ZIPS)
IRON_PEAK = ChapterSpec(name="Iron Peak", nick="IROP", source="Import: IROP Roster",
                        region="SOUTHEAST", zips=SAMPLE_ZIPS)


DUNE_RIDGE = ChapterSpec(name="Dune Ridge", nick="DUNR", source="Import: DUNR Roster")
DUNE_RIDGE_RIDERS = ChapterSpec(name="Dune Ridge Riders", nick="DRR", source="Import: DRR Roster")


@dataclass(frozen=True)
class RunClock:
    """The clock of one run: the business date and the time stamped on changed rows."""

    as_of: dt.date = dt.date(2013, 3, 31)
    run_ts: dt.datetime = dt.datetime(2013, 4, 1, 9, 0, 0)
    extra: dict = field(default_factory=dict)


DEFAULT_CLOCK = RunClock()
