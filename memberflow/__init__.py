"""memberflow: membership and donor back-office jobs on Spark DataFrames.

The library selects renewal and newsletter audiences, queues payments for
thank-you letters and gift fulfilment, credits members and revenue to chapters
and regions, books correcting ledger entries, merges duplicate contacts and
audits data quality.  Every job is a lazy DataFrame plan over the CRM tables;
nothing is collected to the driver except tiny guard results.
"""

from memberflow.session import build_session, work_dir
from memberflow.sources.tables import Tables

__all__ = ["Tables", "build_session", "work_dir"]
