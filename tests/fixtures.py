"""Small hand-made CRM tables written as Parquet with the declared schemas.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from memberflow import schemas

DEFAULTS = {
    "contact": {"contact_type": "Individual", "is_deleted": False, "is_deceased": False, "do_not_mail": False,
                "do_not_email": False},
    "address": {"is_primary": True, "country_id": 1228, "street_address": "1 Trail Rd"},
    "email": {"is_primary": True, "is_billing": False},
    "membership": {"membership_type_id": 1, "status_id": 2, "is_override": False},
    "contribution": {"contribution_status_id": 1, "contribution_type_id": 3,
                     "receive_date": dt.datetime(2012, 6, 1)},
    "relationship": {"is_active": True, "relationship_type_id": 17},
    "option_value": {"is_active": True, "weight": 0},
    "msg_template": {"is_active": True, "msg_html": "<p>Dear {greeting},</p>"},
    "product": {"is_active": True},
}


def write_tables(spark, **tables) -> str:
    """Write every CRM table (empty unless rows are given) to a new folder and return its path."""
    root = tempfile.mkdtemp(prefix="memberflow-fixture-")
    for name, schema in schemas.TABLES.items():
        rows = []
        for row in tables.get(name, []):
            full = dict(DEFAULTS.get(name, {}))
            full.update(row)
            rows.append(tuple(full.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
