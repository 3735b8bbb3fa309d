"""Contact jobs: profiles, mailability, e-mail reachability, addressees and address blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberflow import config
from memberflow.operators import contacts as ct
from memberflow.sources.tables import Tables

TODAY = config.DEFAULT_CLOCK.as_of


def contact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact with primary address, primary e-mail, employer name, region and chapters."""
    return ct.contact_profile(Tables(spark, tables_dir))


def mailable_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that may get postal mail at a primary address with a street."""
    return ct.mailable_contacts(Tables(spark, tables_dir))


def emailable_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that may get e-mail, with the address to use or 'no_email'."""
    return ct.emailable_contacts(Tables(spark, tables_dir))


def organization_contact(spark: SparkSession, tables_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Person to address for every organisation."""
    return ct.organization_contact(Tables(spark, tables_dir), today)


def employee_address_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address borrowed from an employee for contacts without a usable street."""
    return ct.employee_address_fallback(Tables(spark, tables_dir))


def address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable address block per contact with a primary address."""
    return ct.address_blocks(Tables(spark, tables_dir))
