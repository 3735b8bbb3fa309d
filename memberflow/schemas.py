"""Declared schemas of the CRM tables; tables are never read with inferred schemas."""

from __future__ import annotations

from pyspark.sql import types as T

_B, _I, _S, _BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_D, _TS, _MONEY = T.DateType(), T.TimestampNTZType(), T.DecimalType(20, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


CONTACT = _schema(
    ("id", _B), ("contact_type", _S), ("contact_sub_type", _S), ("display_name", _S), ("sort_name", _S),
    ("first_name", _S), ("last_name", _S), ("organization_name", _S), ("nick_name", _S), ("employer_id", _B),
    ("source", _S), ("external_identifier", _S), ("is_deleted", _BOOL), ("is_deceased", _BOOL),
    ("do_not_mail", _BOOL), ("do_not_email", _BOOL), ("region", _S), ("chapters", T.ArrayType(_S)),
    ("send_renewals", _BOOL), ("newsletter", _S), ("comp_end_date", _TS), ("revenue_sharing", _BOOL),
    ("postal_prefixes", _S),
)

ADDRESS = _schema(
    ("id", _B), ("contact_id", _B), ("is_primary", _BOOL), ("street_address", _S),
    ("supplemental_address_1", _S), ("city", _S), ("state_province", _S), ("postal_code", _S),
    ("postal_code_suffix", _S), ("country_id", _I),
)

EMAIL = _schema(("id", _B), ("contact_id", _B), ("email", _S), ("is_primary", _BOOL), ("is_billing", _BOOL))

RELATIONSHIP = _schema(
    ("id", _B), ("contact_id_a", _B), ("contact_id_b", _B), ("relationship_type_id", _I),
    ("is_active", _BOOL), ("end_date", _D),
)

MEMBERSHIP = _schema(
    ("id", _B), ("contact_id", _B), ("membership_type_id", _I), ("status_id", _I), ("join_date", _D),
    ("start_date", _D), ("end_date", _D), ("reminder_date", _D), ("source", _S),
    ("owner_membership_id", _B), ("is_override", _BOOL), ("is_test", _BOOL),
)

CONTRIBUTION = _schema(
    ("id", _B), ("contact_id", _B), ("contribution_type_id", _I), ("contribution_status_id", _I),
    ("contribution_page_id", _B), ("total_amount", _MONEY), ("receive_date", _TS), ("thankyou_date", _TS),
    ("source", _S), ("amount_level", _S), ("payment_instrument", _S), ("trxn_id", _S), ("invoice_id", _S),
    ("note", _S), ("batch_code", _S), ("region", _S), ("chapter", _S),
)

MEMBERSHIP_PAYMENT = _schema(("membership_id", _B), ("contribution_id", _B))

CONTRIBUTION_PRODUCT = _schema(
    ("contribution_id", _B), ("product_id", _B), ("product_option", _S), ("fulfilled_date", _TS),
)

PRODUCT = _schema(("id", _B), ("name", _S), ("sku", _S), ("is_active", _BOOL))

OPTION_VALUE = _schema(
    ("id", _B), ("option_group_id", _I), ("label", _S), ("value", _S), ("name", _S), ("weight", _I),
    ("is_active", _BOOL),
)

MSG_TEMPLATE = _schema(("id", _B), ("msg_title", _S), ("msg_html", _S), ("is_active", _BOOL))

MERGE_REQUEST = _schema(("seq", _B), ("pair", _S))

MAILING_GROUP = _schema(("id", _B), ("title", _S))

GROUP_CONTACT = _schema(("group_id", _B), ("contact_id", _B))

NODE = _schema(("nid", _B), ("uid", _B), ("type", _S), ("title", _S), ("created", _TS), ("teaser", _S), ("body", _S))

ACTIVITY = _schema(
    ("activity_id", _B), ("source_record_id", _B), ("source_contact_id", _B), ("subject", _S),
    ("activity_type_id", _I), ("status", _S), ("activity_date_time", _TS),
)

TABLES = {
    "contact": CONTACT,
    "address": ADDRESS,
    "email": EMAIL,
    "relationship": RELATIONSHIP,
    "membership": MEMBERSHIP,
    "contribution": CONTRIBUTION,
    "membership_payment": MEMBERSHIP_PAYMENT,
    "contribution_product": CONTRIBUTION_PRODUCT,
    "product": PRODUCT,
    "option_value": OPTION_VALUE,
    "msg_template": MSG_TEMPLATE,
    "merge_request": MERGE_REQUEST,
    "mailing_group": MAILING_GROUP,
    "group_contact": GROUP_CONTACT,
    "node": NODE,
}
