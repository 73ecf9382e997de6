"""Declared schemas of the source tables (never inferred)."""

from pyspark.sql import types as T

_L, _I, _S, _B, _D, _TS, _DBL = (T.LongType(), T.IntegerType(), T.StringType(),
                                  T.BooleanType(), T.DateType(), T.TimestampType(),
                                  T.DoubleType())
MONEY = T.DecimalType(19, 4)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CENTERS = _struct(("center_id", _L), ("entity_code", _S), ("center_name", _S),
                  ("bldg_group_name", _S), ("center_group", _S), ("region", _S),
                  ("relative_size", _S), ("traffic_type", _S), ("is_closed", _B),
                  ("is_active", _I))
TENANTS = _struct(("tenant_key", _L), ("tenant_code", _S), ("tenant_name", _S),
                  ("chain_name", _S), ("category_desc", _S), ("subcategory_desc", _S),
                  ("popup_program", _S), ("brand_tier", _S))
DATE_PERIODS = _struct(("period_type", _S), ("date_order", _S), ("start_date", _D),
                       ("end_date", _D), ("period_year", _S))
CONTACT_TYPES = _struct(("contact_type_id", _I), ("type_name", _S), ("description", _S),
                        ("indicates_activity", _I))
WEB_SESSIONS = _struct(("day_index", _S), ("sessions", _L))
TRAFFIC_COUNTS = _struct(("count_id", _L), ("count_date", _TS), ("center_id", _L),
                         ("counter_kind", _S), ("traffic_count", _I), ("conditions", _S),
                         ("modified_on", _TS), ("closure_start", _TS), ("closure_end", _TS),
                         ("closure_reason", _S))
LEASE_SALES = _struct(("lease_key", _L), ("center_id", _L), ("tenant_key", _L),
                      ("date_key", _I), ("bldg_id", _S), ("is_temp", _S),
                      ("is_nonreporting", _S), ("is_currently_open", _S),
                      ("is_open_full_year", _S), ("last_lsf", _DBL), ("sales_1m", MONEY),
                      ("sales_12m", MONEY))
CUSTOMERS = _struct(("customer_id", _L), ("created_on", _TS), ("created_by", _I))
TRANSACTIONS = _struct(("transaction_id", _L), ("customer_id", _L), ("center_id", _L),
                       ("from_web", _B), ("transaction_date", _TS), ("created_on", _TS),
                       ("created_by", _I), ("status", _S))
TRANSACTION_DETAILS = _struct(("detail_id", _L), ("transaction_id", _L), ("product_id", _I),
                              ("for_center_id", _L), ("promo_id", _I), ("quantity", _I),
                              ("price", MONEY), ("status", _S), ("description", _S),
                              ("created_on", _TS), ("modified_on", _TS), ("deleted_on", _TS))
RECEIPTS = _struct(("receipt_id", _L), ("customer_id", _L), ("center_id", _L),
                   ("tenant_code", _S), ("purchase_date", _TS), ("created_on", _TS),
                   ("receipt_amount", MONEY), ("status", _S), ("deleted_on", _TS))
CONTACTS = _struct(("contact_id", _L), ("customer_id", _L), ("contact_date", _TS),
                   ("created_on", _TS), ("contact_type_id", _I), ("promo_id", _I),
                   ("center_id", _L), ("created_by", _I))
LOGINS = _struct(("login_id", _L), ("first_name", _S), ("last_name", _S), ("title", _S))
PRODUCTS = _struct(("product_id", _L), ("product_name", _S), ("description", _S))
PROMOS = _struct(("promo_id", _L), ("description", _S))

TABLES = {
    "centers": CENTERS, "tenants": TENANTS, "date_periods": DATE_PERIODS,
    "contact_types": CONTACT_TYPES, "web_sessions": WEB_SESSIONS,
    "traffic_counts": TRAFFIC_COUNTS, "lease_sales": LEASE_SALES, "customers": CUSTOMERS,
    "transactions": TRANSACTIONS, "transaction_details": TRANSACTION_DETAILS,
    "receipts": RECEIPTS, "contacts": CONTACTS, "logins": LOGINS, "products": PRODUCTS, "promos": PROMOS,
}
