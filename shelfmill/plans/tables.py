"""The 21 Silver tables: six facts and fifteen dimensions, named as in the TPC-DS retail schema."""

from __future__ import annotations

from dataclasses import replace

from shelfmill.functions.parsing import date_from_parts
from shelfmill.functions.text import trimmed
from shelfmill.plans.spec import BAD_ORDER, Field, FieldType, ValidationRule, TableSpec

# The four foreign keys of a party to a sale or return, mapped to their dimensions.
PARTY_KEYS = {
    "customer": "customer",
    "cdemo": "customer_demographics",
    "hdemo": "household_demographics",
    "addr": "customer_address",
}

# Amount columns of the fact tables, without the table prefix.
_PRICE_COLUMNS = (
    "wholesale_cost",
    "list_price",
    "sales_price",
    "ext_discount_amt",
    "ext_sales_price",
    "ext_wholesale_cost",
    "ext_list_price",
    "ext_tax",
    "coupon_amt",
)
_PAYMENT_COLUMNS = ("net_paid", "net_paid_inc_tax")
_SHIPPED_SALE_COLUMNS = (
    *_PRICE_COLUMNS,
    "ext_ship_cost",
    *_PAYMENT_COLUMNS,
    "net_paid_inc_ship",
    "net_paid_inc_ship_tax",
    "net_profit",
)
_REFUND_COLUMNS = (
    "return_tax",
    "return_amt_inc_tax",
    "fee",
    "return_ship_cost",
    "refunded_cash",
    "reversed_charge",
)


def _key_field(
    name: str, dimension: str | None = None, *, required: bool = True
) -> Field:
    return Field(name, FieldType.KEY, required=required, dimension=dimension)


def _party_key_fields(prefix: str, optional: tuple[str, ...] = ()) -> list[Field]:
    return [
        _key_field(
            f"{prefix}_{key_name}_sk", dimension, required=key_name not in optional
        )
        for key_name, dimension in PARTY_KEYS.items()
    ]


def _text_fields(*names: str) -> list[Field]:
    return [Field(name) for name in names]


def _measure_field(name: str, field_type: FieldType, *, signed: bool = False) -> Field:
    return Field(name, field_type, filled=True, non_negative=not signed)


def _amount_fields(prefix: str, *names: str, signed: bool = False) -> list[Field]:
    return [
        _measure_field(f"{prefix}_{name}", FieldType.AMOUNT, signed=signed)
        for name in names
    ]


def _text_dimension(name: str, key: str, *text_columns: str) -> TableSpec:
    return TableSpec(name, (_key_field(key), *_text_fields(*text_columns)))


STORE_SALES = TableSpec(
    "store_sales",
    (
        _key_field("ss_sold_date_sk", "date_dim"),
        _key_field("ss_item_sk", "item"),
        *_party_key_fields("ss"),
        _key_field("ss_store_sk", "store"),
        _key_field("ss_promo_sk"),
        _key_field("ss_ticket_number", required=False),
        _measure_field("ss_quantity", FieldType.INTEGER),
        *_amount_fields("ss", *_PRICE_COLUMNS),
        *_amount_fields("ss", *_PAYMENT_COLUMNS, signed=True),
        *_amount_fields("ss", "net_profit"),
    ),
    line_key=("ss_ticket_number", "ss_item_sk"),
)

STORE_RETURNS = TableSpec(
    "store_returns",
    (
        _key_field("sr_returned_date_sk", "date_dim"),
        _key_field("sr_item_sk", "item"),
        *_party_key_fields("sr"),
        _key_field("sr_store_sk", "store"),
        _key_field("sr_reason_sk", "reason"),
        _key_field("sr_ticket_number", required=False),
        _measure_field("sr_return_quantity", FieldType.INTEGER),
        *_amount_fields(
            "sr", "return_amt", *_REFUND_COLUMNS, "store_credit", "net_loss"
        ),
    ),
    line_key=("sr_ticket_number", "sr_item_sk"),
)

CATALOG_SALES = TableSpec(
    "catalog_sales",
    (
        _key_field("cs_sold_date_sk", "date_dim"),
        _key_field("cs_ship_date_sk", "date_dim"),
        *_party_key_fields("cs_bill"),
        *_party_key_fields("cs_ship", optional=("cdemo", "hdemo", "addr")),
        _key_field("cs_call_center_sk", "call_center"),
        _key_field("cs_catalog_page_sk", "catalog_page"),
        _key_field("cs_ship_mode_sk", "ship_mode"),
        _key_field("cs_warehouse_sk", "warehouse"),
        _key_field("cs_item_sk", "item"),
        _key_field("cs_promo_sk"),
        _key_field("cs_order_number"),
        _measure_field("cs_quantity", FieldType.INTEGER, signed=True),
        *_amount_fields("cs", *_SHIPPED_SALE_COLUMNS, signed=True),
    ),
    line_key=("cs_order_number", "cs_item_sk"),
)

CATALOG_RETURNS = TableSpec(
    "catalog_returns",
    (
        _key_field("cr_returned_date_sk", "date_dim"),
        _key_field("cr_item_sk", "item"),
        *_party_key_fields("cr_refunded"),
        *_party_key_fields("cr_returning", optional=tuple(PARTY_KEYS)),
        _key_field("cr_call_center_sk", "call_center"),
        _key_field("cr_catalog_page_sk", "catalog_page"),
        _key_field("cr_ship_mode_sk", "ship_mode"),
        _key_field("cr_warehouse_sk", "warehouse"),
        _key_field("cr_reason_sk", "reason"),
        _key_field("cr_order_number", required=False),
        _measure_field("cr_return_quantity", FieldType.INTEGER, signed=True),
        *_amount_fields(
            "cr",
            "return_amount",
            *_REFUND_COLUMNS,
            "store_credit",
            "net_loss",
            signed=True,
        ),
    ),
    line_key=("cr_order_number", "cr_item_sk"),
)

WEB_SALES = TableSpec(
    "web_sales",
    (
        _key_field("ws_sold_date_sk", "date_dim"),
        _key_field("ws_ship_date_sk", "date_dim"),
        _key_field("ws_item_sk", "item"),
        *_party_key_fields("ws_bill"),
        *_party_key_fields("ws_ship"),
        _key_field("ws_web_page_sk", "web_page"),
        _key_field("ws_web_site_sk", "web_site", required=False),
        _key_field("ws_ship_mode_sk", "ship_mode"),
        _key_field("ws_warehouse_sk", "warehouse"),
        _key_field("ws_order_number", required=False),
        _measure_field("ws_quantity", FieldType.INTEGER),
        *_amount_fields("ws", *_SHIPPED_SALE_COLUMNS),
    ),
    line_key=("ws_order_number", "ws_item_sk"),
)

WEB_RETURNS = TableSpec(
    "web_returns",
    (
        _key_field("wr_returned_date_sk", "date_dim"),
        _key_field("wr_item_sk", "item"),
        _key_field("wr_refunded_cdemo_sk", "customer_demographics"),
        _key_field("wr_refunded_hdemo_sk", "household_demographics"),
        _key_field("wr_refunded_addr_sk", "customer_address"),
        _key_field("wr_returning_customer_sk", "customer", required=False),
        _key_field("wr_refunded_customer_sk", "customer", required=False),
        _key_field("wr_returning_cdemo_sk", "customer_demographics", required=False),
        _key_field("wr_returning_hdemo_sk", "household_demographics", required=False),
        _key_field("wr_returning_addr_sk", "customer_address", required=False),
        _key_field("wr_web_page_sk", "web_page"),
        _key_field("wr_reason_sk", "reason"),
        _key_field("wr_order_number", required=False),
        _measure_field("wr_return_quantity", FieldType.INTEGER),
        *_amount_fields(
            "wr", "return_amt", *_REFUND_COLUMNS, "account_credit", "net_loss"
        ),
    ),
    line_key=("wr_order_number", "wr_item_sk"),
)

ITEM = TableSpec(
    "item",
    (
        _key_field("i_item_sk"),
        Field("i_item_id"),
        Field("i_rec_start_date", FieldType.DATE),
        Field("i_rec_end_date", FieldType.DATE),
        Field("i_item_desc"),
        _measure_field("i_current_price", FieldType.REAL),
        _measure_field("i_wholesale_cost", FieldType.REAL),
        *_text_fields("i_brand_id", "i_brand", "i_class_id", "i_class"),
        Field("i_category_id", required=True),
        Field("i_category"),
        Field("i_manufact_id", required=True),
        Field("i_manufact"),
        _measure_field("i_size", FieldType.REAL),
        *_text_fields("i_formulation", "i_color"),
        _measure_field("i_units", FieldType.INTEGER),
        Field("i_container"),
        Field("i_manager_id", required=True),
        Field("i_product_name"),
    ),
    checks=(
        ValidationRule(
            BAD_ORDER, "i_rec_end_date", "{i_rec_start_date} <= {i_rec_end_date}"
        ),
    ),
)

# ITEM drops current versions (no end date) and coerces non-numeric sizes and units to 0.
# This variant keeps current versions and reads sizes and units as strings.
ITEM_WITH_CURRENT = replace(
    ITEM,
    fields=(
        *(Field(f.name) if f.name in ("i_size", "i_units") else f for f in ITEM.fields),
        Field(
            "is_current",
            FieldType.FLAG,
            formula=f"{trimmed('string(i_rec_end_date)')} IS NULL",
        ),
    ),
    checks=(
        ValidationRule(BAD_ORDER, "i_rec_start_date", "{i_rec_start_date} IS NOT NULL"),
        ValidationRule(
            BAD_ORDER,
            "i_rec_end_date",
            "{is_current} OR {i_rec_start_date} <= {i_rec_end_date}",
        ),
    ),
)

BIRTH_DATE_PARTS = ("c_birth_year", "c_birth_month", "c_birth_day")

_CUSTOMER_FIELDS = (
    _key_field("c_customer_sk"),
    Field("c_customer_id"),
    _key_field("c_current_cdemo_sk", "customer_demographics"),
    _key_field("c_current_hdemo_sk", "household_demographics"),
    _key_field("c_current_addr_sk", "customer_address"),
    _key_field("c_first_shipto_date_sk", "date_dim"),
    _key_field("c_first_sales_date_sk", "date_dim"),
    Field("c_last_review_date_sk", FieldType.KEY, renamed_from="c_last_review_date"),
    *_text_fields(
        "c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag"
    ),
    Field("dob", FieldType.DATE, formula=date_from_parts(*BIRTH_DATE_PARTS)),
    *_text_fields("c_birth_country", "c_login", "c_email_address"),
)
CUSTOMER = TableSpec(
    "customer",
    _CUSTOMER_FIELDS,
    unique_by=tuple(field.name for field in _CUSTOMER_FIELDS if field.required),
)

# A customer's latest record sorts highest on these columns. Keys are compared numerically.
RECORD_PRECEDENCE = (
    "c_first_sales_date_sk",
    "c_first_shipto_date_sk",
    "load_date",
    "c_current_addr_sk",
    "c_current_hdemo_sk",
    "c_current_cdemo_sk",
)

DATE_DIM = TableSpec(
    "date_dim", (_key_field("d_date_sk"), Field("d_date", FieldType.LOOSE_DATE))
)

STORE = TableSpec(
    "store",
    (
        _key_field("s_store_sk"),
        *_text_fields("s_store_id", "s_store_name", "s_city", "s_state", "s_country"),
        Field("s_zip", FieldType.INTEGER),
    ),
)

HOUSEHOLD_DEMOGRAPHICS = TableSpec(
    "household_demographics",
    (_key_field("hd_demo_sk"), _key_field("hd_income_band_sk", "income_band")),
)

INCOME_BAND = TableSpec(
    "income_band",
    (
        _key_field("ib_income_band_sk"),
        Field("ib_lower_bound", FieldType.INTEGER),
        Field("ib_upper_bound", FieldType.INTEGER),
    ),
    checks=(
        ValidationRule(
            BAD_ORDER, "ib_upper_bound", "{ib_lower_bound} < {ib_upper_bound}"
        ),
    ),
)

CUSTOMER_ADDRESS = _text_dimension(
    "customer_address", "ca_address_sk", "ca_country", "ca_state", "ca_zip"
)
CALL_CENTER = _text_dimension(
    "call_center",
    "cc_call_center_sk",
    "cc_call_center_id",
    "cc_name",
    "cc_city",
    "cc_state",
    "cc_country",
)
CATALOG_PAGE = _text_dimension(
    "catalog_page",
    "cp_catalog_page_sk",
    "cp_catalog_page_id",
    "cp_department",
    "cp_catalog_number",
)
CUSTOMER_DEMOGRAPHICS = _text_dimension(
    "customer_demographics",
    "cd_demo_sk",
    "cd_gender",
    "cd_marital_status",
    "cd_education_status",
    "cd_purchase_estimate",
    "cd_credit_rating",
)
REASON = _text_dimension("reason", "r_reason_sk", "r_reason_id", "r_reason_desc")
SHIP_MODE = _text_dimension(
    "ship_mode",
    "sm_ship_mode_sk",
    "sm_ship_mode_id",
    "sm_type",
    "sm_code",
    "sm_carrier",
    "sm_contract",
)
WAREHOUSE = _text_dimension(
    "warehouse", "w_warehouse_sk", "w_warehouse_name", "w_city", "w_state", "w_country"
)
WEB_PAGE = _text_dimension(
    "web_page", "wp_web_page_sk", "wp_web_page_id", "wp_url", "wp_type"
)
WEB_SITE = _text_dimension(
    "web_site",
    "web_site_sk",
    "web_site_id",
    "web_name",
    "web_city",
    "web_state",
    "web_country",
)

# Large tables come first, so that a layer starts its longest-running jobs first.
FACTS = (
    STORE_SALES,
    CATALOG_SALES,
    WEB_SALES,
    STORE_RETURNS,
    CATALOG_RETURNS,
    WEB_RETURNS,
)
DIMENSIONS = (
    CUSTOMER,
    ITEM,
    CUSTOMER_ADDRESS,
    DATE_DIM,
    CUSTOMER_DEMOGRAPHICS,
    CATALOG_PAGE,
    HOUSEHOLD_DEMOGRAPHICS,
    WEB_PAGE,
    STORE,
    INCOME_BAND,
    REASON,
    SHIP_MODE,
    WEB_SITE,
    WAREHOUSE,
    CALL_CENTER,
)
ALL_TABLES = (*FACTS, *DIMENSIONS)
TABLES = {spec.name: spec for spec in ALL_TABLES}

# Derived item and customer dimensions, materialised on demand for the complete sales extract.
ITEM_CURRENT = replace(ITEM_WITH_CURRENT, name="item_current", made_from=ITEM.name)
CUSTOMER_LATEST = TableSpec(
    "customer_latest",
    (*_CUSTOMER_FIELDS, Field("load_date", FieldType.LOOSE_DATE)),
    unique_by=CUSTOMER.key,
    precedence=tuple(
        f"try_cast({name} AS bigint)" if name in CUSTOMER.key_columns else name
        for name in RECORD_PRECEDENCE
    ),
    made_from=CUSTOMER.name,
)
DERIVED_TABLES = {spec.source: spec for spec in (ITEM_CURRENT, CUSTOMER_LATEST)}
