"""Declared schemas of the lender's raw tables.

Each table's first column is its key. ``days_*`` and ``months_balance`` are relative to the customer's
current application, so negative values are in the past. ``amt_*`` columns are monetary amounts.
"""

CUSTOMER_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
BUREAU_CREDIT_KEY = "sk_id_bureau"
ID_PREFIX = "sk_id_"
TARGET = "target"
APPLICATION_DATE = "application_date"

# Application columns that identify or label a row and are never used as model features.
NON_FEATURES = (CUSTOMER_KEY, TARGET, APPLICATION_DATE)
# Prefix of the scratch columns left over in the application extract.
SCRATCH_PREFIX = "var_"
# Probabilities of default purchased from external agencies.
EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")

# Maps column names to Spark SQL types, in column order.
Schema = dict[str, str]


def _parse_schema(ddl: str) -> Schema:
    return dict(field.split() for field in ddl.split(","))


APPLICATION_SCHEMA = _parse_schema("""
    sk_id_curr bigint, target int, application_date date,
    name_contract_type string, code_gender string, flag_own_car string, name_type_suite string,
    name_income_type string, name_education_type string, name_family_status string, name_housing_type string,
    occupation_type string, organization_type string, wallsmaterial_mode string, employer_name string,
    cnt_children int, cnt_fam_members int,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    region_population_relative double, region_rating_client int,
    days_birth int, days_employed int, days_registration int, days_last_phone_change int,
    own_car_age int, flag_mobil int, flag_email int, cnt_enquiries_year int,
    years_beginexpluatation_avg double, years_beginexpluatation_medi double, commonarea_medi double,
    ext_score_1 double, ext_score_2 double, ext_score_3 double, var_1 double, var_2 double
""")

# The eight tables included in each data delivery.
DELIVERY_SCHEMAS: dict[str, Schema] = {
    "application_train": APPLICATION_SCHEMA,
    "application_test": {
        name: dtype for name, dtype in APPLICATION_SCHEMA.items() if name != TARGET
    },
    "bureau": _parse_schema("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        days_credit int, credit_day_overdue int, days_credit_enddate int, days_enddate_fact int,
        amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
        credit_type string, days_credit_update int, amt_annuity double
    """),
    "bureau_balance": _parse_schema(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": _parse_schema("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        amt_annuity double, amt_application double, amt_credit double, amt_down_payment double,
        amt_goods_price double, weekday_appr_process_start string, hour_appr_process_start int,
        rate_down_payment double, rate_interest_primary double, name_cash_loan_purpose string,
        name_contract_status string, days_decision int, name_payment_type string, code_reject_reason string,
        name_type_suite string, name_client_type string, name_goods_category string, name_portfolio string,
        name_product_type string, channel_type string, sellerplace_area int, name_seller_industry string,
        cnt_payment int, name_yield_group string, product_combination string,
        days_first_due int, days_termination int, nflag_insured_on_approval int
    """),
    "pos_cash_balance": _parse_schema("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment int,
        cnt_instalment_future int, name_contract_status string, sk_dpd int, sk_dpd_def int
    """),
    "credit_card_balance": _parse_schema("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual double, amt_drawings_atm_current double, amt_drawings_current double,
        amt_payment_current double, cnt_drawings_current int, name_contract_status string,
        sk_dpd int, sk_dpd_def int
    """),
    "installments_payments": _parse_schema("""
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version int, num_instalment_number int,
        days_instalment int, days_entry_payment int, amt_instalment double, amt_payment double
    """),
}

RAW_SCHEMAS: dict[str, Schema] = DELIVERY_SCHEMAS | {
    "bureau_csv_lines": _parse_schema(
        "line_id bigint, file_name string, line_no int, line_text string"
    ),
    "category_groups": _parse_schema(
        "feature string, category string, group_name string"
    ),
}
