"""The lender's feature books (tables of aggregated features).

Prefixes follow the risk analysts' existing naming convention: ``qt`` is a quantity and ``vl`` a
value; ``tot`` is the sum, ``med`` the mean and ``tt`` the count. ``u3m`` is the last three months.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.book_spec import (
    DAYS_PER_MONTH,
    BookSpec,
    AggregationRule,
    Slice,
    recent_month_slices,
)
from creditloom.operators.books import (
    join_books,
    build_book,
    build_sparse_book,
    repartition_by_key,
    with_slice_flags,
)
from creditloom.sources.schemas import BUREAU_CREDIT_KEY, CUSTOMER_KEY, LOAN_KEY

CONTRACT_STATUS = "name_contract_status"

# Monthly bureau statuses: closed, on time, unknown and up to one month past due.
BUREAU_STATUSES = (
    Slice("status_c", "status = 'C'"),
    Slice("status_0", "status = '0'"),
    Slice("status_x", "status = 'X'"),
    Slice("status_1", "status = '1'"),
)

# Bureau credits that are closed, active, or in the domestic currency.
BUREAU_CREDIT_KINDS = (
    Slice("cred_act_cld", "upper(credit_active) = 'CLOSED'"),
    Slice("cred_act_act", "upper(credit_active) = 'ACTIVE'"),
    Slice("cred_curr_1", "upper(credit_currency) = 'CURRENCY 1'"),
)

_DAY_MIN_MAX = AggregationRule({"qt_max": "max", "qt_min": "min"}, words=("day",))
_DAYS_PAST_DUE = AggregationRule({"qt_tot": "sum", "qt_med": "mean"}, words=("dpd",))
_SUM_AND_MEAN = AggregationRule({"vl_tot": "sum", "vl_med": "mean"})
_MEAN = AggregationRule({"vl_med": "mean"})

BUREAU_BALANCE = BookSpec(
    key=BUREAU_CREDIT_KEY,
    suffix="bureau_bl",
    slices=recent_month_slices("months_balance", (3, 6, 9, 12)),
    rules=(
        AggregationRule(
            {"qt_tt": "count", "qt_med": "mean", "qt_max": "max", "qt_min": "min"},
            words=("status_",),
        ),
    ),
)

_STATUS_MONTHS = AggregationRule({"qt_tot": "sum"}, words=("status_",))
BUREAU_STATUS_MONTHS = replace(BUREAU_BALANCE, rules=(_STATUS_MONTHS,))

BUREAU = BookSpec(
    key=CUSTOMER_KEY,
    suffix="bureau",
    slices=recent_month_slices("days_credit", (3, 6, 9, 12), DAYS_PER_MONTH)
    + BUREAU_CREDIT_KINDS,
    rules=(_DAY_MIN_MAX, _SUM_AND_MEAN),
    exclude=(BUREAU_CREDIT_KEY, "days_credit"),
)

BUREAU_STATUS_SHARES = BookSpec(
    key=CUSTOMER_KEY,
    suffix="bureau",
    slices=(Slice("all", "true"),),
    rules=(AggregationRule({"vl_med": "mean"}, words=("qt_med",)),),
    exclude=(BUREAU_CREDIT_KEY,),
)

POS_CASH = BookSpec(
    key=LOAN_KEY,
    suffix="pos_cash",
    slices=recent_month_slices("months_balance", (3, 6, 12)),
    rules=(_DAYS_PAST_DUE, _MEAN),
    exclude=(CUSTOMER_KEY, "months_balance"),
)

CREDIT_CARD = BookSpec(
    key=LOAN_KEY,
    suffix="cred_card",
    slices=recent_month_slices("months_balance", (3, 6, 12)),
    rules=(_DAYS_PAST_DUE, _SUM_AND_MEAN),
    exclude=(CUSTOMER_KEY, "months_balance"),
)

INSTALLMENTS = BookSpec(
    key=LOAN_KEY,
    suffix="installments",
    slices=recent_month_slices("days_instalment", (3, 6, 12), DAYS_PER_MONTH),
    rules=(_DAY_MIN_MAX, _SUM_AND_MEAN),
    exclude=(CUSTOMER_KEY, "num_instalment_version", "num_instalment_number"),
)

PREVIOUS = BookSpec(
    key=CUSTOMER_KEY,
    suffix="prev_app",
    slices=recent_month_slices("days_decision", (3, 6, 12), DAYS_PER_MONTH),
    rules=(AggregationRule({"qt_max": "max"}, words=("dpd", "day")), _MEAN),
    exclude=(LOAN_KEY, "days_decision", "sellerplace_area", "cnt_payment"),
    upper_case=True,
)


def bureau_balance_book(balance: DataFrame, status_months: bool = False) -> DataFrame:
    """Aggregate each credit's monthly reports: 4 status flags x 4 windows x 4 statistics.

    ``qt_tt`` counts all reports in the window, regardless of status; ``qt_med`` is the fraction with that status.
    ``status_months`` adds the 16 ``qt_tot`` counts of reports with each status.
    """
    (rule,) = BUREAU_BALANCE.rules
    if status_months:
        rule = replace(rule, statistics=rule.statistics | _STATUS_MONTHS.statistics)
    spec = replace(BUREAU_BALANCE, rules=(rule,))
    return build_book(
        repartition_by_key(with_slice_flags(balance, BUREAU_STATUSES), spec), spec
    )


def bureau_status_book(bureau: DataFrame, balance_book: DataFrame) -> DataFrame:
    """Average each status's share of the monthly reports over a customer's credits, deduplicated by credit key."""
    credit_to_customer = bureau.groupBy(BUREAU_CREDIT_KEY).agg(
        F.max(CUSTOMER_KEY).alias(CUSTOMER_KEY)
    )
    return build_book(
        join_books(credit_to_customer, BUREAU_CREDIT_KEY, [balance_book]),
        BUREAU_STATUS_SHARES,
    )


def previous_book(applications: DataFrame, *loan_books: DataFrame) -> DataFrame:
    """Aggregate previous applications and their loan-level feature books to one row per customer.

    Only applications from the last 12 months contribute to features, so only those are joined to the loan books.
    """
    return build_sparse_book(applications, PREVIOUS, LOAN_KEY, loan_books)
