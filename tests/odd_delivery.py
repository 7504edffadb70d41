"""Create a test copy of a delivery with synthetic data quality issues and edge cases that the schemas allow."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.schemas import DELIVERY_SCHEMAS, ID_PREFIX, RAW_SCHEMAS, TARGET

NULL_FRACTION = 0.04
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)

APPLICATION_EDGE_CASES = {
    "name_contract_type": ["", " ", "CASH"],
    "organization_type": ["it's", "back\\slash", "nan", "\U0001f3e6", "Ａ"],
    "name_housing_type": ["a.b", "`tick`"],
    "ext_score_2": [1.25, -0.5, 0.5, 0.1, 0.3],
    "var_2": [-0.0, 0.0],
    "amt_income_total": [3e12],
    "days_birth": [-1],
}
EDGE_CASE_VALUES = {
    "application_train": APPLICATION_EDGE_CASES
    | {"sk_id_curr": [-3, -7, 2**60 + 1, 2**60 + 2]},
    "application_test": APPLICATION_EDGE_CASES
    | {"code_gender": ["never seen"], "amt_goods_price": [-1e9, 1e12]},
    "bureau": {"amt_credit_sum": [1.005, -2.675, 0.125, 0.0049]},
    "pos_cash_balance": {
        "name_contract_status": ["On\N{EM SPACE}holiday", "All", "x.`y`", ""]
    },
    "credit_card_balance": {"amt_balance": [-0.005, 0.015, 10.0001]},
    "installments_payments": {"amt_payment": [0.005, 1.115, -3.335, 7.7777]},
    "bureau_csv_lines": {
        "line_text": [
            None,
            "",
            '1,2,"a,""b""","",1,2,3,4,5.5,6,7,8,9,10,x,11,12',
            '1,2,a"b,c,1,2,3,4,5,6,7,8,9,10,x,11,12',
            "1,2,a,b,2147483648,2,3,4,5,6,7,8,9,10,x,11,12",
            ",2,a,b,1,2,3,4,5,6,7,8,9,10,x,11,12",
        ]
    },
}
# Training columns overwritten with a constant or null in every row.
CONSTANT_COLUMNS = {
    "commonarea_medi": None,
    "wallsmaterial_mode": None,
    "region_population_relative": 0.1,
}


def _inject_edge_cases(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    for row in rows:
        if table_name == "application_train":
            row.update(CONSTANT_COLUMNS)
        if table_name in DELIVERY_SCHEMAS:
            nullable_columns = [
                column
                for column in row
                if column != TARGET and not column.startswith(ID_PREFIX)
            ]
            row.update(
                {
                    column: None
                    for column in nullable_columns
                    if rng.random() < NULL_FRACTION
                }
            )
    for column, values in EDGE_CASE_VALUES.get(table_name, {}).items():
        n_copies = len(rows) // 40 if table_name in HISTORY_TABLES else 1
        for row, value in zip(
            rng.sample(rows, len(values) * n_copies), values * n_copies, strict=True
        ):
            row[column] = value
    if table_name in HISTORY_TABLES:
        rows += rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_edge_case_copy(source: Path, destination: Path) -> None:
    """Copy all tables, adding nulls, edge cases, duplicates and skew (one row fills a third of each history table)."""
    for table_name in RAW_SCHEMAS:
        source_table = pq.read_table(source / f"{table_name}.parquet")
        rows = _inject_edge_cases(
            table_name, source_table.to_pylist(), random.Random(table_name)
        )
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            destination / f"{table_name}.parquet",
        )
