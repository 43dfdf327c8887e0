"""Declared schemas of the domain tables.

Reading with a declared schema (instead of inferring one) means a file with a
drifted column type fails at the scan rather than silently changing results,
and it lets Spark skip the schema-inference pass on large inputs.
Money is ``decimal(19,4)``; timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(19,4)"

SCHEMAS: dict[str, str] = {
    "province": (
        "state_id int, state_code string, name string, country_code string, "
        "country_name string, territory_id int, "
        "tax_rates array<struct<tax_rate_id:int,tax_type:int,rate:decimal(10,4),name:string>>"
    ),
    "territory": "territory_id int, name string, country_code string, group_name string",
    "product": (
        "product_id int, name string, product_number string, color string, size string, "
        f"weight double, category string, make_flag boolean, standard_cost {MONEY}, "
        f"list_price {MONEY}, sell_start_date date, sell_end_date date"
    ),
    "account": (
        "customer_id bigint, account_number string, customer_type string, territory_id int, "
        "store_name string, title string, first_name string, middle_name string, "
        "last_name string, email_address string, phone string, email_promotion int, "
        "modified_ts timestamp_ntz"
    ),
    "address": (
        "address_id bigint, customer_id bigint, address_type string, line1 string, "
        "line2 string, city string, state_id int, postal_code string, modified_ts timestamp_ntz"
    ),
    "order_header": (
        "order_id bigint, revision_number int, order_ts timestamp_ntz, due_ts timestamp_ntz, "
        "ship_ts timestamp_ntz, status int, online_order_flag boolean, "
        "purchase_order_number string, customer_id bigint, sales_person_id bigint, "
        f"territory_id int, sub_total {MONEY}, tax_amt {MONEY}, freight {MONEY}, "
        f"total_due {MONEY}, comment string, modified_ts timestamp_ntz"
    ),
    "order_detail": (
        "detail_id bigint, order_id bigint, carrier_tracking_number string, order_qty int, "
        f"product_id int, special_offer_id int, unit_price {MONEY}, "
        f"unit_price_discount {MONEY}, modified_ts timestamp_ntz"
    ),
    "employee": (
        "employee_id bigint, national_id string, login_id string, manager_id bigint, "
        "job_title string, birth_date date, marital_status string, gender string, "
        "hire_date date, salaried_flag boolean, vacation_hours int, sick_leave_hours int, "
        "current_flag boolean, modified_date date"
    ),
    "department_history": (
        "record_id bigint, employee_id bigint, department_id int, department_name string, "
        "group_name string, shift_id int, shift_name string, start_date date, end_date date, "
        "modified_date date"
    ),
    "pay_history": (
        "record_id bigint, employee_id bigint, rate_change_date date, "
        f"rate {MONEY}, pay_frequency int, modified_date date"
    ),
    "invoice_line": (
        "invoice_no string, stock_code string, description string, quantity int, "
        f"invoice_ts timestamp_ntz, unit_price {MONEY}, customer_id bigint, country string, "
        "loaded_ts timestamp_ntz"
    ),
    "patient": (
        "patient_id bigint, male int, age int, education int, current_smoker int, "
        "cigs_per_day int, bp_meds int, prevalent_stroke int, prevalent_hyp int, "
        "diabetes int, tot_chol int, sys_bp double, dia_bp double, bmi double, "
        "heart_rate int, glucose int, ten_year_chd int"
    ),
}

DOMAIN_TABLES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared schema of a domain table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])
