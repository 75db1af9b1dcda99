"""Declared schemas of every warehouse table, in table order.

Bronze tables are typed but uncleaned copies of the extracts; silver tables add
derived columns and the load stamp ``dhw_create_date``; gold tables form the
star schema.  Schemas are fixed and enforced on write, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BRONZE_DDL = {
    "crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
                     "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    "crm_prd_info": "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
                    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
                         "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Load order of the six extracts: CRM first, then ERP.
TABLE_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
               "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
CRM_TABLES = TABLE_ORDER[:3]
ERP_TABLES = TABLE_ORDER[3:]

# Extract file name of each bronze table, as the source systems export them.
EXTRACT_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}

# Width of every string column in the source DDL.
STRING_WIDTH = 50

LOAD_STAMP = "dhw_create_date"

SILVER_DDL = {
    "crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
                     "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
                     "dhw_create_date TIMESTAMP_NTZ",
    "crm_prd_info": "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
                    "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dhw_create_date TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
                         "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, "
                         "sls_price INT, dhw_create_date TIMESTAMP_NTZ",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dhw_create_date TIMESTAMP_NTZ",
    "erp_loc_a101": "cid STRING, cntry STRING, dhw_create_date TIMESTAMP_NTZ",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING, "
                       "dhw_create_date TIMESTAMP_NTZ",
}

GOLD_DDL = {
    "dim_customers": "customer_key BIGINT, customer_id BIGINT, customer_number STRING, firstname STRING, "
                     "lastname STRING, country STRING, marital_status STRING, gender STRING, "
                     "birthdate DATE, create_date DATE",
    "dim_products": "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
                    "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
                    "product_cost INT, product_line STRING, start_date DATE",
    "fact_sales": "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
                  "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT",
}
GOLD_ORDER = ["dim_customers", "dim_products", "fact_sales"]


_TYPES = {
    "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(), "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(),
}


def schema(ddl: str) -> StructType:
    """Schema of a flat ``name TYPE, ...`` column list (the types used above).

    Built without a Spark session, so schemas are available at import time.
    """
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


def bronze_schema(table: str) -> StructType:
    return schema(BRONZE_DDL[table])


def silver_schema(table: str) -> StructType:
    return schema(SILVER_DDL[table])


def gold_schema(table: str) -> StructType:
    return schema(GOLD_DDL[table])
