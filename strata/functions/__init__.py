"""Column-level rules.  Every function takes and returns ``Column`` objects.

They compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never move a row into Python.
"""

from strata.functions.text import match_key, trim_spaces, first_chars, from_position, drop_char
from strata.functions.rules import (
    MARITAL_STATUS_CODES,
    CRM_GENDER_CODES,
    PRODUCT_LINE_CODES,
    ERP_GENDER_CODES,
    COUNTRY_CODES,
    decode,
    standardize,
    decode_marital_status,
    decode_crm_gender,
    decode_product_line,
    normalize_erp_gender,
    normalize_country,
    extract_category_id,
    extract_product_number,
    strip_key_prefix,
    drop_key_separator,
    fill_missing,
    int_to_date,
    null_if_future,
    repair_amount,
    repair_price,
    prefer_trusted,
)

__all__ = [
    "match_key", "trim_spaces", "first_chars", "from_position", "drop_char",
    "MARITAL_STATUS_CODES", "CRM_GENDER_CODES", "PRODUCT_LINE_CODES", "ERP_GENDER_CODES",
    "COUNTRY_CODES", "decode", "standardize", "decode_marital_status", "decode_crm_gender",
    "decode_product_line", "normalize_erp_gender", "normalize_country", "extract_category_id",
    "extract_product_number", "strip_key_prefix", "drop_key_separator", "fill_missing",
    "int_to_date", "null_if_future", "repair_amount", "repair_price", "prefer_trusted",
]
