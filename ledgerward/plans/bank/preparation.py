"""Cleaning and categorical encoding of the bank customer data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.categories import encode
from ledgerward.operators.cleaning import drop_missing, drop_values, encode_categories
from ledgerward.operators.ordering import with_row_index
from ledgerward.sources.datasets import BANK_CUSTOMERS

LEFT = "Attrited Customer"
STAYED = "Existing Customer"

# Downstream consumers of the encoded export depend on these codes. Marital status has no code 2.
CODEBOOK = {
    "attrition_flag": {LEFT: 0, STAYED: 1},
    "gender": {"F": 0, "M": 1},
    "education_level": {
        "Uneducated": 0,
        "High School": 1,
        "Graduate": 2,
        "College": 3,
        "Post-Graduate": 4,
        "Doctorate": 5,
    },
    "marital_status": {"Single": 0, "Married": 1, "Divorced": 3},
    "income_category": {
        "Less than $40K": 0,
        "$40K - $60K": 1,
        "$60K - $80K": 2,
        "$80K - $120K": 3,
        "$120K +": 4,
    },
    "card_category": {"Blue": 0, "Silver": 1, "Gold": 2, "Platinum": 3},
}

_UNKNOWN = dict.fromkeys(
    ["education_level", "marital_status", "income_category"], "Unknown"
)
_NOT_ATTRIBUTES = ("clientnum", "legacy_score_1", "legacy_score_2")
_UNLISTED_CODE = -1

ATTRIBUTES = [name for name in BANK_CUSTOMERS.columns if name not in _NOT_ATTRIBUTES]
MEASURES = [name for name in ATTRIBUTES if name not in CODEBOOK]
CHURN_FEATURES = [name for name in ATTRIBUTES if name != "attrition_flag"]


def drop_unknown_customers(customers: DataFrame) -> DataFrame:
    """Drop rows whose education, marital status or income is `Unknown`. Nulls are kept."""
    return drop_values(customers, _UNKNOWN)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop `Unknown` rows and return the attributes with a contiguous `row_index` as the ID."""
    return _anonymize_customers(drop_unknown_customers(customers))


def encode_customers(customers: DataFrame) -> DataFrame:
    """Clean as in `clean_customers` and encode categories. Encoding first reduces shuffle size."""
    return _anonymize_customers(
        encode_categories(drop_unknown_customers(customers), CODEBOOK)
    )


def build_churn_examples(customers: DataFrame) -> DataFrame:
    """Build deduplicated numeric feature rows with a `churned` label.

    Rows with missing or `Unknown` values are dropped. Categories that are not in the codebook,
    such as misspellings, get a sentinel code so that the customer can still be scored.
    """
    churned = encode(F.col("attrition_flag"), {STAYED: 0, LEFT: 1})
    labelled = drop_unknown_customers(customers).select(
        "clientnum", churned.alias("churned"), *CHURN_FEATURES
    )
    codebook = {
        name: codes for name, codes in CODEBOOK.items() if name in CHURN_FEATURES
    }
    encoded = encode_categories(drop_missing(labelled), codebook)
    return encoded.fillna(_UNLISTED_CODE, list(codebook)).distinct()


def _anonymize_customers(customers: DataFrame) -> DataFrame:
    """Replace the client number with a `row_index`, unless the input is already anonymized."""
    if customers.columns == ["row_index", *ATTRIBUTES]:
        return customers
    attributes = customers.select("clientnum", *ATTRIBUTES)
    return with_row_index(attributes, ["clientnum"], "row_index").drop("clientnum")
