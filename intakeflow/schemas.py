"""Explicit schemas of the logs and extracts, the application's fields, and the default contract."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Create-account and update-email requests as logged at the door.
INTAKE_REQUESTS = _struct(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("logged_at", TimestampType()),
    ("operation", StringType()),
    ("correlation_id", StringType()),
    ("body", StringType()),
)

QUERY_PARAM = _struct(("name", StringType()), ("values", ArrayType(StringType(), True)))

# Account and transaction queries forwarded to the provider.
ACCOUNT_QUERIES = _struct(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("logged_at", TimestampType()),
    ("correlation_id", StringType()),
    ("resource", StringType()),
    ("params", ArrayType(QUERY_PARAM, True)),
)

# Claimant checks forwarded to the agency.
CLAIMANT_CHECKS = _struct(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("logged_at", TimestampType()),
    ("nino", StringType()),
    ("transaction_id", StringType()),
    ("threshold", DoubleType()),
)

# Every reply from the provider or the agency; status is null when the call failed.
REPLIES = _struct(
    ("request_id", LongType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("exception", StringType()),
    ("elapsed_ns", LongType()),
)

# The provider's account extract, one row per NINO.
ACCOUNTS = _struct(
    ("nino", StringType()),
    ("account_number", StringType()),
    ("opened_on", DateType()),
    ("closed_on", DateType()),
    ("balance", DoubleType()),
    ("email", StringType()),
)

# The agency's claimant extract, one row per NINO.
CLAIMANTS = _struct(("nino", StringType()), ("earnings", DoubleType()), ("assessed_on", DateType()))

REPLY_LOG = "request_id BIGINT, logged_at TIMESTAMP, status INT, body STRING, exception STRING, elapsed_ns BIGINT"
ACCOUNT_VERSIONS = (
    "version_id BIGINT, nino STRING, changed_at TIMESTAMP, removed BOOLEAN, account_number STRING, balance DOUBLE, closed_on DATE, email STRING"
)

TABLES = {
    "intake_requests": INTAKE_REQUESTS,
    "account_queries": ACCOUNT_QUERIES,
    "claimant_checks": CLAIMANT_CHECKS,
    "replies": REPLIES,
    "accounts": ACCOUNTS,
    "claimants": CLAIMANTS,
    "reply_log": REPLY_LOG,
    "account_versions": ACCOUNT_VERSIONS,
}

# The request logs and the operations they carry.
REQUEST_LOGS = ("intake_requests", "account_queries", "claimant_checks")
OPERATIONS = ("create_account", "update_email", "query_account", "claimant_check")


class Field:
    """One field of the application: its JSON name, column name, whether decoding requires it, and kind."""

    def __init__(self, json_name: str, column: str | None, required: bool, kind: str = "string"):
        self.json_name = json_name
        self.column = column
        self.required = required
        self.kind = kind


# The application's fields in record order; "object" fields hold the nested lists below.
CONTACT_FIELDS = [
    Field("address1", "address1", True),
    Field("address2", "address2", True),
    Field("address3", "address3", False),
    Field("address4", "address4", False),
    Field("address5", "address5", False),
    Field("postcode", "postcode", True),
    Field("countryCode", "country_code", False),
    Field("email", "email", False),
    Field("phoneNumber", "phone_number", False),
    Field("communicationPreference", "communication_preference", True),
]
BANK_FIELDS = [
    Field("sortCode", "sort_code", True),
    Field("accountNumber", "account_number", True),
    Field("rollNumber", "roll_number", False),
    Field("accountName", "account_name", True),
]
ROOT_FIELDS = [
    Field("forename", "forename", True),
    Field("surname", "surname", True),
    Field("dateOfBirth", "date_of_birth", True, "date"),
    Field("nino", "nino", True),
    Field("contactDetails", None, True, "object"),
    Field("registrationChannel", "registration_channel", True),
    Field("nbaDetails", None, False, "object"),
    Field("version", "version", False),
    Field("systemId", "system_id", False),
]
NESTED_FIELDS = {"contactDetails": CONTACT_FIELDS, "nbaDetails": BANK_FIELDS}

# Column order of a decoded application.
APPLICATION_COLUMNS = [
    "forename", "surname", "date_of_birth", "nino",
    "address1", "address2", "address3", "address4", "address5", "postcode", "country_code",
    "email", "phone_number", "communication_preference", "registration_channel",
    "sort_code", "account_number", "roll_number", "account_name", "version", "system_id",
]


def _text(min_length: int | None = None, max_length: int | None = None, pattern: str | None = None) -> dict:
    rule: dict = {"type": "string"}
    if min_length is not None:
        rule["minLength"] = min_length
    if max_length is not None:
        rule["maxLength"] = max_length
    if pattern is not None:
        rule["pattern"] = pattern
    return rule


# The application contract, a JSON Schema with the keywords type, properties,
# required, additionalProperties, minLength, maxLength and pattern.  Values are
# those of the provider's interface; patterns are ECMA-262.
APPLICATION_CONTRACT = {
    "type": "object",
    "additionalProperties": False,
    "required": ["forename", "surname", "dateOfBirth", "contactDetails", "registrationChannel", "nino"],
    "properties": {
        "version": _text(1, 6),
        "systemId": _text(1, 20),
        "nino": _text(
            9, 9,
            "^(([A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z])([0-9]{2})([0-9]{2})([0-9]{2})([A-D]{1})|((XX)(99)(99)(99)(X)))$",
        ),
        "forename": _text(1, 26),
        "surname": _text(1, 300),
        "dateOfBirth": _text(8, 8, "^[0-9]{4}(01|02|03|04|05|06|07|08|09|10|11|12)[0-9]{2}$"),
        "contactDetails": {
            "type": "object",
            "additionalProperties": False,
            "required": ["address1", "address2", "postcode", "communicationPreference"],
            "properties": {
                "address1": _text(max_length=35),
                "address2": _text(max_length=35),
                "address3": _text(max_length=35),
                "address4": _text(max_length=35),
                "address5": _text(max_length=35),
                "postcode": _text(max_length=10),
                "countryCode": _text(2, 2, "[A-Z][A-Z]"),
                "communicationPreference": _text(2, 2, "00|02"),
                "phoneNumber": _text(max_length=15),
                "email": _text(max_length=254, pattern="^.{1,64}@.{1,252}$"),
            },
        },
        "registrationChannel": _text(max_length=10, pattern="^online$|^callCentre$"),
        "nbaDetails": {
            "type": "object",
            "additionalProperties": False,
            "required": ["accountNumber", "sortCode", "accountName"],
            "properties": {
                "accountNumber": _text(1, 8, "^(\\d){1,8}$"),
                "sortCode": _text(8, 8, "^(\\d){2}-(\\d){2}-(\\d){2}$"),
                "accountName": _text(2, 35),
                "rollNumber": _text(4, 18, "^([0-9a-zA-Z\\/\\.-]{4,18})$"),
            },
        },
    },
}
