"""Explicit schemas for every table. Schema inference is never used."""

from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(18,2)"

INTEGER_COLUMNS = ("step", "isfraud", "isflaggedfraud")
BALANCE_COLUMNS = (
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)
NAME_COLUMNS = ("nameorig", "namedest")
TEXT_COLUMNS = ("type", *NAME_COLUMNS)

# Maximum length, in characters, of each staged string column.
TEXT_LIMITS = {"type": 32, "nameorig": 64, "namedest": 64, "batch_id": 64}
# Maximum lengths of the job history columns when stored in a database.
JOB_TEXT_LIMITS = {"id": 36, "job_type": 32, "status": 32}

STAGED_SCHEMA = (
    StructType()
    .add("id", "long", nullable=False)
    .add("step", "integer", nullable=False)
    .add("type", "string", nullable=False)
    .add("amount", MONEY_TYPE, nullable=False)
    .add("nameorig", "string", nullable=False)
    .add("oldbalanceorg", MONEY_TYPE, nullable=False)
    .add("newbalanceorig", MONEY_TYPE, nullable=False)
    .add("namedest", "string", nullable=False)
    .add("oldbalancedest", MONEY_TYPE, nullable=False)
    .add("newbalancedest", MONEY_TYPE, nullable=False)
    .add("isfraud", "integer", nullable=False)
    .add("isflaggedfraud", "integer", nullable=False)
    .add("batch_id", "string")
    .add("loaded_at", "timestamp_ntz")
)

BATCH_METADATA_COLUMNS = ("batch_id", "loaded_at")
BATCH_SCHEMA = StructType([field for field in STAGED_SCHEMA if field.name != "id"])

# A transaction's business columns, excluding the id and batch metadata assigned at load time.
BUSINESS_SCHEMA = StructType(
    [field for field in BATCH_SCHEMA if field.name not in BATCH_METADATA_COLUMNS]
)
BUSINESS_COLUMNS = tuple(BUSINESS_SCHEMA.names)

ENRICHED_SCHEMA = (
    StructType(list(STAGED_SCHEMA))
    .add("balance_change_orig", "decimal(19,2)", nullable=False)
    .add("balance_change_dest", "decimal(19,2)", nullable=False)
    .add("transaction_hour", "integer", nullable=False)
    .add("transaction_day", "long", nullable=False)
    .add("amount_category", "string", nullable=False)
)

REJECTED_SCHEMA = StructType(list(STAGED_SCHEMA)).add(
    "reasons", "string", nullable=False
)
DEDUPLICATED_SCHEMA = StructType(list(ENRICHED_SCHEMA)).add(
    "copies", "long", nullable=False
)


def _add_raw_string_fields(schema: StructType) -> StructType:
    for column in BUSINESS_COLUMNS:
        schema.add(column, "string")
    return schema


RAW_SCHEMA = _add_raw_string_fields(
    StructType()
    .add("row_id", "long", nullable=False)
    .add("export_id", "long", nullable=False)
)

CSV_FILES_SCHEMA = (
    StructType()
    .add("file_id", "long", nullable=False)
    .add("file_path", "string", nullable=False)
    .add("batch_id", "string", nullable=False)
    .add("arrived_at", "timestamp_ntz", nullable=False)
)

CSV_LINES_SCHEMA = (
    StructType()
    .add("file_id", "long", nullable=False)
    .add("line_no", "long", nullable=False)
    .add("line_text", "string", nullable=False)
)

REJECTED_FILES_SCHEMA = (
    StructType()
    .add("file_path", "string", nullable=False)
    .add("verdict", "string", nullable=False)
    .add("record_count", "long", nullable=False)
    .add("missing_columns", "string", nullable=False)
)

LOAD_REQUESTS_SCHEMA = (
    StructType()
    .add("request_id", "long", nullable=False)
    .add("export_id", "long", nullable=False)
    .add("row_offset", "long", nullable=False)
    .add("row_limit", "long", nullable=False)
    .add("is_append", "boolean", nullable=False)
    .add("batch_id", "string", nullable=False)
    .add("requested_at", "timestamp_ntz", nullable=False)
)

MARK_LOG_SCHEMA = (
    StructType()
    .add("mark_id", "long", nullable=False)
    .add("name", "string", nullable=False)
    .add("entity", "string")
    .add("expression", "string")
    .add("type", "string", nullable=False)
    .add("value", "string")
    .add("description", "string")
    .add("modified_time", "timestamp_ntz", nullable=False)
)

JOB_HISTORY_SCHEMA = (
    StructType()
    .add("id", "string", nullable=False)
    .add("job_type", "string", nullable=False)
    .add("status", "string", nullable=False)
    .add("started_at", "timestamp_ntz")
    .add("finished_at", "timestamp_ntz")
    .add("duration_sec", "decimal(10,2)")
    .add("rows_read", "long")
    .add("rows_written", "long")
    .add("error_text", "string")
)

JOB_EVENTS_SCHEMA = (
    StructType()
    .add("event_id", "long", nullable=False)
    .add("job_id", "string", nullable=False)
    .add("job_type", "string")
    .add("status", "string", nullable=False)
    .add("event_time", "timestamp_ntz", nullable=False)
    .add("duration_sec", "decimal(10,2)")
    .add("rows_read", "long")
    .add("rows_written", "long")
    .add("error_text", "string")
)

STATUS_REQUESTS_SCHEMA = (
    StructType()
    .add("lookup_id", "long", nullable=False)
    .add("job_id", "string", nullable=False)
    .add("asked_at", "timestamp_ntz", nullable=False)
)

DAILY_TOTALS_SCHEMA = (
    StructType()
    .add("transaction_day", "long", nullable=False)
    .add("type", "string", nullable=False)
    .add("row_count", "long", nullable=False)
    .add("total_amount", "decimal(38,2)", nullable=False)
    .add("min_amount", MONEY_TYPE, nullable=False)
    .add("max_amount", MONEY_TYPE, nullable=False)
    .add("fraud_rows", "long", nullable=False)
    .add("last_increment", "long", nullable=False)
)

STEP_TOTALS_SCHEMA = (
    StructType()
    .add("step", "integer", nullable=False)
    .add("type", "string", nullable=False)
    .add("row_count", "long", nullable=False)
    .add("total_amount", "decimal(38,2)", nullable=False)
    .add("flagged_rows", "long", nullable=False)
)

ACCOUNT_BALANCES_SCHEMA = (
    StructType()
    .add("account", "string", nullable=False)
    .add("balance", MONEY_TYPE, nullable=False)
    .add("last_step", "integer", nullable=False)
    .add("last_id", "long", nullable=False)
    .add("leg_count", "long", nullable=False)
)

CASH_OUT_ALERTS_SCHEMA = (
    StructType()
    .add("transfer_id", "long", nullable=False)
    .add("cash_out_id", "long", nullable=False)
    .add("account", "string", nullable=False)
    .add("amount", MONEY_TYPE, nullable=False)
    .add("steps_between", "integer", nullable=False)
)
