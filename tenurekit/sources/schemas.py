"""Declared schemas of the raw inputs and of the typed tables built from them."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw payment events, as the service delivers them: dates are yyyyMMdd integers
# and flags 0/1 integers.  Both releases share this layout.
RAW_TRANSACTIONS = _struct(
    ("msno", StringType()),
    ("payment_method_id", IntegerType()),
    ("payment_plan_days", IntegerType()),
    ("plan_list_price", IntegerType()),
    ("actual_amount_paid", IntegerType()),
    ("is_auto_renew", IntegerType()),
    ("transaction_date", IntegerType()),
    ("membership_expire_date", IntegerType()),
    ("is_cancel", IntegerType()),
)

RAW_MEMBERS = _struct(
    ("msno", StringType()),
    ("city", IntegerType()),
    ("bd", IntegerType()),
    ("gender", StringType()),
    ("registered_via", IntegerType()),
    ("registration_init_time", IntegerType()),
)

RAW_USER_LOGS = _struct(
    ("msno", StringType()),
    ("date", IntegerType()),
    ("num_25", IntegerType()),
    ("num_50", IntegerType()),
    ("num_75", IntegerType()),
    ("num_985", IntegerType()),
    ("num_100", IntegerType()),
    ("num_unq", IntegerType()),
    ("total_secs", DoubleType()),
)

RAW_TRAIN = _struct(("msno", StringType()), ("is_churn", IntegerType()))

RAW_EXT_LABELS = _struct(("msno", StringType()), ("is_churn", StringType()))

RAW_COHORT_LINES = _struct(("line", StringType()))

RAW_SCHEMAS = {
    "transactions": RAW_TRANSACTIONS,
    "transactions_v2": RAW_TRANSACTIONS,
    "members": RAW_MEMBERS,
    "user_logs": RAW_USER_LOGS,
    "train": RAW_TRAIN,
    "ext_labels": RAW_EXT_LABELS,
    "cohort_lines": RAW_COHORT_LINES,
}

# Typed payment events; every operator on transactions reads these names.
TRANSACTIONS = _struct(
    ("msno", StringType()),
    ("pay_method", IntegerType()),
    ("plan_days", IntegerType()),
    ("list_price", IntegerType()),
    ("actual_paid", IntegerType()),
    ("auto_renew", BooleanType()),
    ("trans_date", DateType()),
    ("exp_date", DateType()),
    ("is_cancel", BooleanType()),
    ("release", IntegerType()),
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# The nine fields that identify one payment event.
EVENT_COLUMNS = TRANSACTION_COLUMNS[:-1]

MEMBERS = _struct(
    ("msno", StringType()),
    ("city", IntegerType()),
    ("bd", IntegerType()),
    ("gender", StringType()),
    ("registered_via", IntegerType()),
    ("registration_date", DateType()),
)

MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]

USER_LOGS = _struct(
    ("msno", StringType()),
    ("log_date", DateType()),
    ("num_25", IntegerType()),
    ("num_50", IntegerType()),
    ("num_75", IntegerType()),
    ("num_985", IntegerType()),
    ("num_100", IntegerType()),
    ("num_unq", IntegerType()),
    ("total_secs", DoubleType()),
)

USER_LOG_COLUMNS = [f.name for f in USER_LOGS.fields]

# Tables that a folder may hold typed; columns are in the order of the raw ones.
TYPED_SCHEMAS = {"transactions": TRANSACTIONS, "transactions_v2": TRANSACTIONS, "members": MEMBERS, "user_logs": USER_LOGS}

# Effective subscription periods.
PERIODS = _struct(
    ("msno", StringType()),
    ("tid", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("is_indeterminate", BooleanType()),
)

PLAY_COLUMNS = ["num_25", "num_50", "num_75", "num_985", "num_100"]
