"""Fixed schemas of the tables the jobs read and write.  No job infers types."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# One expense as the calculator stores it: no key, equal rows are separate expenses.
LEDGER = StructType([
    StructField("ledger_id", LongType()),
    StructField("amount", MONEY),
    StructField("category", StringType()),
    StructField("entry_date", DateType()),
])

# The ledger table with the session that appended each row.
EXPENSE_ENTRIES = StructType(LEDGER.fields + [
    StructField("session_id", LongType()),
    StructField("entered_at", TimestampType()),
])

# The header and column order of the calculator's CSV file.
LEDGER_CSV_HEADER = "Amount,Category,Date"
LEDGER_CSV = StructType([
    StructField("Amount", MONEY),
    StructField("Category", StringType()),
    StructField("Date", DateType()),
])

# Raw lines of ledger CSV files as they arrive in an inbox.
LEDGER_LINES = StructType([
    StructField("ledger_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])

CITIES = StructType([
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("population", LongType()),
])

# One stored weather lookup: an HTTP response or a transport error.
RESPONSES = StructType([
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("run_date", DateType()),
    StructField("attempt", IntegerType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", TimestampType()),
])

# The two paths of the weather payload that are used.
PAYLOAD = StructType([
    StructField("main", StructType([StructField("temp", DoubleType())])),
    StructField("weather", ArrayType(StructType([StructField("description", StringType())]))),
])

WEATHER = StructType([
    StructField("city", StringType()),
    StructField("temperature", DoubleType()),
    StructField("weather_description", StringType()),
])

HISTORY = StructType([
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("population", LongType()),
    StructField("temperature", DoubleType()),
    StructField("weather_description", StringType()),
    StructField("created_at", TimestampType()),
])

# Column length limits of the history table (VARCHAR sizes).
HISTORY_LIMITS = {"city": 100, "country": 2, "weather_description": 100}

CONNECTIONS = StructType([
    StructField("conn_id", StringType()),
    StructField("conn_type", StringType()),
    StructField("host", StringType()),
    StructField("login", StringType()),
    StructField("password", StringType()),
    StructField("schema_name", StringType()),
    StructField("extra", StringType()),
    StructField("updated_at", TimestampType()),
])

CONNECTION_UPDATES = StructType([
    StructField("conn_id", StringType()),
    StructField("account", StringType()),
    StructField("user_name", StringType()),
    StructField("password", StringType()),
    StructField("warehouse", StringType()),
    StructField("database_name", StringType()),
    StructField("schema_name", StringType()),
    StructField("role_name", StringType()),
    StructField("loaded_at", TimestampType()),
])
