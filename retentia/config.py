"""Column roles and fixed business constants of the customer data model."""

ID = "customerID"
TARGET = "Churn"

# Snapshot bookkeeping columns of a delivered extract.
AS_OF = "as_of"
LOADED_AT = "loaded_at"
SOURCE_FILE = "source_file"

# The fifteen raw categorical columns, in table order.
RAW_CATEGORICALS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]

# Categoricals that are one-hot encoded: the raw ones plus the tenure bins.
ENCODED_CATEGORICALS = RAW_CATEGORICALS + ["tenure_group"]

# The nine service columns counted by total_services.
SERVICE_COLUMNS = [
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies",
]
# Values of a service column that mean "subscribed".
SUBSCRIBED_VALUES = ["Yes", "Fiber optic", "DSL"]

# The seven numeric model inputs (standardised) and four 0/1 flags (kept as is).
NUMERIC_INPUTS = [
    "SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges",
    "avg_monthly_charge", "charge_tenure_ratio", "total_services",
]
FLAG_INPUTS = ["is_long_term", "has_premium_support", "is_autopay", "has_streaming"]

# Derived feature columns, in the order they are appended.
DERIVED_FEATURES = [
    "avg_monthly_charge", "tenure_group", "is_long_term", "total_services",
    "has_premium_support", "charge_tenure_ratio", "is_autopay", "has_streaming",
]

# Right-closed tenure bins: (label, lowest month, highest month).
TENURE_BINS = [
    ("0-6m", 0, 6),
    ("6-12m", 7, 12),
    ("12-24m", 13, 24),
    ("24-48m", 25, 48),
    ("48-72m", 49, 72),
]
TENURE_GROUP_LEVELS = [b[0] for b in TENURE_BINS]
LONG_TERM_MONTHS = 24

# Expected customer lifetime in months by contract; anything else gets the default.
CONTRACT_LIFETIME_MONTHS = {"Month-to-month": 18, "One year": 36, "Two year": 60}
DEFAULT_LIFETIME_MONTHS = 24
# Lifetime used when no Contract column exists at all.
NO_CONTRACT_LIFETIME_MONTHS = 36

# Flat horizon used to value customers when no regressor is loaded.
FLAT_HORIZON_MONTHS = 36

# Value tiers on a predicted lifetime value.
HIGH_VALUE_FROM = 3000.0
MEDIUM_VALUE_FROM = 1000.0
LOW_VALUE, MEDIUM_VALUE, HIGH_VALUE = "Low Value", "Medium Value", "High Value"
SEGMENT_LEVELS = [LOW_VALUE, MEDIUM_VALUE, HIGH_VALUE]

# Churn risk bands on the unrounded probability.
HIGH_RISK_FROM = 0.7
MEDIUM_RISK_FROM = 0.4
HIGH_RISK, MEDIUM_RISK, LOW_RISK = "\U0001F534 High Risk", "\U0001F7E1 Medium Risk", "\U0001F7E2 Low Risk"

DECISION_THRESHOLD = 0.5
SPLIT_SEED = 42
TEST_SHARE = 0.2

# The 19 fields of a scoring record, in declared order, with their kinds.
SCORING_FIELDS = [
    ("gender", "string"), ("SeniorCitizen", "int"), ("Partner", "string"),
    ("Dependents", "string"), ("tenure", "int"), ("PhoneService", "string"),
    ("MultipleLines", "string"), ("InternetService", "string"),
    ("OnlineSecurity", "string"), ("OnlineBackup", "string"),
    ("DeviceProtection", "string"), ("TechSupport", "string"),
    ("StreamingTV", "string"), ("StreamingMovies", "string"),
    ("Contract", "string"), ("PaperlessBilling", "string"),
    ("PaymentMethod", "string"), ("MonthlyCharges", "double"),
    ("TotalCharges", "double"),
]

# Inputs of the lifetime-value regressor.
LTV_INPUTS = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen"]

INTERCEPT_TERM = "(intercept)"
DEFAULT_LINEAR_MODEL = "linear_2026_01"
