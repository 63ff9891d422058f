"""Schema definitions for the raw inputs and stored tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def build_schema(
    *base_schemas: Iterable[StructField], **columns: DataType
) -> StructType:
    """Merge schemas and extra columns. A duplicate name keeps its first position and last type."""
    column_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
FEATURE_PREFIX = "fe_"
CLICKSTREAM_FEATURES = tuple(f"{FEATURE_PREFIX}{i}" for i in range(1, 21))
SPLITS = ("train", "test", "oot")

LOANS = build_schema(
    loan_id=TEXT,
    customer_id=TEXT,
    loan_start_date=DATE,
    tenure=INT,
    installment_num=INT,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
    snapshot_date=DATE,
)

CORRECTIONS = build_schema(
    build_schema(correction_id=LONG, received_at=TimestampNTZType(), change_kind=TEXT),
    LOANS,
)

EXPORT_LINES = build_schema(file_name=TEXT, line_text=TEXT)

CLICKSTREAM = build_schema(
    customer_id=TEXT, snapshot_date=DATE, **dict.fromkeys(CLICKSTREAM_FEATURES, INT)
)

ATTRIBUTES = build_schema(
    customer_id=TEXT,
    full_name=TEXT,
    age=TEXT,
    ssn=TEXT,
    occupation=TEXT,
    snapshot_date=DATE,
)

FINANCIALS = build_schema(
    customer_id=TEXT,
    annual_income=TEXT,
    monthly_inhand_salary=TEXT,
    num_bank_accounts=TEXT,
    num_credit_card=TEXT,
    num_of_loan=TEXT,
    type_of_loan=TEXT,
    delay_from_due_date=TEXT,
    num_of_delayed_payment=TEXT,
    changed_credit_limit=TEXT,
    credit_mix=TEXT,
    outstanding_debt=TEXT,
    credit_utilization_ratio=TEXT,
    credit_history_age=TEXT,
    payment_of_min_amount=TEXT,
    total_emi_per_month=TEXT,
    amount_invested_monthly=TEXT,
    payment_behaviour=TEXT,
    monthly_balance=TEXT,
    snapshot_date=DATE,
)

MODEL_BANK = build_schema(
    model_name=TEXT,
    train_date=DATE,
    base_margin=DOUBLE,
    scaler=ArrayType(build_schema(feature=TEXT, mean=DOUBLE, std=DOUBLE)),
    nodes=ArrayType(
        build_schema(
            tree_no=INT,
            node_no=INT,
            feature=TEXT,
            threshold=DOUBLE,
            low_node=INT,
            high_node=INT,
            missing_node=INT,
            leaf_value=DOUBLE,
        )
    ),
)

TYPED_LOANS = build_schema(LOANS, **dict.fromkeys(AMOUNT_COLUMNS, FLOAT))

SILVER_LOANS = build_schema(
    TYPED_LOANS, mob=INT, installments_missed=INT, first_missed_date=DATE, dpd=INT
)

CORRECTED_LOANS = build_schema(LOANS, correction_id=LONG)

FINANCIAL_CATEGORICAL_COLUMNS = (
    "type_of_loan",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)

SILVER_FINANCIALS = build_schema(
    build_schema(**dict.fromkeys(FINANCIALS.names, DOUBLE)),
    customer_id=TEXT,
    snapshot_date=DATE,
    **dict.fromkeys(FINANCIAL_CATEGORICAL_COLUMNS, TEXT),
)

SILVER_ATTRIBUTES = build_schema(ATTRIBUTES, age=DOUBLE)

SILVER_CLICKSTREAM = build_schema(
    customer_id=TEXT,
    **{
        f"{name}_{stat}": DOUBLE
        for name in CLICKSTREAM_FEATURES
        for stat in ("mean", "std")
    },
)

# Excluded from the feature table: a personal identifier, profile dates and free text.
NON_FEATURE_COLUMNS = ("ssn", "snapshot_date", "type_of_loan")

GOLD_FEATURES = StructType(
    [
        field
        for field in build_schema(
            SILVER_FINANCIALS, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM
        )
        if field.name not in NON_FEATURE_COLUMNS
    ]
)

PROFILE_HISTORY = build_schema(
    build_schema(customer_id=TEXT, valid_from=DATE, valid_to=DATE),
    build_schema(age=DOUBLE, occupation=TEXT, full_name=TEXT),
    [
        f
        for f in SILVER_FINANCIALS
        if f.name not in (*NON_FEATURE_COLUMNS, "credit_history_age")
    ],
    credit_history_age=DOUBLE,
)

LABELS = build_schema(
    loan_id=TEXT, customer_id=TEXT, label=INT, label_def=TEXT, snapshot_date=DATE
)

LABELLED_FEATURES = build_schema(
    build_schema(
        loan_id=TEXT, customer_id=TEXT, snapshot_date=DATE, label=INT, label_def=TEXT
    ),
    CLICKSTREAM,
)

PREDICTIONS = build_schema(
    customer_id=TEXT, snapshot_date=DATE, model_name=TEXT, model_predictions=DOUBLE
)

EXPORT_LINE_COUNTS = build_schema(
    file_name=TEXT,
    n_lines=LONG,
    n_skipped=LONG,
    n_rejected=LONG,
    n_landed=LONG,
    n_undated=LONG,
)

SCALER = build_schema(feature=TEXT, n=LONG, mean=DOUBLE, scale=DOUBLE)

MODEL_RECORD = build_schema(
    model_version=TEXT,
    train_test_start=DATE,
    train_test_end=DATE,
    oot_start=DATE,
    oot_end=DATE,
    **{f"n_{split}": LONG for split in SPLITS},
    **{
        f"{metric}_{split}": DOUBLE
        for metric in ("rate", "auc", "gini")
        for split in SPLITS
    },
    hp_params=TEXT,
)

PROVENANCE = build_schema(
    train_test_months=INT,
    oot_months=INT,
    train_share=DOUBLE,
    label_def=TEXT,
    fit_partitions=INT,
    measure=TEXT,
    best_score=DOUBLE,
    trials=ArrayType(
        build_schema(
            candidate=INT,
            hp_params=TEXT,
            cv_hard_auc=DOUBLE,
            cv_auc=DOUBLE,
            is_best=FLAG,
        )
    ),
)

# A model and all its metadata share one row, so they are overwritten together.
REGISTERED_MODELS = build_schema(MODEL_BANK, record=MODEL_RECORD, provenance=PROVENANCE)

MODEL_COMPARISON = build_schema(
    model_name=TEXT,
    auc=DOUBLE,
    auc_gain=DOUBLE,
    gain_se=DOUBLE,
    is_better=FLAG,
    is_chosen=FLAG,
)

EXPLANATIONS = build_schema(
    build_schema(customer_id=TEXT, snapshot_date=DATE, model_name=TEXT),
    baseline_margin=DOUBLE,
    margin=DOUBLE,
    **{f"{name}_effect": DOUBLE for name in CLICKSTREAM_FEATURES},
    top_reason=TEXT,
)
