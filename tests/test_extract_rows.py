"""Per-row extract jobs against their reference SQL, on a regular and an odd data set."""

import pytest

from compare import assert_same, reference
from retentia.plans import extract as X

CASES = [
    (X.coerce_total_charges, X.TOTAL_CHARGES_AS_NUMBER_SQL),
    (X.fill_missing_total_charges, X.TOTAL_CHARGES_ZERO_FILLED_SQL),
    (X.encode_churn_label, X.CHURN_LABEL_SQL),
    (X.avg_monthly_charge, X.AVG_MONTHLY_CHARGE_SQL),
    (X.tenure_group, X.TENURE_GROUP_SQL),
    (X.long_term_flag, X.LONG_TERM_FLAG_SQL),
    (X.total_services, X.TOTAL_SERVICES_SQL),
    (X.premium_support_flag, X.PREMIUM_SUPPORT_FLAG_SQL),
    (X.charge_tenure_ratio, X.CHARGE_TENURE_RATIO_SQL),
    (X.autopay_flag, X.AUTOPAY_FLAG_SQL),
    (X.streaming_flag, X.STREAMING_FLAG_SQL),
    (X.build_customer_features, X.FEATURE_TABLE_SQL),
    (X.historical_ltv, X.HISTORICAL_LTV_SQL),
    (X.remaining_tenure, X.REMAINING_TENURE_SQL),
    (X.total_ltv, X.TOTAL_LTV_SQL),
    (X.flat_horizon_ltv_rows, X.FLAT_HORIZON_LTV_SQL),
    (X.ltv_threshold_tiers, X.FLAT_VALUE_TIERS_SQL),
    (X.shape_and_preview, X.EXTRACT_PREVIEW_SQL),
    (X.null_profile, X.MISSING_VALUES_SQL),
    (X.churn_class_distribution, X.CHURN_CLASS_SHARES_SQL),
    (X.late_extract_rows, X.LATE_ROWS_SQL),
    (X.upsert_customer_state, X.CURRENT_STATE_SQL),
    (X.ingest_customer_extract, X.CLEANED_EXTRACT_SQL),
    (X.csv_folder_export, X.CLEANED_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    assert_same(job(spark, base), reference(base, sql))
