"""Current-customer jobs against their reference SQL."""

import pytest

from compare import assert_same, reference
from retentia.plans import customers as CU
from retentia.plans import extract, lifecycle

CASES = [
    (CU.churn_by_contract, CU.CONTRACT_CHURN_COUNTS_SQL),
    (CU.churn_by_category, CU.CATEGORY_CHURN_COUNTS_SQL),
    (CU.churn_rate_by_tenure_group, CU.TENURE_GROUP_CHURN_RATE_SQL),
    (CU.tenure_histogram, CU.TENURE_HISTOGRAM_SQL),
    (CU.impute_numeric_median, CU.MEDIAN_FILLED_NUMERICS_SQL),
    (CU.impute_categorical_mode, CU.MODE_FILLED_CATEGORICALS_SQL),
    (CU.standardize_numerics, CU.STANDARDIZED_NUMERICS_SQL),
    (CU.label_encode_categoricals, CU.LABEL_CODES_SQL),
    (CU.one_hot_encode_categoricals, CU.ONE_HOT_SQL),
    (CU.project_features_and_label, CU.FEATURES_AND_LABEL_SQL),
    (CU.split_summary, CU.SPLIT_SIZES_SQL),
    (CU.ltv_segment_report, CU.CUSTOMER_LTV_SQL),
    (CU.ltv_quantile_segments, CU.LTV_QUANTILE_SEGMENTS_SQL),
    (CU.ltv_summary, CU.LTV_MEANS_SQL),
    (CU.ltv_segment_summary, CU.SEGMENT_MEANS_SQL),
    (CU.ltv_regression_metrics, CU.FLAT_VS_CONTRACT_LTV_ERRORS_SQL),
    (CU.preprocess_with_label_codes, CU.LABEL_CODED_INPUT_SQL),
    (extract.features_from_partial_extract, extract.PARTIAL_FEATURES_SQL),
    (lifecycle.monthly_churn_trend, lifecycle.MONTHLY_CHURN_SQL),
    (lifecycle.retention_curve_by_contract, lifecycle.RETENTION_CURVE_SQL),
    (lifecycle.churn_uplift_by_segment, lifecycle.SEGMENT_UPLIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    assert_same(job(spark, base), reference(base, sql), rel=1e-7, abs_=1e-7)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_preprocessed_input(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    assert_same(CU.preprocess_for_training(spark, base), reference(base, CU.PREPROCESSED_INPUT_SQL), rel=1e-7, abs_=1e-7)


def test_one_hot_features_are_named_once_per_level(spark, sf001):
    """Texts are joined below the join with the customers, on the side of the few levels."""
    plan = CU.one_hot_encode_categoricals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "concat_ws" in plan and "concat_ws" not in plan[:plan.index("Join")]
