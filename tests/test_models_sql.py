"""Evaluation and linear-model jobs against their reference SQL."""

import pytest

from compare import assert_same, reference
from retentia.plans import evaluation as EV
from retentia.plans import linear as LI

CASES = [
    (EV.confusion_matrix, EV.CONFUSION_COUNTS_SQL),
    (EV.classification_metrics, EV.CLASS_ONE_METRICS_SQL),
    (EV.roc_auc, EV.PAIRWISE_AUC_SQL),
    (EV.model_leaderboard, EV.LEADERBOARD_SQL),
    (EV.select_best_model, EV.BEST_BY_RECALL_SQL),
    (EV.evaluate_holdout_models, EV.HOLDOUT_EVALUATION_SQL),
    (EV.churn_risk_level, EV.RISK_BANDS_SQL),
    (LI.score_churn_probability, LI.LINEAR_CHURN_SCORES_SQL),
    (LI.linear_attributions, LI.TERM_CONTRIBUTIONS_SQL),
    (LI.explain_churn_scores, LI.TERM_IMPORTANCE_SQL),
    (LI.attribution_importance, LI.TOP_TERMS_SQL),
    (LI.retention_target_list, LI.RETENTION_TARGETS_SQL),
    (LI.risk_by_ltv_segment, LI.RISK_VALUE_CROSS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    assert_same(job(spark, base), reference(base, sql), rel=1e-7, abs_=1e-9)


def test_metrics_report_lines(spark, sf01):
    got = EV.export_metrics_report(spark, sf01)
    assert got.select("generated_at").distinct().count() == 1
    assert_same(got.drop("generated_at"), reference(sf01, EV.METRICS_REPORT_SQL), rel=1e-7)
