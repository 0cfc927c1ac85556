"""Model comparison on a small table."""


def test_comparison_scores_every_run(spark, small_dir):
    from riskloom.plans.scoring import train_compare_models

    rows = train_compare_models(spark, small_dir, families=("naive_bayes",), variants=("original",)).collect()
    assert {(r.model, r.resampling) for r in rows} == {("naive_bayes", "none"), ("naive_bayes", "smote")}
    assert all(0 <= r.roc_auc <= 1 for r in rows)
