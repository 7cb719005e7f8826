"""Physical plans: the feature pipeline stays in the JVM and filters reach the Parquet scan."""

from tenure.operators import features as feat
from tenure.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python(spark, small_dir):
    src = inputs.load(spark, small_dir)
    plan = _plan(feat.feature_table(src.restaurants, src.users, src.sessions, src.excluded))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_are_pruned_and_filtered(spark, small_dir):
    """Only needed columns are read, and the active-restaurant filter runs inside the scan.

    The session date filter stays above the latest-version deduplication on purpose:
    below it, an older version could win for a session whose current version is out
    of range.
    """
    src = inputs.load(spark, small_dir)
    plan = _plan(feat.active_revenue(src.bills, src.sessions, src.restaurants))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    session_scans = [s for s in scans if "synced_at" in s]
    assert session_scans and all("total_service_price" not in s.split("ReadSchema")[1] for s in session_scans)
    restaurant_scans = [s for s in scans if "deleted_at" in s]
    assert restaurant_scans and all("IsNull(deleted_at)" in s for s in restaurant_scans)


def test_scoring_uses_the_features_that_the_model_learned_from(spark, small_dir, monkeypatch):
    from tenure.plans import model

    used = []
    monkeypatch.setattr(model, "train_final_model", lambda *args, features=None: used.append(features))
    monkeypatch.setattr(model, "customers_at_risk", lambda spark, features, folder: used.append(features) or features.select("restaurant_id"))
    assert model.score_active_restaurants(spark, small_dir).count() > 0
    assert used[0] is used[1]
