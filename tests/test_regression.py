import warnings

import pytest
from pyspark.sql import functions as F

from spendcast.operators.evaluation import error_metrics, evaluator_rmse
from spendcast.operators.features import RegressionSpec, split_part, with_label
from spendcast.operators.linear_model import LinearModel
from spendcast.operators.regression import fit_regression, load_pipeline
from spendcast.plans.training import train_and_evaluate

SPEC = RegressionSpec()


def known_rows(website: float = 40.0):
    """225 rows, 15 distinct ones repeated, spend an exact linear function of the features."""
    rows = []
    for rid in range(225):
        i = rid % 15
        address = "NORTH" if i < 6 else ("SOUTH" if i < 11 else "WEST")
        session = 10.5 + 5 * ((7 * i) % 12)
        app = 10.0 + (11 * i) % 23
        site = website if website is not None else 30.0 + (5 * i) % 7
        member = 90 + (37 * i * i) % 500
        spend = (50 + 30 * (address == "NORTH") - 20 * (address == "SOUTH") + 2 * session
                 + 3 * app + 0.5 * member)
        rows.append((rid, f"u{i}@example.com", address, session, app, site, member, float(spend)))
    return rows


COLUMNS = "record_id long, email string, address string, avg_session_length double, " \
          "time_on_app double, time_on_website double, length_of_membership int, " \
          "yearly_amount_spent double"


def test_known_rows_sum(spark):
    df = spark.createDataFrame(known_rows(), COLUMNS)
    assert df.agg(F.sum("yearly_amount_spent")).first()[0] == pytest.approx(84217.5)


def test_constant_column_gets_zero_weight_and_exact_fit(spark):
    df = with_label(spark.createDataFrame(known_rows(40.0), COLUMNS), SPEC.label)
    fitted = fit_regression(df, SPEC)
    assert fitted.labels == ["NORTH", "SOUTH", "WEST"]
    assert fitted.constant == ("time_on_website",)
    model = fitted.linear_model()
    assert list(model.weights) == pytest.approx([30, -20, 2, 3, 0, 0.5], abs=1e-4)
    assert model.weights[4] == 0.0
    assert model.intercept == pytest.approx(50, abs=1e-4)


def test_full_rank_fit_recovers_planted_weights(spark):
    rows = known_rows(None)
    df = with_label(spark.createDataFrame(rows, COLUMNS), SPEC.label)
    model = fit_regression(df, SPEC).linear_model()
    assert list(model.weights) == pytest.approx([30, -20, 2, 3, 0, 0.5], abs=1e-9)
    assert model.intercept == pytest.approx(50, abs=1e-9)


def test_terms_name_slots_then_numbers_then_intercept(spark):
    df = with_label(spark.createDataFrame(known_rows(None), COLUMNS), SPEC.label)
    terms = fit_regression(df, SPEC).terms()
    assert [t[0] for t in terms] == ["address=NORTH", "address=SOUTH", "avg_session_length",
                                     "time_on_app", "time_on_website", "length_of_membership",
                                     "intercept"]


def test_label_as_feature_is_identity_and_warns(spark):
    spec = RegressionSpec(label="length_of_membership")
    df = with_label(spark.createDataFrame(known_rows(None), COLUMNS), spec.label)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        fitted = fit_regression(df, spec)
    assert any("also a feature" in str(w.message) for w in caught)
    out = fitted.transform(df).select("label", "prediction").collect()
    assert all(abs(r.label - r.prediction) < 1e-6 for r in out)


def test_split_is_keyed_disjoint_and_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "record_id")
    a = df.select("record_id", split_part(F.col("record_id")).alias("p"))
    b = df.repartition(7).orderBy(F.rand(3)).select("record_id", split_part(F.col("record_id")).alias("p"))
    assert sorted(a.collect()) == sorted(b.collect())
    counts = dict(a.groupBy("p").count().collect())
    assert set(counts) == {"train", "test"} and sum(counts.values()) == 5000
    assert 0.77 < counts["train"] / 5000 < 0.83


def test_training_job_rejects_unseen_test_categories(spark, tmp_dir):
    ids = spark.range(1000, 1200).select(F.col("id").alias("record_id"),
                                         split_part(F.col("id")).alias("p"))
    test_ids = [r.record_id for r in ids.where("p = 'test'").collect()]
    # Made-up rows of a category that only the test part holds.
    extra = [(rid, "x@example.com", "EAST", 20.0, 20.0, 31.0, 100, 300.0) for rid in test_ids]
    df = spark.createDataFrame(known_rows(None) + extra, COLUMNS)
    run = train_and_evaluate(df, SPEC, F.col("record_id"), f"{tmp_dir}/m")
    summary = run.summary().first()
    assert "EAST" not in run.fitted.labels
    assert summary.n_rejected == len(test_ids) > 0
    assert run.test_rejected.count() == len(test_ids)
    assert summary.n_test == run.test_scored.count()


def test_metrics_agree_with_evaluator_and_saved_model_scores_the_same(spark, tmp_dir):
    rows = known_rows(None)
    noisy = [r[:-1] + (r[-1] + ((r[0] * 7919) % 13 - 6) * 0.5,) for r in rows]
    df = spark.createDataFrame(noisy, COLUMNS)
    run = train_and_evaluate(df, SPEC, F.col("record_id"), f"{tmp_dir}/model")
    m = error_metrics(run.test_scored).first()
    assert m.rmse == pytest.approx(evaluator_rmse(run.test_scored), rel=1e-12)
    assert run.summary().first().test_rmse == pytest.approx(m.rmse, rel=1e-12)
    reloaded = load_pipeline(f"{tmp_dir}/model")
    base = run.test_scored.select("record_id", "address", *SPEC.numeric,
                                  F.col("prediction").alias("p0"))
    again = reloaded.transform(base).collect()
    assert all(r.p0 == r.prediction for r in again)


def test_registry_model_scores_like_the_fitted_pipeline(spark):
    df = with_label(spark.createDataFrame(known_rows(None), COLUMNS), SPEC.label)
    fitted = fit_regression(df, SPEC)
    model = fitted.linear_model()
    ours, _ = model.score(df.drop("prediction"))
    a = dict(ours.select("record_id", "prediction").collect())
    b = dict(fitted.transform(df).select("record_id", "prediction").collect())
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_registry_model_rejects_with_reasons(spark):
    model = LinearModel("yearly_amount_spent", "address", ("A", "B"), tuple(
        ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]),
        (1.0, 0.1, 0.2, 0.3, 0.4), 5.0)
    df = spark.createDataFrame([
        (1, "A", 1.0, 1.0, 1.0, 1), (2, "B", 1.0, 1.0, 1.0, 1), (3, "a", 1.0, 1.0, 1.0, 1),
        (4, None, 1.0, 1.0, 1.0, 1), (5, "A", float("nan"), 1.0, 1.0, 1),
        (6, "B", 1.0, None, 1.0, 1)],
        "id int, address string, avg_session_length double, time_on_app double, "
        "time_on_website double, length_of_membership int")
    scored, rejected = model.score(df)
    assert dict(scored.select("id", "prediction").collect()) == pytest.approx(
        {1: 5.0 + 1.0 + 0.1 + 0.2 + 0.3 + 0.4, 2: 5.0 + 0.1 + 0.2 + 0.3 + 0.4})
    assert dict(rejected.select("id", "reason").collect()) == {
        3: "unseen_category", 4: "unseen_category", 5: "invalid_feature", 6: "invalid_feature"}


def test_single_country_fits_without_slots(spark, tmp_dir):
    df = with_label(spark.createDataFrame(known_rows(None), COLUMNS), SPEC.label) \
        .where("address = 'NORTH'")
    fitted = fit_regression(df, SPEC)
    assert fitted.labels == ["NORTH"] and len(fitted.linear_model().weights) == 4
    assert error_metrics(fitted.transform(df), SPEC.label).first()[0] is not None
