"""Models that replace each other: by promotion, and by choosing a penalty."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions.event_time import utc_date
from spendcast.operators.linear_model import load_model
from spendcast.operators.model_store import ModelStore
from spendcast.operators.regression import load_pipeline
from spendcast.plans.message_reports import archived
from spendcast.plans.monitoring_reports import retrain_and_promote, tune_spend_regression
from spendcast.plans.stream_reports import score_across_promotions
from spendcast.schema import NUMERIC_FEATURES
from spendcast.sources.tables import read_table

from conftest import sf_dir


def test_promotion_changes_the_model_in_service(spark, tmp_dir):
    store = ModelStore(spark, f"{tmp_dir}/models")
    assert store.in_service() is None and store.pipeline() is None
    first = retrain_and_promote(spark, sf_dir(), 1001, store).first()
    assert first.promoted
    serving = store.in_service()
    registered = load_model(read_table(spark, sf_dir(), "saved_models"), 1001)
    assert serving.model_id == 1001 and serving.weights != registered.weights
    # Now the same candidate meets itself; another model is not put in service.
    again = retrain_and_promote(spark, sf_dir(), 1001, store).first()
    assert again.current_rmse == pytest.approx(again.candidate_rmse)
    assert store.in_service().weights == pytest.approx(serving.weights)


def below(seed, record_id):
    return hashlib.md5(f"{seed}:{record_id}".encode()).hexdigest()[:8] < "cccccccd"


def test_penalties_equal_a_direct_solution(spark, tmp_dir):
    numbers = NUMERIC_FEATURES
    rows = [x for x in read_table(spark, sf_dir(), "activity_records").collect()
            if below(42, x.record_id) and x.address is not None
            and all(x[c] is not None and x[c] == x[c] for c in (*numbers, "yearly_amount_spent"))]
    fitting = [x for x in rows if below(43, x.record_id)]
    counts = Counter(x.address for x in fitting)
    labels = sorted(counts, key=lambda x: (-counts[x], x.encode()))
    held_out = [x for x in rows if not below(43, x.record_id) and x.address in counts]

    def encoded(part):
        return (np.array([[x.address == c for c in labels[:-1]] + [x[c] for c in numbers]
                          for x in part], dtype=float), np.array([x.yearly_amount_spent for x in part]))

    (x, y), (test_x, test_y) = encoded(fitting), encoded(held_out)
    store = ModelStore(spark, f"{tmp_dir}/models")
    found = tune_spend_regression(spark, sf_dir(), store=store).collect()
    errors = []
    for row in found:
        centred = x - x.mean(0)
        weights = np.linalg.solve(
            centred.T @ centred / len(x) + row.reg_param / y.std() * np.diag(x.var(0)),
            centred.T @ (y - y.mean()) / len(x))
        predicted = y.mean() + (test_x - x.mean(0)) @ weights
        errors.append(float(np.sqrt(np.mean((predicted - test_y) ** 2))))
        assert row.n_validation == len(held_out)
        assert row.validation_rmse == pytest.approx(errors[-1], rel=1e-6)
    assert [r.best for r in found] == [k == int(np.argmin(errors)) for k in range(len(errors))]
    assert store.in_service().numeric_cols == numbers
    assert load_pipeline(store.pipeline()).stages[-1].getRegParam() == found[
        int(np.argmin(errors))].reg_param


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_promotions_take_effect_in_a_running_stream(spark, sf):
    registry = read_table(spark, sf_dir(sf), "saved_models")
    archive = archived(spark, sf_dir(sf)).withColumn("day", utc_date(F.col("timestamp")))
    promotions = (("2026-03-05", 1001), ("2026-03-16", 1002))
    want = []
    for low, high, model_id in (("2026-03-05", "2026-03-16", 1001), ("2026-03-16", "2099-01-01", 1002)):
        scored, _ = load_model(registry, model_id).score(
            archive.where((F.col("day") >= low) & (F.col("day") < high)))
        want += [(x.topic, x.partition, x.offset, x.email, model_id, x.prediction)
                 for x in scored.collect()]
    found = score_across_promotions(spark, sf_dir(sf), promotions)
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
