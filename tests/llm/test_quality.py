"""The quality discriminant against its formula, and on labels kept out of the training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import jobs, quality


def stats_frame(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in x], k) for i, (x, k) in enumerate(rows)],
                                 "doc_id long, stats array<double>, label int")


def test_scores_follow_the_density_formula(spark):
    rng = np.random.default_rng(1)
    size = quality.N_STATISTICS
    data = [(rng.normal(k, 1 + k, size), k) for k in (0, 1) for _ in range(80 + 40 * k)]
    frame = stats_frame(spark, data + [(np.full(size, 99.0), None)]).repartition(4)
    got = {r.doc_id: r.score for r in quality.score(frame, quality.fit(frame)).collect()}
    x, y = np.array([v for v, _ in data]), np.array([k for _, k in data])
    common = np.cov(x.T, bias=True)
    logs = []
    for k in (0, 1):
        spread = ((1 - quality.SHRINKAGE) * np.cov(x[y == k].T, bias=True)
                  + quality.SHRINKAGE * common + quality.RIDGE * np.eye(size))
        away = x - x[y == k].mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        logs.append(np.log((sum(y == k) + 1) / (len(y) + 2)) - 0.5 * (distance + np.linalg.slogdet(spread)[1]))
    expected = 1 / (1 + np.exp(logs[0] - logs[1]))
    assert np.allclose([got[i] for i in range(len(y))], expected, atol=1e-9)
    assert len(got) == len(y) + 1


@pytest.mark.parametrize("labels, least, most", [([], 0.5, 0.5), ([1, 1, 1], 0.79, 0.81)])
def test_missing_classes(spark, labels, least, most):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (None, None), (2, "")], "doc_id long, text string")
    stats = quality.document_statistics(docs)
    labelled = stats_frame(spark, [(quality.text_statistics("a b"), k) for k in labels])
    got = [r.score for r in quality.score(stats, quality.fit(labelled)).collect()]
    assert len(got) == 4 and all(least <= s <= most for s in got)
    assert quality.score(stats.limit(0), quality.fit(labelled)).collect() == []


def test_held_out_labels_are_predicted(spark, sf_mid):
    labels = jobs.table(spark, sf_mid, "labels")
    scored = jobs.document_quality(spark, sf_mid).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
