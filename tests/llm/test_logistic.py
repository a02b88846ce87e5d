"""Memory that the sample for a model takes, and the model from it."""

import tracemalloc

import numpy as np

from alertwise.llm import logistic
from tests.llm.test_corpus import prose


def test_the_sample_is_in_memory_once_and_half_precision_gives_the_same_model(spark):
    labelled = spark.createDataFrame([(i, prose(i, 60), i % 2) for i in range(400)], "doc_id long, text string, label long")
    tracemalloc.start()
    x, y = logistic.collect_features(labelled)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert x.shape == (400, 2 * logistic.BUCKETS) and peak < 1.5 * x.nbytes
    half = x.astype(np.float16)
    assert (half == x).all()
    assert (logistic.fit(half, y, 2, steps=5).weights == logistic.fit(x, y, 2, steps=5).weights).all()
