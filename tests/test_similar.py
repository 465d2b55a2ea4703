import random

import pytest
from pyspark.sql import functions as F

from folio.operators import similar


def by_comparing(rows, n):
    sets = {key: {x for x in labels or () if x} for key, labels in rows}
    out = []
    for key, own in sets.items():
        near = sorted((-len(own & other) / len(own | other), k) for k, other in sets.items() if k != key and own & other)
        out += [(key, rank, k, -s) for rank, (s, k) in enumerate(near[:n], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [8, 14])
def test_most_similar_rows_are_those_found_by_comparing_all(spark, most):
    rng = random.Random(most)
    words = [f"w{k}" for k in range(30)]
    rows = [(f"k{k:03d}", rng.choices(words, range(1, 31), k=rng.randint(0, most)) + ["", None]) for k in range(150)]
    rows += [(f"c{k}", rows[7][1]) for k in range(9)] + [("alone", ["only here"]), ("none", None)]
    found = similar.most_similar(spark.createDataFrame(rows, "key string, labels array<string>"), "key", "labels", 5)
    assert sorted(map(tuple, found.collect())) == by_comparing(rows, 5)


def test_work_does_not_grow_with_the_sets_that_share_a_label(spark):
    sets = spark.range(3000).select(F.col("id").alias("place"), F.array(F.concat(F.lit("own "), "id"), F.lit("shared")).alias("labels"))
    # Itself by both labels and its own one, and the first six by the shared label.
    assert similar.shared_choices(sets, 6).count() <= 3000 * 8
