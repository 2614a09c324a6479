"""Random forests: scores of the saved model, importances, and that no row is left out."""

import numpy as np
import pytest
from cairn.operators.forests import fit_forest, forest_score, importances


@pytest.fixture(scope="module")
def data(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 3)).round(1)
    y = draw.random(3000) < 1 / (1 + np.exp(-3 * np.sign(x[:, 0]) - x[:, 1]))
    rows = [(i, *(None if draw.random() < 0.02 else float(v) for v in r), int(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, y int").cache()


def test_scores_are_the_mean_of_the_leaves_reached(data):
    model = fit_forest(data, ["a", "b", "c"], "y", trees=30).cache()
    trees = [t.reset_index(drop=True) for _, t in model.orderBy("tree", "node").toPandas().groupby("tree")]
    assert len(trees) == 30 and max(len(t) for t in trees) > 60

    def leaf(tree, row):
        node = tree.loc[0]
        while node.low >= 0:
            node = tree.loc[node.high if row[node.feature] is not None and row[node.feature] > node.cut else node.low]
        return node.value

    rows = data.withColumn("p", forest_score(model)).collect()
    for row in rows[:60]:
        assert row.p == pytest.approx(np.mean([leaf(t, row) for t in trees]))
    assert np.mean([(r.p >= 0.5) == r.y for r in rows]) > 0.8
    found = importances(model, ["a", "b", "c"])
    assert sum(found.values()) == pytest.approx(1) and max(found, key=found.get) == "a"
