import numpy as np

from cropmart.llm import nearest
from tests.conftest import assert_same


def test_matches_sql(spark, sf_dir, corpus, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 200)
    assert_same(nearest.nearest_embeddings(spark, sf_dir), corpus, nearest.NEAREST_EMBEDDINGS_SQL)


def test_trees_find_what_brute_force_finds():
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 40, (12, 16))
    vectors = np.floor(centres[rng.integers(0, 12, 3000)] + rng.normal(0, 4, (3000, 16)))
    vectors[1000:1400] = vectors[0]
    ids = rng.permutation(3000)
    search = nearest.Search(ids[:300], vectors[:300], ids, vectors, 5)
    compared = []
    compare, search._compare = search._compare, lambda q, r: (compared.append(len(q) * len(r)), compare(q, r))
    got = search.run()
    products = (vectors[:300] @ vectors.T).astype(int)
    for i in range(300):
        order = sorted((-s, j) for s, j in zip(products[i], ids) if j != ids[i])[:5]
        own = got[got["query_id"] == ids[i]]
        assert [(-s, j) for s, j in zip(own["score"], own["vec_id"])] == order
    assert sum(compared) < 0.7 * 300 * 3000


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (20, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]),
            (4, [float("inf"), 1.0]), (5, [2.0]), (6, []), (7, [-0.01, 0.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = nearest.whole_vectors(df)
    got = [tuple(r) for r in nearest.top_products(vectors.where("vec_id % 20 = 0"), vectors).collect()]
    assert sorted(got) == [(0, 1, 20, 5120), (0, 2, 7, -64), (20, 1, 0, 5120), (20, 2, 7, -64)]
    assert nearest.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
