"""Top-k search and hard-negative mining against comparing all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from roadwatch.llm import hard_negatives, top_k_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, shard string"


def made_vectors() -> list[tuple]:
    """Clusters, ties, copies and odd rows, with extra columns named like those of the results."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    rows = []
    for i in range(1500):
        vector = centres[i % 12] + random.normal(size=8) * 0.2
        if i % 10 == 3:
            vector = np.round(vector)  # many equal scores
        if i % 100 == 50:
            vector = np.zeros(8)
        rows.append((i - 20, vector.astype(np.float32).tolist(), int(random.integers(4))))
    odd = [(2000, None, 1), (2100, [1.0, None] + [0.0] * 6, 1), (2200, [float("nan")] * 8, 1),
           (2300, [float("inf")] * 8, 1), (2400, [], 1), (None, [9.0] * 8, 1), (2500, [1.0, 2.0], 1),
           (2501, [2.0, 1.0], 2), (2502, [1.5, 2.5], 1), (2600, [0.5] * 8, None), rows[30], rows[30]]
    return [(*row, "x", "x", "x") for row in rows + odd]


def whole(rows: list[tuple], with_label: bool) -> dict[int, tuple]:
    return {r[0]: (np.floor(256 * np.array(r[1], np.float32).astype(float)), r[2]) for r in rows
            if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()
            and (r[2] is not None or not with_label)}


def ranked(rows: dict, query: int, wanted) -> list[tuple[int, int]]:
    """(score, id) of all other rows of the query's length that are ``wanted``, best first."""
    own = rows[query][0]
    scores = [(int(own @ v), i) for i, (v, label) in rows.items() if i != query and len(v) == len(own)
              and wanted(int(own @ v), label)]
    return sorted(scores, key=lambda x: (-x[0], x[1]))


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_vectors(), SCHEMA).repartition(3)


def test_top_k_equals_comparing_all_rows(spark, vectors):
    found = top_k_search.top_k(vectors, every=50, k=5).collect()
    rows = whole(made_vectors(), with_label=False)
    expected = {(q, rank, i, score) for q in rows if q % 50 == 0
                for rank, (score, i) in enumerate(ranked(rows, q, lambda s, l: True)[:5], 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_hard_negatives_equal_comparing_all_rows(spark, vectors):
    found = hard_negatives.mine_hard_negatives(vectors, every=20).collect()
    rows = whole(made_vectors(), with_label=True)
    expected = set()
    for anchor, (_, own) in rows.items():
        if anchor % 20:
            continue
        for positive_score, positive in ranked(rows, anchor, lambda s, l: l == own)[:5]:
            negatives = ranked(rows, anchor, lambda s, l: l != own and
                               30 * positive_score <= 100 * s <= 90 * positive_score)[:10]
            expected |= {(anchor, positive, rank, i, positive_score, s)
                         for rank, (s, i) in enumerate(negatives, 1)}
    assert len(expected) > 500
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def searched_pages(search, monkeypatch) -> tuple[int, object]:
    """How often queries look into a page during a search, and what it finds."""
    seen = []
    plain = top_k_search.paged_trees.best_first

    def counting(n_pages, best, visit):
        plain(n_pages, best, lambda page, some, frontier: (seen.append(len(some)), visit(page, some, frontier)))
    monkeypatch.setattr(top_k_search.paged_trees, "best_first", counting)
    found = search()
    return sum(seen), found


@pytest.mark.parametrize("kind", ["metric", "box"])
def test_deep_trees_leave_most_pages_closed(kind, monkeypatch):
    monkeypatch.setattr(top_k_search, "PAGE_ENTRIES", 8)
    monkeypatch.setattr(hard_negatives, "PAGE_ENTRIES", 8)
    random = np.random.default_rng(5)
    points = np.floor(random.normal(size=(40, 3)) * 2000)[np.arange(4000) % 40]
    points += np.floor(random.normal(size=points.shape) * 9)
    ids, labels = np.arange(4000), np.arange(4000) % 2
    queries = top_k_search.Page(True, ids[:60], labels[:60, None], points[:60],
                                np.tile([-np.inf, np.inf, 0, 0], (60, 1)))
    if kind == "metric":
        tree = top_k_search.metric_tree(ids, labels, points)
        seen, found = searched_pages(lambda: top_k_search.highest(tree, queries, 5), monkeypatch)
        others = np.ones((60, 4000), bool)
    else:
        tree = hard_negatives.box_tree(ids, labels, points)
        seen, found = searched_pages(lambda: hard_negatives.in_window(tree, queries, 5, True), monkeypatch)
        others = labels[:60, None] == labels
    scores = np.where(others & (ids[:60, None] != ids), points[:60] @ points.T, -np.inf)
    assert sorted(found.column("score").to_pylist()) == sorted(-np.sort(-scores, 1)[:, :5].ravel())
    assert seen < 60 * len(tree) / 4


@pytest.mark.parametrize("search", [top_k_search.top_k, hard_negatives.mine_hard_negatives])
def test_empty_tables_give_empty_results(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).count() == 0
