"""Links between vectors against comparing all pairs."""

import numpy as np
import pytest

from chatlake.llm import vector_caps as vc


def brute_force(rows, cosine):
    def direction(v):
        v = None if v is None or any(x is None for x in v) else np.array(v, float)
        return None if v is None or not np.isfinite(v).all() or not v.any() else v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())

    units = [direction(v) for _, v, _ in rows]
    near = lambda i, j: len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine
    usable = [i for i, (id_, _, label) in enumerate(rows) if None not in (id_, label) and units[i] is not None]
    links = {i: [j for j in usable if i != j and rows[i][2] == rows[j][2] and near(i, j)] for i in usable}
    out, reached = [], {}
    for i in usable:
        if i not in reached:
            group, todo = {i}, [i]
            while todo:
                new = set(links[todo.pop()]) - group
                group |= new
                todo += new
            reached |= dict.fromkeys(group, min(rows[j][0] for j in group))
    for i, (id_, _, _) in enumerate(rows):
        first = reached.get(i, id_)
        out.append((id_, len(links.get(i, ())), first, id_ == first))
    return out


def clusters(rng, dims, groups, spread):
    """Rows around common centres, at distances on both sides of the threshold."""
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(dims)
        for _ in range(rng.integers(1, 40)):
            rows.append((centre + rng.standard_normal(dims) * rng.uniform(0, spread)).tolist())
    return rows


@pytest.mark.parametrize("dims, spread, kind", [(64, 0.45, "float"), (5, 0.5, "double")])
def test_links_match_all_pairs(spark, monkeypatch, dims, spread, kind):
    monkeypatch.setattr(vc, "PART_VECTORS", 16)  # so that blocks span several parts
    rng = np.random.default_rng(dims)
    vectors = clusters(rng, dims, 40, spread)
    vectors = np.array(vectors, np.float32 if kind == "float" else float).tolist()
    rows = [(int(i), v, int(rng.integers(0, 2))) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    rows += [(i + 5000, v, label) for i, v, label in rows[:30]] + rows[:3]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int").repartition(5)
    found, wanted = sorted(tuple(r) for r in vc.linked_vectors(table).collect()), sorted(brute_force(rows, 0.93))
    assert sum(n for _, n, _, _ in wanted) > 500
    assert sum(n for _, n, _, _ in found) >= 0.999 * sum(n for _, n, _, _ in wanted)
    assert sum(a != b for a, b in zip(found, wanted)) <= 2


def test_near_pairs_share_a_filter():
    rng = np.random.default_rng(9)
    for dims in (3, 16, 64, 300):
        first = rng.standard_normal((500, dims))
        other = first + rng.standard_normal(first.shape) * 0.2
        first, other = vc.unit_vectors(first), vc.unit_vectors(other)
        shared = np.zeros(len(first), bool)
        for code in vc.fitting_codes(dims, 5000, 0.93):
            shared |= [bool(set(a) & set(b)) for a, b in zip(code.filters(first), code.filters(other))]
        assert shared[(first * other).sum(1) >= 0.93].mean() >= 0.995


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (2, [2.0, 4.0], 1), (3, [1e300, 2e300], 1), (4, [1e-300, 2e-300], 1), (5, [1.0, 2.0], 2), (6, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1), (7, None, 1), (8, [], 1), (9, [0.0, -0.0], 1), (10, [1.0, None], 1), (11, [nan, 1.0], 1), (12, [inf, 1.0], 1), (13, [1.0, 2.0, 0.0], 1),
    ]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, label int, key string, n_links int")
    found = {r.vec_id: tuple(r)[1:] for r in vc.linked_vectors(table).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == [(4, 1, True), (4, 1, False), (4, 1, False), (4, 1, False)]
    assert all(found[i] == (0, i, True) for i in range(5, 14))
    assert found[None] == (0, None, True)
    assert vc.linked_vectors(table).count() == len(rows)
    assert vc.linked_vectors(table.limit(0)).collect() == []
