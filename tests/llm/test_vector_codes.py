"""Vector codes against a plain version of the same algorithm."""

import math

import numpy as np

from alertwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, entries=256, rounds=4):
    """Codes, errors and codebooks, worked out row by row."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    codes, errors, books = {i: "" for i, _ in kept}, {i: 0 for i, _ in kept}, []
    for p in range(4):
        parts = np.array([v[p * width : (p + 1) * width] for _, v in kept], np.int64)
        book = parts[:entries].copy()
        assign = lambda: ((parts[:, None] - book[None]) ** 2).sum(2)
        for _ in range(rounds):
            nearest = assign().argmin(1)
            for e in set(nearest.tolist()):
                book[e] = [int(x) // int((nearest == e).sum()) for x in parts[nearest == e].sum(0)]
        d = assign()
        for (i, _), row in zip(kept, d):
            codes[i] += f"{row.argmin():02x}"
            errors[i] += int(row.min())
        books.append(book)
    return codes, errors, np.stack(books)


def vectors(n, seed, size=16):
    """Made up: clustered vectors, a third of them the same one."""
    r = np.random.default_rng(seed)
    middle = r.normal(0, 0.3, (40, size))
    return [(i, [float(np.float32(x)) for x in (middle[0] if i % 3 == 0 else middle[r.integers(40)] + r.normal(0, 0.05, size))]) for i in range(n)]


def test_codes_equal_a_plain_version(spark):
    rows = vectors(900, 1) + [(1000, None), (1001, [0.0] * 15 + [float("nan")]), (1002, [0.0] * 15 + [None]), (1003, [float("inf")] + [0.0] * 15), (-5, [0.25] * 16), (-4, [-900.0] * 16)]
    table = spark.createDataFrame([(i, v, None if i % 7 == 0 else i % 3, "clash") for i, v in rows], SCHEMA).repartition(7)
    found, books = vector_codes.encoded(spark, table, keep=["label"])
    codes, errors, expected = plain(rows)
    assert (books == expected).all()
    got = found.collect()
    assert len(got) == len(codes) == 902
    for r in got:
        assert (bytes(r.code).hex(), r.error, r.label) == (codes[r.vec_id], errors[r.vec_id], None if r.vec_id % 7 == 0 else r.vec_id % 3)
    restored = vector_codes.decode(np.array([list(r.code) for r in got]), books)
    assert restored.shape == (902, 16)


def test_only_parts_that_change_their_entry_move(spark, scratch):
    rows = vectors(2000, 2)
    table = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    x = np.array([[math.floor(1024 * c) for c in v] for _, v in rows]).reshape(-1, 4, 4)
    books = x[:256].transpose(1, 0, 2)
    settled = vector_codes.settle(table, books, f"{scratch}/0")
    better = vector_codes.improved(settled, books)
    moved = vector_codes.resettle(settled, better, f"{scratch}/1")
    arrived = spark.read.parquet(f"{scratch}/1/arrived")
    members = lambda t: sum(len(r.members) // 4 for r in t.collect())
    changed = sum(int((vector_codes.nearest(x[:, p], books[p])[0] != vector_codes.nearest(x[:, p], better[p])[0]).sum()) for p in range(4))
    assert members(moved) == members(settled) == 8000 and members(arrived) == changed < 4000


def test_few_or_no_vectors_and_other_lengths(spark):
    found, books = vector_codes.encoded(spark, spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and books.shape[1] == 0
    rows = [(1, [0.5, 1.0, 2.0, 4.0, 8.0], 0, ""), (1, [0.5, 1.0, 2.0, 4.0, 8.0], 0, ""), (2, [1.0], 0, ""), (3, [], 0, ""), (4, [3e38], 0, "")]
    found, books = vector_codes.encoded(spark, spark.createDataFrame(rows, SCHEMA))
    got = found.collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 2, 3, 4] and all(r.error == 0 for r in got) and books.shape == (4, 5, 2)


def test_distances_of_large_numbers_are_exact():
    x = np.array([[vector_codes.LIMIT, -vector_codes.LIMIT, 3]])
    book = np.array([[-vector_codes.LIMIT, vector_codes.LIMIT, 3], [-vector_codes.LIMIT, vector_codes.LIMIT, 2]])
    entry, distance = vector_codes.nearest(x, book)
    assert (entry[0], distance[0]) == (0, 2 * (2 * vector_codes.LIMIT) ** 2)
