"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from alertwise.llm import ngram_join

SCHEMA = "doc_id long, text string, component string, key string"


def words(r, n):
    return [r.choice("ka lo mi ter su ra ne vo pi") + r.choice("n s t lu x y z") + str(r.randrange(50)) for _ in range(n)]


def plain(rows):
    """Set sizes and components, by comparing every document with every other."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def changed(r, text, n):
    """The words with ``n`` of them replaced."""
    text = list(text)
    for i in r.sample(range(len(text)), min(n, len(text))):
        text[i] = f"new{r.randrange(10**6)}"
    return text


def collection(seed):
    # Made up: copies with few to many words replaced, a template whose copies are close to the limit, a passage that many share, texts with words added, and odd ones.
    r = random.Random(seed)
    texts, base, passage = [], [words(r, r.choice([5, 30, 120, 300])) for _ in range(12)], words(r, 50)
    for b in base:
        texts += [changed(r, b, k) for k in (0, 0, 1, 1, 2, 3, 4, 5)] + [b + words(r, len(b) // k) for k in (5, 6, 7, 9)]
    template = words(r, 200)
    texts += [changed(r, template, r.choice([2, 3, 4, 5, 6, 8])) for _ in range(120)]
    texts += [words(r, 10) + passage + words(r, r.randrange(30)) for _ in range(60)]
    out = [" ".join(t) for t in texts] + [None, "", " \n", "one", "One", "one two", "two one", "one two three", "a b c d", "A  b\nc\td", "żółć"]
    r.shuffle(out)
    return [(7 * i + 3, t) for i, t in enumerate(out)]


def check(spark, rows):
    table = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.classes(table).collect()}
    assert got == plain(rows)


def test_components_equal_a_comparison_of_all_pairs(spark):
    check(spark, collection(1))


def test_small_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 8)
    check(spark, collection(2))


def test_an_empty_table_and_rows_without_an_id(spark):
    assert ngram_join.classes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e", "", ""), (1, "a b c d e", "", ""), (1, "a b c d e", "", "")]
    assert [tuple(r) for r in ngram_join.classes(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 2, 1)] * 2


def test_a_long_text_in_pieces_has_the_same_elements(monkeypatch):
    text = " ".join(words(random.Random(3), 3000)) + " " + "x" * 3000 + "  end of it all\n"
    whole = np.unique(ngram_join.elements(pa.array([text]))[0])
    monkeypatch.setattr(ngram_join, "PIECE_BYTES", 400)
    assert (np.unique(ngram_join.elements(pa.array([text]))[0]) == whole).all()


def test_bitmaps_never_overstate_the_difference():
    r = np.random.default_rng(4)
    for n, m, both in [(10, 12, 9), (100, 110, 90), (900, 1000, 800), (500, 520, 0)]:
        a = r.integers(1, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[:both], r.integers(1, 2**63, m - both).astype(np.uint64)])
        x, y = ngram_join.bitmaps(np.concatenate([a, b]), np.array([n, m]))
        x, y = (np.frombuffer(ngram_join.folded(z, 8 * min(len(x), len(y))), np.uint8) for z in (x, y))
        assert np.bitwise_count(x ^ y).sum() <= n + m - 2 * both and 64 * len(x) >= 3 * n


def test_part_of_a_column_has_the_elements_of_its_own_texts():
    texts = pa.array(["A b c d e", "F g H i", None, "J k L m N"])
    h, text = ngram_join.elements(texts.slice(1, 3))
    alone = [ngram_join.elements(pa.array([t]))[0].tolist() for t in ("f g h i", "j k l m n")]
    assert h.tolist() == alone[0] + alone[1] and text.tolist() == [0, 2, 2]


def tiles(common, own, places):
    """A tile per place, each with the same 40 made-up sets that share ``common`` elements; the tile's element has that many before it."""
    r = np.random.default_rng(5)
    n, shared = common + own, r.integers(1, 2**63, common)
    h = np.concatenate([np.append(shared, r.integers(1, 2**63, own)) for _ in range(40)]).astype(np.uint64)
    size, ids, count = np.full(40, n), np.arange(40), len(places)
    maps = ngram_join.bitmaps(h, size, 80)
    columns = {"key": np.repeat(places, 40), "band": np.tile(ngram_join.band(size, 80), count), "low": np.zeros(40 * count, int), "high": np.zeros(40 * count, int)}
    columns |= {"block": np.zeros(40 * count, int), "upper": np.zeros(40 * count, bool), "place": np.repeat(places, 40), "doc_id": np.tile(ids, count)}
    return pa.RecordBatch.from_pydict(columns | {"n_shingles": np.tile(size, count), "component": np.tile(ids, count), "bitmap": maps * count})


def test_sets_on_one_template_are_told_apart_by_their_bitmaps():
    # Similar to 0.74, where 0.8 is asked for.
    assert sum(b.num_rows for b in ngram_join.tile_pairs(iter([tiles(85, 15, [0])]), 80)) == 0


def test_similar_sets_are_not_found_again_at_every_element_they_share():
    found = lambda places: sum(b.num_rows for b in ngram_join.tile_pairs(iter([tiles(95, 5, places)]), 80))
    assert found([0]) == found([11]) == 40 * 39 // 2
    assert found(list(range(12, 21))) == 0


def test_bitmaps_of_larger_sets_are_short_and_tell_them_apart_too():
    batch = tiles(425, 75, [0])
    assert max(len(m) for m in batch.column("bitmap").to_pylist()) <= 256
    assert sum(b.num_rows for b in ngram_join.tile_pairs(iter([batch]), 80)) == 0


def test_what_is_common_does_not_depend_on_how_documents_are_spread(spark):
    # Made up: a passage that a few documents of every partition have.
    r = random.Random(6)
    texts = [" ".join(words(r, 30) + ["the", "same", "four", "words"] * (i % 4 == 0)) for i in range(480)]
    slots, _ = ngram_join.common_slots(spark.createDataFrame([(t,) for t in texts], "text string").repartition(24))
    assert ngram_join.elements(pa.array(["the same four words"]))[0][0] % ngram_join.SLOTS in slots


def test_elements_late_in_all_sets_that_have_them_are_left_out(spark):
    rows = [(i, 10 * i, 9, [100 * i + k for k in range(9)] + [7777]) for i in (1, 2)] + [(3, 30, 9, [7, 8, 9]), (4, 40, 9, [7, 8, 9]), (5, 40, 9, [7, 8, 9])]
    signed = spark.createDataFrame(rows, "doc_id long, copy_a long, band int, first array<long>")
    found = {(r.key, r.doc_id, r.place) for r in ngram_join.sharing(signed).collect()}
    assert found == {(7, 3, 0), (7, 4, 0), (8, 3, 1), (8, 4, 1)}
