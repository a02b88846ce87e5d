"""Fill-in-middle against a plain version that works on whole texts."""

import hashlib
import re

from alertwise.llm import infill

# Made up: awkward texts, among them long ones that need several frames, and one with a mark of its own.
TEXTS = [None, "", "a", " ", "ab cd", "żółć ab", "x<P>y", "<", "line\nline\n", "a1b2 " * 9000, "q" * 90_000 + " end", "é" * 40_000, "word, " * 30_000 + "ü"]


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_texts_equal_a_plain_version_and_restore(spark, scratch):
    rows = [(i * len(TEXTS) + k, t) for i in range(12) for k, t in enumerate(TEXTS)]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string")
    infill.store(documents).write.parquet(f"{scratch}/frames")
    rearranged = infill.rearrange(spark.read.parquet(f"{scratch}/frames"))
    digests = {r.doc_id: r for r in infill.digests(rearranged).collect()}
    texts = dict(rows)
    forms = set()
    for r in rearranged.collect():
        n, form, prefix, middle, output = plain(r.doc_id, texts[r.doc_id])
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert b"".join(infill.stream(r.frames)).decode() == output
        assert b"".join(infill.restore(r.frames, form)).decode() == (texts[r.doc_id] or "")
        assert digests[r.doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digests[r.doc_id].restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"} and len(digests) == len(rows)


def test_only_frames_with_a_cut_are_packed_anew(spark):
    documents = spark.createDataFrame([(i, "some words, " * 40_000) for i in range(8)], "doc_id long, text string")
    stored = {r.doc_id: {bytes(f) for f in r.frames} for r in infill.store(documents).collect()}
    for r in infill.rearrange(infill.store(documents)).collect():
        # Three marks, and two parts each of two frames.
        assert len([f for f in r.frames if bytes(f) not in stored[r.doc_id]]) <= 7 < len(r.frames)


def test_an_empty_table_and_a_missing_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infill.digests(infill.rearrange(infill.store(empty))).count() == 0
    unnamed = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert infill.rearrange(infill.store(unnamed)).first().n_units == 3
