"""Near-duplicate operators against brute force on small made-up tables."""

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tabsight.llm import line_dedup, shared, simhash, vector_join


def reachable(ids, linked):
    """The smallest id that links reach from each id."""
    best = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            best[a] = best[b] = min(best[a], best[b])
    return best


def plain_fingerprint(text, size):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_one_document_of_each_group_stays(spark):
    random.seed(9)
    a, b, c, d = (" ".join(random.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, c), (None, d), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (3, c), (None, d), (4, None)], key=str)


def test_linked_groups(spark):
    random.seed(5)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    pairs += [(2000, i) for i in range(2001, 2100)]
    found = {r.id: r.component for r in shared.linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = reachable({i for p in pairs for i in p}, pairs)
    loops_only = {i for i in expected if not any(i in p and p[0] != p[1] for p in pairs)}
    assert found == {i: c for i, c in expected.items() if i not in loops_only}
    assert shared.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_pairs_match_brute_force():
    random.seed(7)
    rng = np.random.default_rng(7)
    values = rng.integers(0, 2 ** 64, 600, dtype=np.uint64)
    values[300:] = values[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ np.uint64(0b1001)
    for radius in (0, 2, 4):
        found = sorted(pair for i, j in simhash.close_pairs(values, values[::-1].copy(), radius) for pair in zip(i.tolist(), j.tolist()))
        i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[::-1]) <= radius)
        assert found == sorted(zip(i.tolist(), j.tolist()))


def test_near_duplicates(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(random.choices(words, k=80)) for _ in range(20)]
    texts = base + [t.replace(t.split()[40], "Changed", 1) for t in base] + ["A b\tC", "a B\x0bc", "é É", "", None, " \n", base[0], "one"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = reachable(prints, linked)
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_dedup(rows, least):
    seen, out = [], {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            short = line.strip(" \t\r\f\v")
            if not short:
                kept.append(line)
            elif not any(short == s or len(short) >= least <= len(s) and abs(len(s) - len(short)) < 2 and edits(s, short) <= 1 for s in seen):
                kept.append(line)
            if short:
                seen.append(short)
        out[doc_id] = "\n".join(kept) if any(k.strip(" \t\r\f\v") for k in kept) or not text.strip(" \t\r\f\v\n") else ""
    return out


def test_dedup_lines(spark):
    random.seed(11)
    lines = ["".join(random.choices("ab é", k=random.choice([5, 7, 8, 9, 15, 16, 17, 18, 31, 32, 33, 48, 49, 120]))) for _ in range(60)]
    for line in list(lines):
        at = random.randrange(len(line))
        lines += [line[:at] + line[at + 1:], line[:at] + "x" + line[at:], line[:at] + "y" + line[at + 1:], f" {line}\t"]
    lines += ["aaaaaaaaaa", "aaaaaaaaa", "aaaaaaaaaaa", "", " \t", "Yes."]
    random.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(len(lines) // 5 + 1)]
    rows += [(900, "Yes.\nYes."), (901, None), (902, ""), (903, "\n \n")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(None, "Yes.", 2)], "doc_id long, text string, n_lines int")
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs, min_edit_chars=8).collect()}
    assert found.pop(None).text == "Yes."
    assert found.pop(901).text is None
    expected = plain_dedup(rows, 8)
    assert {i: r.text for i, r in found.items()} == expected
    assert found[900].n_lines == 2 and found[900].n_removed == 2
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_dedup_lines_uses_no_python(spark):
    docs = spark.createDataFrame([(1, "a line"), (1, "a line"), (2, "a line\nmore")], "doc_id long, text string")
    found = line_dedup.dedup_lines(docs)
    assert not any(word in found._jdf.queryExecution().toString() for word in ("Python", "Pandas", "Arrow"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, "a line"), (1, "a line"), (2, "more")]


@pytest.mark.parametrize("block_rows", [8192, 7])
def test_near_vectors(spark, block_rows):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    near = np.concatenate([base, base + rng.normal(size=base.shape) * 0.25, base[:5] * 3, base[:4]])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] + [0.0] * 6), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_vectors(vectors, block_rows=block_rows).collect()}
    units = near / np.linalg.norm(near, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    groups = reachable(range(len(near)), [(a, b) for a, b in zip(*np.nonzero(close)) if a < b])
    expected = {i: (int(close[i].sum()) - 1, groups[i], groups[i] == i) for i in range(len(near))}
    assert found == expected | {i: (0, i, True) for i, _ in odd}
    assert vector_join.near_vectors(vectors.limit(0)).count() == 0
