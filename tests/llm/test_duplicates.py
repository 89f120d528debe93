"""Duplicate removal against brute force, on small texts made up for these tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from strata.llm import jaccard_join
from strata.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from strata.llm.jaccard_join import first_features, least_common, similar_documents
from strata.llm.suffix_arrays import common_prefixes, suffix_array
from strata.llm.suffix_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, size int, hash string"


def documents(spark, texts):
    """Rows with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, i % 3, "x") for i, t in texts], SCHEMA)


def words(seed, count, kinds=400):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, kinds, count))


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    texts = [(5, "a b"), (3, "ab"), (4, "a\tb"), (7, None), (8, " \n"), (9, "c")]
    found = {r.doc_id: r for r in exact_duplicates(documents(spark, texts)).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {5: 4, 3: 4, 4: 4, 7: 8, 8: 8, 9: 9}
    assert found[3].group_size == 3 and found[9].group_size == 1
    assert found[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_texts_that_share_a_hash_stay_apart(spark):
    texts = [(1, "ax"), (2, "ay"), (3, "a x"), (4, "b")]
    found = exact_duplicates(documents(spark, texts), hash_of=lambda c: F.substring(c, 1, 1)).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 3, 3: 3, 2: 2, 4: 4}


def test_repeated_rows_come_out_once(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "a "), (3, "b")])
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [2, 3]


def test_similar_documents_equal_brute_force(spark):
    base = words(1, 60).split()
    texts = {0: None, 1: "", 2: " ".join(base), 3: " ".join(base).upper(), 4: "one two", 5: "one  two", 6: "one"}
    for i in range(40):
        changed = list(base if i % 2 else words(9, 200).split())
        for k in range(i % 4):
            changed[(i * 7 + k * 11) % len(changed)] = f"new{i}"
        texts[10 + i] = " ".join(changed)
    sets = {i: set(zip(*(t.lower().split()[k:] for k in range(3)), strict=False)) or {tuple(t.lower().split())} - {()} for i, t in ((i, t or "") for i, t in texts.items())}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in similar_documents(documents(spark, texts.items()), 3, 0.8).collect()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_long_similar_documents_are_linked_across_sketch_sizes(spark):
    base = words(5, 1100, 10**6).split()
    texts = {1: base, 2: base[:980], 3: base[:700], 4: words(6, 600, 10**6).split() + base[:300], 5: words(7, 1050, 10**6).split()}
    found = similar_documents(documents(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_suffix_arrays_equal_sorting():
    for size, kinds in ((1, 1), (300, 1), (400, 2), (500, 4)):
        text = np.random.default_rng(size).integers(97, 97 + kinds, size).astype(np.uint8)
        data = text.tobytes()
        order = suffix_array(text, size + 8)
        assert [data[i:] for i in order] == sorted(data[i:] for i in range(size))
        shared = common_prefixes(text, order, size + 8)
        for k in range(1, size):
            a, b = data[order[k - 1] :], data[order[k] :]
            assert a[: shared[k]] == b[: shared[k]] and a[shared[k] : shared[k] + 1] != b[shared[k] : shared[k] + 1]


def test_repeated_passages_equal_brute_force(spark):
    passage = words(2, 40)
    texts = {1: "x " + passage + " y", 2: None, 3: "é" * 90, 4: passage + words(3, 30), 5: "ab" * 150, 6: words(4, 9) + passage[3:-5], 7: ""}
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts.items()), 100).collect()}
    seen = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert found[i].n_removed == sum(gone)


def test_empty_tables(spark):
    none = documents(spark, [])
    for out in (exact_duplicates(none), similar_documents(none), remove_repeated_passages(none)):
        assert out.count() == 0


def test_patterned_long_words_are_told_apart(spark):
    """Two words of 1,024 letters whose letters alternate by the parity of their places' bits."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = "".join("ba"[i.bit_count() % 2] for i in range(1024))
    found = similar_documents(documents(spark, [(1, one), (2, two), (3, one.upper()), (3, one)]), 3, 0.9).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1}


def test_similar_sets_share_enough_of_their_first_features():
    dice = np.random.default_rng(4)
    for similarity in (0.8, 0.9):
        for size in (1, 5, 19, 20, 21, 100, 399, 1000):
            whole = np.unique(dice.integers(0, 2**63, size).astype(np.uint64))
            most = int(len(whole) * (1 - similarity) + 1e-9)
            # the smallest hashes are missing, which leaves the fewest first features in common
            for part in (whole[most:], np.delete(whole, dice.permutation(len(whole))[:most])):
                common = len(np.intersect1d(first_features(whole, similarity), first_features(part, similarity)))
                assert common >= 1 + least_common(len(whole), similarity) // 20
                assert common >= 1 + least_common(len(part), similarity) // 20


def test_only_documents_with_possible_partners_leave_signatures(spark, monkeypatch):
    signed = []

    def counted(docs, *rest):
        signed.append(sorted(r.id for r in docs.select("id").collect()))
        return original(docs, *rest)

    original = jaccard_join._signed
    monkeypatch.setattr(jaccard_join, "_signed", counted)
    alike = words(2, 100, 10**6)
    texts = [(1, alike), (2, alike + " end"), *((k, words(k, 100, 10**6) + " same last words here") for k in range(3, 12))]
    found = {r.doc_id: r.component_id for r in similar_documents(documents(spark, texts), 3, 0.8).collect()}
    assert found == {1: 1, 2: 1, **{k: k for k in range(3, 12)}}
    assert signed and all(ids == [1, 2] for ids in signed)
