"""Conversation repair, prefix tree and source mix against brute force. All turns and texts are
made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.conversation_repair import FOLLOWS, Turn, cheapest_edits, repair, repair_report, repaired
from strata.llm.conversation_trie import conversation_trie
from strata.llm.fat_trie import FatTrie, Path
from strata.llm.mixing import drawn, mix, rotating_weights

TURNS = "conv_id long, turn long, role string, text string, id long, again string"


def every_repair(turns):
    """Least cost and letters by trying all edits, keeping the best per (turns read, state)."""
    best = {(0, 0): (0, "")}
    goes = (2, 2, 3, 2)

    def offer(node, way):
        if node not in best or way < best[node]:
            best[node] = way
            return True
        return False

    for at in range(len(turns) + 1):
        while any([offer((at, goes[q]), (best[at, q][0] + 2, best[at, q][1] + "I")) for q in range(4) if (at, q) in best]):
            pass
        if at == len(turns):
            break
        for q in range(4):
            if (at, q) in best:
                cost, letters = best[at, q]
                offer((at + 1, q), (cost + 3, letters + "D"))
                if turns[at] != "-":
                    late = turns[at].isupper()
                    offer((at + 1, goes[q]), (cost + 2 + late, letters + "R"))
                    if (q, turns[at].lower()) in FOLLOWS:
                        offer((at + 1, FOLLOWS[q, turns[at].lower()]), (cost + late, letters + "K"))
    return min(best[len(turns), q] for q in (0, 3) if (len(turns), q) in best)


def test_search_from_both_ends_finds_the_cheapest_and_least_edits():
    dice = random.Random(3)
    for _ in range(3000):
        turns = "".join(dice.choice("suaxSUAX-uaua") for _ in range(dice.randrange(9)))
        assert cheapest_edits(turns) == every_repair(turns), turns


@pytest.mark.parametrize("piece", [1, 2, 5])
def test_long_conversations_are_repaired_piece_by_piece(piece):
    dice = random.Random(piece)
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for _ in range(400):
        letters = "".join(dice.choice("suaxSUAX-uaua") for _ in range(dice.randrange(30)))
        turns = [Turn(i, names.get(c.lower(), ""), "t", "blank" if c == "-" else "truncated" if c.isupper() else "") for i, c in enumerate(letters)]
        edits = list(repair(turns, piece))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == every_repair(letters)


def test_repair_report_and_repaired_turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 5, "assistant", "Yes"),
        (2, None, None, None), (2, 1, "user", "Ok."),
        (None, 1, "assistant", "x."), (3, 7, "user", " \t"),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], TURNS)
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Yes").hexdigest()
    assert (found[2].blank, found[2].audit, found[2].cost) == (1, "DKI", 5)
    assert (found[None].cost, found[None].audit) == (2, "IK")
    assert (found[3].audit, found[3].repaired_sha256) == ("D", hashlib.sha256().hexdigest())
    lines = repaired(turns).where("conv_id = 2").orderBy("position").collect()
    assert [(r.role, r.text, r.turn, r.edit) for r in lines] == [("user", "Ok.", 1, "K"), ("assistant", "", None, "I")]
    assert repair_report(turns.limit(0)).count() == 0 and repaired(turns.limit(0)).count() == 0


def chained(steps):
    prefixes = [b"root"]
    for step in steps:
        prefixes.append(hashlib.sha1(prefixes[-1] + step.encode()).digest())
    return Path(0, prefixes, [0, *range(len(steps))], [0] + [1] * len(steps))


def test_fat_trie_counts_every_prefix():
    dice = random.Random(8)
    for size in (1, 5, 300):
        trie, expected, ends = FatTrie(), defaultdict(set), defaultdict(int)
        for member in range(size):
            path = chained([dice.choice("aab") for _ in range(dice.randrange(40))])
            trie.insert(path, member)
            ends[path.prefixes[-1]] += 1
            for prefix in path.prefixes:
                expected[prefix].add(member)
        found = {row[0]: (row[5], row[6], row[7]) for row in trie.expand()}
        assert found == {p: (min(m), len(m), ends[p]) for p, m in expected.items()}


def brute_force_trie(paths):
    """The nodes of `{conv_id: [(role, text)]}` from their definition."""
    members = defaultdict(list)
    for key in sorted(paths):
        for depth in range(len(paths[key]) + 1):
            members[tuple(paths[key][:depth])].append(key)
    out = set()
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(all(o[: len(n)] != n or o == n for o in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(k) for k in keys if len(paths[k]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.add((keys[0], len(node), parent, len(keys), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize(("piece", "batch"), [(4096, 200_000), (2, 7)])
def test_conversation_trie_equals_brute_force(spark, piece, batch):
    dice = random.Random(piece)
    paths = {key: [(dice.choice(["user", ""]), dice.choice(["é", "b", ""])) for _ in range(dice.choice([0, 1, 3, 4, 9]))] for key in range(60)}
    paths |= {100 + key: [("user", "é")] * 7 for key in range(30)}
    rows = [(key, turn or None, role or None, text or None, 0, "x") for key, path in paths.items() for turn, (role, text) in enumerate(path)]
    rows.append((None, 1, "user", "no conversation", 0, "x"))
    turns = spark.createDataFrame(rows, TURNS)
    every = spark.createDataFrame([(key,) for key in paths], "conv_id long")
    found = conversation_trie(turns, every, piece, batch)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, spark.createDataFrame(list(brute_force_trie(paths)), found.schema).collect()))


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


DOCS = "doc_id long, text string, source string, size int, start string"


def documents(spark, sizes):
    rows = [(i, " ".join(["w"] * n) if n else None, source, 0, "x") for i, (source, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_the_targets(spark):
    dice = random.Random(4)
    # weights 1, 2, 3, 1: c can't give its share, and d is the source without a name
    docs = documents(spark, [(dice.choice(["a"] * 8 + ["b", "b", "b", "c", None]), dice.randrange(50)) for _ in range(500)])
    weights = rotating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0}
    mixed = mix(docs, weights, carry=["source", "text"])
    rows = mixed.collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    total, weigh = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    capped = set()
    while True:
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weigh.items() if s not in capped)
        more = {s for s in sizes if s not in capped and 3 * sizes[s] < level * weigh[s]}
        if not more:
            break
        capped |= more
    for source in sizes:
        assert targets[source] == pytest.approx(3 * sizes[source] if source in capped else level * weigh[source])
        assert abs(taken[source] - targets[source]) <= 0.5
    words = drawn(mixed).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == dict(taken)


def test_mix_does_not_depend_on_partitions_and_handles_odd_rows(spark):
    docs = documents(spark, [("a", 5), ("a", 5), (None, 0), ("b", 7), ("b", 0), ("a", 900)])
    docs = docs.unionByName(docs)
    plan = lambda d: sorted(map(tuple, mix(d, rotating_weights(d)).select("doc_id", "size", "taken").collect()))
    first = plan(docs)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert plan(docs.repartition(5)) == first and len(first) == 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert mix(docs.limit(0), rotating_weights(docs)).count() == 0
    assert {r.taken for r in mix(docs.where("text IS NULL"), rotating_weights(docs)).collect()} == {0}
