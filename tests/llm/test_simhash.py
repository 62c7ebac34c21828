"""SimHash groups against brute force on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from plantmetrics.llm import simhash


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable by links of at most 3 bits, by comparing all."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice(["Alpha", "beta", "ça", "Δ", "e f", "g"]) + str(rng.randint(0, 40)) for _ in range(n))
    texts = [draw(n) for n in (1, 2, 3, 4, 50, 300, 700)] + ["", None, " \x0b\n", "É x", "é x"]
    for text in texts[4:7]:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5].upper(), texts[5]]
    rows = simhash.near_duplicates(spark.createDataFrame(
        [(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")).collect()
    assert len(rows) == len(texts)
    prints = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_crowded_subtrees_are_divided(spark):
    rng = random.Random(4)
    prints = {0}
    while len(prints) < 260:  # a crowd around 0 and its surroundings, and strangers
        near = rng.choice(sorted(prints)[:200]) if rng.random() < 0.9 else rng.getrandbits(64)
        prints.add(near ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 3, 4, 5)))))
    by_id = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in by_id.items()], "fingerprint long, node long")
    expected = plain_groups(by_id)
    for subtree in (10, 512):
        found = simhash.components(simhash.fingerprint_links(nodes, 3, subtree))
        got = {row.node: row.component for row in found.collect()}
        assert {i: got.get(i, i) for i in by_id} == expected


def test_long_chain_and_empty_table(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)], "left long, right long")
    assert {row.component for row in simhash.components(chain).collect()} == {0}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
