"""Source divergence against plain counting over every word and every two sources, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from plantmetrics.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, value int"  # the last two clash with results


def plain_divergence(rows, least, most):
    counts, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(words)
        texts[lang].update(set(words))
    out = []
    for lang, source in groups:
        kept = [w for w, n in texts[lang].items() if n >= least]
        beside = [s for other, s in groups if other == lang]

        def shares(sources):
            own = {w: sum(counts[lang, s][w] for s in sources) for w in kept}
            return {w: 1 + 10**9 * (n + 1) // (sum(own.values()) + len(kept)) for w, n in own.items()}

        here, there = shares([source]), shares(beside)
        gaps = [("pair", s, sum((here[w] - q) ** 2 // q for w, q in shares([s]).items())) for s in beside if s != source]
        above = [("term", w, (here[w] - there[w]) ** 2 // there[w]) for w in kept if counts[lang, source][w] and here[w] > there[w]]
        for found, limit in ((gaps, None), (above, most)):
            ranked = sorted(found, key=lambda r: (-r[2], r[1].encode()))[:limit]
            out += [(lang, source, part, item, value, rank) for rank, (part, item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(11)
    words = [*"abcdefghij", "Éa", "éa", "ß", "你好", "😀", "Zz", "zz", "the"]
    draw = lambda: " ".join(rng.choice(words[rng.randrange(6):]) + rng.choice(["", ".", "1", "-x"]) for _ in range(rng.randint(0, 25)))
    rows = [(i, draw(), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "s3", "s3", None]), "x", 1) for i in range(150)]
    rows += [rows[3], rows[3], (900, None, "en", "empty", None, None), (901, "only here", "xx", "s1", None, None), (902, "", "xx", "s2", None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for least, most in ((3, 200), (1, 4)):
        assert sorted(map(tuple, divergence.source_divergence(table, least, most).collect())) == plain_divergence(rows, least, most)


def test_counts_beyond_32_bits_have_exact_shares(spark):
    from pyspark.sql import functions as F

    n, total, terms = 123_456_789_012_345, 987_654_321_098_765, 77
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 10**9 * (n + 1) // (total + terms)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
