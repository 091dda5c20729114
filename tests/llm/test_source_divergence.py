"""The source audit against a plain version in exact arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cairn.llm import source_divergence as audit

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = TERMS.findall((text or "").translate(LOWER))
        lang, source = lang or "", source or ""
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        total = lambda c: sum(c[t] for t in kept)
        share = lambda c, n, t: 1 + 1_000_000_000 * (c[t] + 1) // (n + len(kept))
        every = sum((counts[lang, s] for s in names), Counter())
        sums = {s: total(counts[lang, s]) for s in names} | {None: total(every)}
        p = {s: {t: share(counts[lang, s] if s is not None else every, n, t) for t in kept} for s, n in sums.items()}
        far = lambda a, b: (a - b) ** 2 // b
        for s in names:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-far(p[s][t], p[None][t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def made_up_rows(count: int) -> list[tuple]:
    pick = random.Random(4)
    words = ["".join(pick.choices("abéßя日Zq", k=pick.randint(1, 6))) for _ in range(400)]
    rows = [(" 1,".join(pick.choices(words, k=pick.randint(0, 40))), pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", "é", None])) for _ in range(count)]
    return rows + [(None, "xx", "a"), ("only here", "xx", "b"), ("", "yy", None)] + rows[:20]


@pytest.mark.parametrize("segment, block", [(1 << 16, 1 << 12), (64, 16)])
def test_divergence_equals_a_plain_version(spark, monkeypatch, segment, block):
    """Small segments and blocks spread the same vocabulary over many transducers."""
    monkeypatch.setattr(audit, "SEGMENT", segment)
    monkeypatch.setattr(audit, "BLOCK", block)
    rows = made_up_rows(600)
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    got = [tuple(r) for r in audit.source_divergence(df, top=30).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 3, 30)


def test_no_documents_and_no_kept_terms(spark):
    kinds = "text string, lang string, source string"
    assert audit.source_divergence(spark.createDataFrame([], kinds)).count() == 0
    rows = [("once", "en", "b"), ("twice", "en", "a")]
    assert set(map(tuple, audit.source_divergence(spark.createDataFrame(rows, kinds)).collect())) == plain_divergence(rows, 3, 9)


def test_transducer_numbers_terms_in_order():
    import numpy as np
    pick = random.Random(6)
    terms = sorted({"".join(pick.choices("abcé", k=pick.randint(1, 9))).encode() for _ in range(3000)})
    built = audit.TermTransducer.from_bytes(audit.TermTransducer.build(terms).to_bytes())
    assert [built.term(i) for i in range(len(terms))] == terms
    asked = terms + [t + b"a" for t in terms] + [t[:-1] for t in terms] + [b"z"]
    ends = np.cumsum([len(t) for t in asked])
    places = {t: i for i, t in enumerate(terms)}
    found = built.ordinals(np.frombuffer(b"".join(asked), np.uint8), np.concatenate(([0], ends[:-1])), ends)
    assert found.tolist() == [places.get(t, -1) for t in asked]
    endings = {frozenset(t[k:] for t in terms if t[:k] == head) for k in range(19) for head in {t[:k] for t in terms if len(t) >= k}}
    assert len(built.final) == len(endings)


def test_shares_are_exact_for_huge_counts():
    import numpy as np
    counts, total = np.array([1, 7 * 10**14, 9 * 10**15 - 1]), np.array([9 * 10**15])
    assert audit.shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(total[0]) for c in counts]
