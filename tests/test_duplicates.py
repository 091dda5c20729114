"""Duplicate questions: groups against a plain union-find, and the quality of predictions on held-out pairs."""

from __future__ import annotations

import random

from cairn.plans import questions

PAIRS = "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int"


def plain_groups(links: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
    root = {q: q for a, b, _ in links for q in (a, b)}

    def find(q: int) -> int:
        while root[q] != q:
            q = root[q]
        return q

    for a, b, same in links:
        if same:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    groups = [find(q) for q in root]
    return {q: (find(q), groups.count(find(q))) for q in root}


def groups_of(spark, links: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
    df = spark.createDataFrame([(i, a, b, None, "", same) for i, (a, b, same) in enumerate(links)], PAIRS)
    rows = questions.duplicate_groups(df).collect()
    assert len(rows) == len({r.qid for r in rows})
    return {r.qid: (r.group_id, r.group_size) for r in rows}


def test_groups_follow_chains_and_hubs(spark):
    pick = random.Random(5)
    chain = list(range(1000, 1300))
    pick.shuffle(chain)
    links = [(a, b, 1) for a, b in zip(chain, chain[1:])]
    links += [(1, q, 1) for q in range(2, 80)] + [(q, q, 1) for q in (500, 501)] + [(600, 601, 0), (80, 1000, 0)]
    links += [(pick.randint(2000, 2200), pick.randint(2000, 2200), pick.randint(0, 1)) for _ in range(200)]
    links += [(b, a, same) for a, b, same in links[:50]]
    assert groups_of(spark, links) == plain_groups(links)


def test_groups_of_no_pairs(spark):
    assert questions.duplicate_groups(spark.createDataFrame([], PAIRS)).count() == 0


def test_groups_of_the_question_table(spark, sf_dir):
    df = questions.pairs(spark, sf_dir)
    links = [(r.qid1, r.qid2, r.is_duplicate) for r in df.select("qid1", "qid2", "is_duplicate").collect()]
    assert {r.qid: (r.group_id, r.group_size) for r in questions.duplicate_groups(df).collect()} == plain_groups(links)


def test_predictions_beat_the_duplicate_share(spark, sf_dir):
    df = questions.pairs(spark, sf_dir)
    scored, quality = questions.predict_duplicates(df)
    q = quality.first()
    assert q.log_loss <= 0.7 * q.log_loss_of_share and q.accuracy > 0.8
    rows = scored.join(df.select("id", "question1", "question2"), "id").collect()
    assert len(rows) == q.n_pairs and 0.1 < q.n_pairs / df.count() < 0.3
    seen = {}
    for r in rows:
        assert 0 < r.probability < 1 and r.prediction == (r.probability > 0.5)
        assert seen.setdefault((r.question1 or "", r.question2 or ""), r.probability) == r.probability
