"""Corpus operators against plain Python versions and tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import chat_format, decontamination, fertility, license_scan, near_duplicates, packing, pseudonyms, token_counts, toxicity, url_filter

PARTS = ["'", "'s", "'ll", " ", "  ", "\n", "\t", "a", "B", "é", "1", "23", "²", "!", "...", "<|endoftext|>", "日本", "\u3000", "😀", "\u0301",
         "don't", "I'M", "\r\n", "\x85", "ΑΣ", "\0"]


def odd_texts(count: int) -> list[str | None]:
    pick = random.Random(3)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(count)] + [None, "", " \n", "a" * 9000]


def prose(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 8))) for _ in range(words))


def library(name: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(spark):
    texts = odd_texts(3000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(df).collect()}
    exact = library("byte_bpe_50k.json").encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, exact))}


def test_token_count_survives_forgotten_states():
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array(odd_texts(500))
    before = counter.counts(texts)[1]
    counter.transducer.max_states, counter.memory.limit = 50, 10
    assert (counter.counts(texts)[1] == before).all()


def test_packed_pieces_restore_every_document(spark):
    texts = odd_texts(600) + ["word " * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(df, capacity=256).collect()
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length <= 256 and r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += piece
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    exact = library("word_bpe_49k.json").encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids == {i: e.ids + [2] for i, e in enumerate(exact)}
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256


def test_long_documents_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    df = spark.createDataFrame([(1, "word " * 9000), (1, "word " * 9000)], "doc_id long, text string")
    rows = packing.pack_documents(df, capacity=32).collect()
    assert len(rows) == 2 * -(-9001 // 32) and len({r.sequence_id >> 32 for r in rows}) > 20


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(5).integers(1, 101, 300)
    bins, room = np.zeros(300, int), []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room[at:] = room[at:] or [100]
        room[at] -= sizes[i]
        bins[i] = at
    assert (packing.first_fit_decreasing(sizes, 100)[0] == bins).all()


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def components_by_hand(texts: dict, width: int, similarity: float) -> dict:
    sets, root = {k: shingles(t, width) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 100 * similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize(("width", "similarity"), [(3, 0.85), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, similarity):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # so that groups spread over blocks
    pick, texts = random.Random(8), {}
    for family in range(4):
        words = prose(pick, 120).split()
        for _ in range(45):
            copy = list(words)
            for _ in range(pick.randint(0, 6)):
                copy[pick.randrange(len(copy))] = "other"
            texts[len(texts)] = " ".join(copy)
    for t in [None, "", "  ", "two words", "TWO  words", "two", texts[0], prose(pick, 50)]:
        texts[len(texts)] = t
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(df, width=width, similarity=similarity).collect()
    assert {r.doc_id: r.component for r in got} == components_by_hand(texts, width, similarity)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id], width)) for r in got)


def test_base_counts_equal_a_plain_count(spark):
    pick = random.Random(2)
    texts = odd_texts(300) + ["a b c d a b c\na b c\n\n\na b c\n#1 $|", "x " * 80] + ["\n".join(pick.choices(["one two", "é ü", " ", "#"], k=30)) for _ in range(50)]
    df = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    import re
    for r in fertility.judge(df).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)), repr(text)
        assert not (r.base_failed and r.kept) and r.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))


def test_most_noise_is_rejected_and_prose_kept(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    judged = fertility.judge(docs.select("doc_id", "lang", "text")).where("not base_failed").join(labels, "doc_id").where("quality is not null")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg({"kept": "count_if"}).withColumnRenamed("count_if(kept)", "kept").collect()}
    total = {r.quality: r["count"] for r in judged.groupBy("quality").count().collect()}
    assert kept[0] <= 0.25 * total[0] and kept[1] >= 0.95 * total[1], (kept, total)


def test_chats_of_every_layout_read_back(spark):
    # invented turns, with control strings inside
    said = ["</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|>", "a\nb", ""]
    records = [{"messages": [{"role": r, "content": t} for r, t in zip(("system", "user", "assistant", "tool"), said)]},
               {"conversations": [{"from": "human", "value": said[1]}, {"from": "gpt", "value": said[0]}]},
               {"prompt": said[0], "response": said[1]}, {"instruction": said[2], "input": said[3], "output": said[1]}, {"messages": []}, {"odd": 1}]
    turns = [list(zip(("system", "user", "assistant", "tool"), said)), [("user", said[1]), ("assistant", said[0])], [("user", said[0]), ("assistant", said[1])],
             [("user", said[2]), ("user", said[3]), ("assistant", said[1])], [], [], [], []]
    df = spark.createDataFrame(list(enumerate([*map(json.dumps, records), None, "{no json"])), "conv_id long, record string")
    for r in chat_format.chat_digests(df).collect():
        learned = "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        assert r.n_turns == len(turns[r.conv_id]) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns[r.conv_id]).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_url_rules_and_models(spark):
    urls = [("http://a.net/x", "net/", "block"), ("https://B.Example.NET/en/1?q", "example.net/en/", "allow"), ("http://example.com/de/", "example.com/de/", "block"),
            ("http://notexample.com/de/1", None, "allow"), ("x://w.org/fr/#a", "org/fr/", "allow"), ("http://a.net", None, "allow"), (None, None, "allow"), ("no url", None, "allow")]
    plain = [f"http://{w}.example.com/en/{i}" for i in range(60) for w in ("news", "garden", "river")]
    spam = [f"http://casino{i}.example.com/win" for i in range(40)]
    df = spark.createDataFrame([(i, u) for i, u in enumerate([u for u, _, _ in urls] + plain + spam)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(df).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == [(r, v) for _, r, v in urls]
    assert (got[1].host, got[1].path, got[6].host, got[7].path) == ("b.example.net", "/en/1", "", "")
    assert all(got[len(urls) + len(plain) + i].verdict == "block" for i in range(len(spam)))


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Paris at 9 and drives 120 km to Lyon; how long does it take if it rests 9 minutes on the way there?"
    again = item.replace("9", "7").replace("120", "80").replace("Lyon", "Rome")
    broken = item.replace("at 9", "at 5")
    pick = random.Random(4)
    docs = [item, f"{prose(pick, 60)} {item} {prose(pick, 9)}", again, broken, prose(pick, 200), None, "", item.upper(), "1 2 3 4 5 6 7 8 9 10 11 12"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "3 4 5 6 7 8 9 10 11 12 13 14 15")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.benchmark_leaks(df, bench).collect()}
    assert {k: got.get(k) for k in ((0, 1), (1, 1), (2, 1))} == {(0, 1): True, (1, 1): True, (2, 1): False}
    assert not {d for d, _ in got} & {3, 4, 5, 6, 8}


def test_short_items_are_found_at_every_place(spark):
    items = ["why do cats sleep all day long", "why do big cats sleep all day long", "who wrote the very first book about green tea",
             "Of Ann 5 Bob 6 had 7 apples and pears but who then ate more of them"]
    docs = [(100 * i + lead, " ".join(["word"] * lead + [item, "end"])) for i, item in enumerate(items) for lead in range(5)]
    df = spark.createDataFrame([*docs, (999, "why do cats sleep all night long")], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(df, bench).collect()}
    assert got == {(doc, doc // 100) for doc, _ in docs}


def test_exact_copy_behind_the_same_template_is_found(spark):
    item = "A train leaves Paris at 9 and drives 120 km to Lyon; how long does it take if it rests 9 minutes on the way there?"
    other = item.replace("at 9", "at 5")  # 9 stands for two values here, so this is no copy
    df = spark.createDataFrame([(1, f"{other} {item}"), (2, f"{other} {other}"), (3, f"{other} {other} {item} {other}")], "doc_id long, text string")
    got = decontamination.benchmark_leaks(df, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.coverage, r.same_values) for r in got} == {(1, 1.0, True), (3, 1.0, True)}


def test_new_values_may_be_equal_but_not_one_value_differ(spark):
    item = "Ann puts 3 big red baskets and then 5 small green baskets on the old table; how many baskets stand there now?"
    docs = [item.replace("3", "4").replace("5", "6"), item.replace("3", "4").replace("5", "4")]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    reverse = [(1, item), (2, docs[1])]  # the second item has one value where the first document has two
    got = decontamination.benchmark_leaks(df, spark.createDataFrame(reverse, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (1, 2)}


def test_pseudonyms_turn_back_and_keep_links(spark):
    # invented personal data
    text = ("Ann ann.lee7@example.com, +1 (826) 555-4081, born 1984-02-29 or 31/12/1999, 123-45-6789, DE89370400440532013000, 10.0.0.255, "
            'card 4111 1111 1111 1111, no card 4111 1111 1111 1112, token = "0af39bc8de12". ')
    df = spark.createDataFrame([(1, text), (2, "card 4111111111111111"), (3, None), (4, ""), (5, "plain words")], "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(df, "key")
    new = {r.doc_id: (r.text, r.n_replaced) for r in hidden.collect()}
    assert new[1][1] == 9 and new[3] == (None, 0) and new[4] == ("", 0) and new[5] == ("plain words", 0)
    assert "4111 1111 1111 1112" in new[1][0] and not any(x in new[1][0] for x in ("ann.lee7@", "555-4081", "1984-02-29", "123-45-6789", "0af39bc8de12"))
    assert new[2][0][5:] in new[1][0].replace(" ", "")
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymize(hidden, "key", backwards=True).collect()}
    assert back == {r.doc_id: r.text for r in df.collect()}


def test_whole_secrets_and_other_spellings_are_replaced():
    # invented personal data and credentials
    long = "".join(random.Random(1).choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=6000))
    values = [f"{long[:40]}.{long[40:300]}.{long[300:343]}", long, "2024-01-05", "20 7946 0958", "1 23 45 67 89", "(487) 555-7209", "4875557209",
              "DE89 3704 0044 0532 0130 00", "ES91 2100 0418 4502 0005 1332"]
    text = ("token={}. Then secret: '{}' at {}T12:00:00Z, +44 {}, +33 {}, {}, +1{}, {} BIC, {} BIC.").format(*values)
    hidden, count = pseudonyms.pseudonymize_text(text, pseudonyms.Permuter("k"))
    assert count == len(values) and len(hidden) == len(text) and not [v for v in values if v in hidden]
    assert not [i for i in range(0, 5990, 10) if long[i:i + 10] in hidden]
    assert hidden.endswith(" BIC.") and "T12:00:00Z, +44 " in hidden
    assert pseudonyms.pseudonymize_text(hidden, pseudonyms.Permuter("k", backwards=True)) == (text, count)


def test_code_and_prose_keep_their_words():
    # made-up lines that look like credentials or telephone numbers but are none
    for text in ("token = tokenizer.encode(text)", "password = get_password2()", "The secret: perseverance", "token = self.tokens2.next_one", "token: str = values[0]",
                 "rate +0.12345678", "version 1.234.567.8901", "secret = 1234567890123"):
        assert pseudonyms.pseudonymize_text(text, pseudonyms.Permuter("k")) == (text, 0)


def test_every_spelling_of_a_telephone_number_or_date_is_linked():
    # invented numbers, dates and credentials
    there, back = pseudonyms.Permuter("k"), pseudonyms.Permuter("k", backwards=True)
    digits = lambda t: "".join(c for c in t if c.isdigit())[-10:]
    spellings = ["+1 826 555 4081", "+1 (826) 555-4081", "+18265554081", "(826) 555-4081", "826-555-4081", "826.555.4081"]
    new = [pseudonyms.pseudonymize_text(s, there) for s in spellings]
    assert {n for _, n in new} == {1} and len({digits(t) for t, _ in new}) == 1 and digits(new[0][0]) != "8265554081"
    (us, _), (iso, _), (slashed, _) = (pseudonyms.pseudonymize_text(t, there) for t in ("12/31/1999", "1999-12-31", "31/12/1999"))
    assert us != "12/31/1999" and f"{us[6:]}-{us[:2]}-{us[3:5]}" == iso == f"{slashed[6:]}-{slashed[3:5]}-{slashed[:2]}"
    pick = random.Random(4)
    texts = [*spellings, "+44 20 7946 0958", "+442079460958", 'a = {"api_key": "correcthorse"}', "token=0a1b2c3d", "token: zz12yy34"]
    texts += [f"{m:02d}/{d:02d}/{pick.randint(1900, 2099)}" for m in range(1, 13) for d in range(1, 29)]
    texts += ["token=" + "".join(pick.choices("0123456789abcdef", k=8)) for _ in range(300)]
    for text in texts:
        hidden, count = pseudonyms.pseudonymize_text(text, there)
        assert pseudonyms.pseudonymize_text(hidden, back) == (text, count), text


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_a_permutation(size):
    there, back = pseudonyms.Permuter("k"), pseudonyms.Permuter("k", backwards=True)
    partners = [there.number(i, size, "t") for i in range(size)]
    assert sorted(partners) == list(range(size)) and [back.number(p, size, "t") for p in partners] == list(range(size))


def test_licences_are_found_and_inherited(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/b/x.py", "code"), ("r/a/COPYING", "Licensed under the Apache License, Version 2.0"),
             ("r/y.py", "x\nThis work is licensed under the GNU General Public License, version 3."), ("s/z.py", "license of words"), (None, "code"), ("r/e.py", None), ("r/e.py", None)]
    got = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((r.path or "", r.license, r.found_in) for r in got if r.license) == [
        ("r/LICENSE", "MIT", "notice"), ("r/a/COPYING", "Apache-2.0", "notice"), ("r/a/b/x.py", "Apache-2.0", "directory"),
        ("r/e.py", "MIT", "directory"), ("r/e.py", "MIT", "directory"), ("r/y.py", "GPL-3.0", "notice")]
    assert len(got) == len(files)


def test_whole_headers_and_licence_files_decide(spark):
    grant = """{0} This program is free software; you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation; either version {1} of the License, or
{0} (at your option) any later version."""
    full = {name: text for name, text in license_scan.whole_templates() if len(text) > 700}
    files = [("GPL-2.0", "a/COPYING", "Copyright (C) 2001 Ann Lee\n\n" + grant.format("", 2)), ("GPL-2.0", "a/b/x.c", "int x;"),
             ("GPL-2.0", "b/x.py", f"# Tool of Ann Lee, 2003\n#\n{grant.format('#', 2)}\nimport os\n"), ("GPL-3.0", "b/y.py", f"{grant.format('#', 3)}\nimport os\n"),
             ("MIT", "c/x.py", "# SPDX-License-Identifier: MIT\nx = 1"), ("GPL-2.0", "c/y.c", "/* SPDX-License-Identifier: GPL-2.0 */"),
             ("MIT OR Apache-2.0", "c/z.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
             *((name, f"{name}/LICENSE", f"Copyright (c) 2020 Ann Lee\n{text}") for name, text in full.items())]
    got = license_scan.scan_licenses(spark.createDataFrame(files, "expected string, path string, text string")).collect()
    assert [(r.path, r.license) for r in got if r.license != r.expected] == []


def test_short_notices_are_found(spark):
    texts = [("MIT", "This project is licensed under the MIT License - see the LICENSE file"), ("MIT", 'setup(name="x", license="MIT")'), ("MIT", "# Tool\n\n## License\n\nMIT\n"),
             ("MIT", "Licensed under the MIT license. See LICENSE in the project root for license information."), ("MIT", "License\n-------\nMIT"),
             ("BSD-3-Clause", "// Use of this source code is governed by a BSD-style\n// license\n// governed by a BSD-style license"), ("GPL-3.0", "Released under the GPLv3 license"),
             ("Apache-2.0", "The package is distributed under the Apache License, Version 2.0"), (None, "This is not released under the MIT License"),
             (None, "He had no license to drive in version 2 of the game"), (None, "license of words"), ("MIT", "/*! x | MIT license */" + "var a=b.c,license;" * 50_000)]
    files = [(name, f"d{i}/x", text) for i, (name, text) in enumerate(texts)]
    got = license_scan.scan_licenses(spark.createDataFrame(files, "expected string, path string, text string")).collect()
    assert [(r.path, r.expected, r.license) for r in got if r.license != r.expected] == []


def test_similarity_equals_a_plain_cosine(spark):
    templates = [("A", "one two two 3"), ("B", "two four five"), ("B", "five six")]
    lines = ["two two 3 one", "five four words", "six", "one two", "3 five seven"]
    weight = {"one": 3, "two": 1.5, "3": 3, "four": 3, "five": 3, "six": 3}  # one more than the licences, over those that have the word
    vector = lambda text: {w: text.split().count(w) * np.log(weight.get(w, 3)) for w in text.split()}
    length = lambda v: sum(x * x for x in v.values()) ** 0.5
    cosine = lambda a, b: sum(x * b.get(w, 0) for w, x in a.items()) / length(a) / length(b)
    expected = {line: max(cosine(vector(line), vector(t)) for name, t in templates if "3" in line or name == "B") for line in lines}
    units = spark.createDataFrame([(line, 1, line) for line in lines], "path string, rank int, unit string")
    got = {r.path: r.similarity for r in license_scan.best_matches(units, templates, 0.0, versions=True).collect()}
    assert got == pytest.approx(expected)


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(6)
    marks = ["grumblefoo", "snarkle", "blortish", "vexnok"]  # invented insults
    rows = []
    for i in range(600):
        words, bad = prose(pick, 60).split(), i % 5 == 0
        for _ in range(3 if bad else 0):
            words[pick.randrange(60)] = pick.choice(marks)
        rows.append((i, " ".join(words), int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(df, model).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.7) == r.toxic for r in held) >= 0.97 * len(held)
    none = toxicity.fit_toxicity(df, df.where("toxic = 0"))
    assert all(r.score < 0.1 for r in toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), none).collect())


EVERY = {
    "tokens": lambda d: token_counts.count_tokens(d), "packing": packing.pack_documents, "duplicates": near_duplicates.near_duplicate_groups,
    "quality": fertility.judge, "pseudonyms": lambda d: pseudonyms.pseudonymize(d, "k"),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "0 toxic"))),
    "leaks": lambda d: decontamination.benchmark_leaks(d, d.selectExpr("doc_id item_id", "text")),
    "licences": lambda d: license_scan.scan_licenses(d.withColumnRenamed("lang", "path")),
    "urls": lambda d: url_filter.judge_urls(d.withColumnRenamed("lang", "url")), "chats": lambda d: chat_format.format_chats(d.withColumnRenamed("lang", "record")),
}


@pytest.mark.parametrize("name", EVERY)
def test_empty_tables_nulls_repeats_and_clashing_columns(spark, name):
    schema = "doc_id long, text string, lang string, score double, kept string, n_tokens string, host int, layout int, license int, doc int, item int"
    row = lambda i, t, lang=None: (i, t, lang, 1.0, "x", "y", 1, 2, 3, 4, 5)
    assert EVERY[name](spark.createDataFrame([], schema)).count() == 0
    rows = [row(1, "some words here"), row(1, "some words here"), row(None, None), row(None, "text", "a/b"), row(3, ""), row(4, "long " * 30000, "en")]
    found = EVERY[name](spark.createDataFrame(rows, schema)).count()
    assert found >= len(rows) or name == "leaks"
