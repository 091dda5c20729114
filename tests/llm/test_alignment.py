"""Token alignment against a plain loop over the two tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from cairn.llm import alignment
from cairn.llm.token_counts import byte_letters

# made-up strings that tokenizers treat in special ways
PARTS = [" ", "  ", "\n", "the", "ing", "don't", "é", "日本", "😀", "<|endoftext|>", "</s>", "12", "...", "\0", " word", " other", "　", "a b"]


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Per document: tokens of both, groups, links, best links, sum of counts and the groups as text."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a_lib = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    links, groups = {}, {}
    for doc, text in texts.items():
        links[doc], groups[doc] = [], []
        if not text:
            continue
        a = [(i, bytes(letters[c] for c in a_lib.id_to_token(i))) for i in a_lib.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_lib.encode(text) for p in [b_lib.id_to_piece(i)]]
        if not (b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()):
            continue
        left, right, i, j, at_a, at_b = [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                left.append(a[i][0])
                at_a, i, new = at_a + len(a[i][1]), i + 1, "a"
            else:
                right.append(b[j][0])
                at_b, j, new = at_b + len(b[j][1]), j + 1, "b"
            if at_a == at_b:
                groups[doc].append((left, right))
                left, right = [], []
        begin = 0
        spans_b = []
        for number, token in b:
            spans_b.append((begin, begin + len(token), number))
            begin += len(token)
        begin = first = 0
        for number, token in a:
            end = begin + len(token)
            while spans_b[first][1] <= begin:
                first += 1
            k = first
            while k < len(spans_b) and spans_b[k][0] < end:
                links[doc].append((number, spans_b[k][2]))
                k += 1
            begin = end
    count = Counter(link for found in links.values() for link in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    text_of = lambda found: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
    return {doc: (sum(len(a) for a, _ in groups[doc]), sum(len(b) for _, b in groups[doc]), len(groups[doc]), len(links[doc]),
                  sum(count[x] == best[x[0]] for x in links[doc]), sum(count[x] for x in links[doc]), text_of(groups[doc])) for doc in texts}


def aligned(spark, texts: dict[int, str | None]) -> dict[int, tuple]:
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    done = alignment.weigh_links(alignment.align_tokens(df))
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in done.collect()}


def test_alignment_equals_a_plain_loop(spark):
    pick = random.Random(8)
    texts = {i: "".join(pick.choices(PARTS, k=pick.randint(0, 40))) for i in range(400)}
    texts |= {900: None, 901: "", 902: " ", 903: "a mark ▁ in it", 904: "".join(pick.choices(PARTS, k=30_000)), 905: "x" * 200_000}
    assert aligned(spark, texts) == plain_alignment(texts)


def test_byte_ranges_join_in_any_order(spark, monkeypatch):
    """Ranges of few bytes cut tokens and groups; joined by twos or eights they give the whole text's groups."""
    pick = random.Random(9)
    texts = {i: "".join(pick.choices(PARTS, k=60)) for i in range(30)}
    whole = plain_alignment(texts)
    aligner = alignment.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    import numpy as np
    for size in (3, 17):
        monkeypatch.setattr(alignment, "RANGE", size)
        for doc, text in texts.items():
            data, parts = np.frombuffer(f" {text}".encode(), np.uint8), []
            for start, end, low, high in alignment.byte_ranges(data):
                tokens = [t + low * alignment.IDS for t in aligner.tokens(data[low:high], np.array([0, high - low]))]
                begins = [t // alignment.IDS - side.sizes[t % alignment.IDS] for t, side in zip(tokens, (aligner.a, aligner.b))]
                tokens = tuple(t[(b >= start) & (b < end)] for t, b in zip(tokens, begins))
                columns = alignment.fragment_columns(aligner, tokens, tuple(np.array([0, len(t)]) for t in tokens),
                                                     np.array([0 if start == 0 else -1]), np.array([0]))
                parts.append({n: c.to_pylist()[0] for n, c in zip(alignment.FRAGMENT.names, columns)})
            join = lambda some: alignment.join_fragments(aligner, some)
            left, twos = join(parts), parts
            while len(twos) > 1:
                twos = [join(twos[i:i + 2]) for i in range(0, len(twos), 2)]
            assert left == join(twos) and left["groups"].rstrip(";") == whole[doc][-1]
            assert not any(left[s] for s in alignment.SIDES)


def test_alignment_of_an_empty_table(spark):
    assert aligned(spark, {1: "only one"}).keys() == {1}
    empty = spark.createDataFrame([], "doc_id long, text string, links string")
    assert alignment.weigh_links(alignment.align_tokens(empty)).count() == 0
