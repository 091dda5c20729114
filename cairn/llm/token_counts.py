"""Count the tokens of texts with a byte-pair tokenizer compiled to a finite-state transducer.

A byte-level byte-pair tokenizer first cuts a text into chunks (words with their
leading space, digit runs, punctuation, white space) and then merges the bytes of
each chunk.  :class:`MergeTransducer` reads a chunk byte by byte.  Every transition
carries the change of the token count, so the sum along the way is the number of
tokens.  Every chunk begins in the start state, whatever came before; so the state
maps of chunks are constant and compose by adding their counts, and one cumulative
sum over all chunks of a batch (a prefix scan) gives the count of every text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cairn.llm.frames import free_name, need, python_ready
from cairn.llm.spans import SpanMemory, held, slices, utf8

NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and its byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTransducer:
    """A deterministic transducer from bytes to changes of the token count.

    The tokens of a prefix of a chunk are fixed by its last token, and that token
    is the only one that fits behind the tokens before it.  A state therefore
    holds, for every place where a token still under way may have begun, the
    token that ends there and how many tokens stand up to there.  States are
    built when a text first reaches them and shared by all later texts.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], max_states: int = 250_000) -> None:
        self.max_states = max_states
        tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        number = {t: i for i, t in enumerate(tokens)}
        self.pairs = {(number[a], number[b]): i for i, (a, b) in enumerate(merges)}
        self.halves = {256 + i: (number[a], number[b]) for i, (a, b) in enumerate(merges)}
        self.edges: dict[int, int] = {}  # trie of all tokens: node * 256 + byte -> node
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = {0}
        nodes = 1
        for i, token in enumerate(tokens):
            node = 0
            for b in token:
                self.inner.add(node)
                key = node << 8 | b
                if key not in self.edges:
                    self.edges[key] = nodes
                    nodes += 1
                node = self.edges[key]
            self.token_at[node] = i
        self.fits_memory: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        start = ((0, -1, 0),)  # trie node reached, token that ends where it began, tokens up to there
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def outer_parts(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged, each with
        the merge that ended it."""
        parts = [(token, NEVER)]
        while token >= 256:
            merge = token - 256
            token = self.halves[token][side]
            parts.append((token, merge))
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes first."""
        known = self.fits_memory.get((left, right))
        if known is None:
            known = not any(
                (merge := self.pairs.get((a, b))) is not None and merge < a_end and merge <= b_end
                for a, a_end in self.outer_parts(left, 1) for b, b_end in self.outer_parts(right, 0))
            if len(self.fits_memory) > 4 * self.max_states:
                self.fits_memory.clear()
            self.fits_memory[left, right] = known
        return known

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change of the token count; builds the state if it is new."""
        grown = [(node, last, count) for place, last, count in self.states[state]
                 if (node := self.edges.get(place << 8 | byte)) is not None]
        token, change = next((self.token_at[node], count + 1) for node, last, count in grown
                             if node in self.token_at and (last < 0 or self.fits(last, self.token_at[node])))
        after = ((0, token, 0), *((node, last, count - change) for node, last, count in grown if node in self.inner))
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, chunk: bytes) -> int:
        """The number of tokens of one chunk."""
        if len(self.states) > self.max_states:
            self.forget()
        moves, state, total = self.moves, 0, 0
        for byte in chunk:
            state, change = moves.get(state << 8 | byte) or self.move(state, byte)
            total += change
        return total


SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that form a chunk of their own after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def character_kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for c in range(0x110000):
        main = unicodedata.category(chr(c))[0]
        if main in "LN":
            kinds[c] = LETTER if main == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def chunk_starts(data: np.ndarray, cuts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte positions where chunks start.  ``cuts`` are the starts of the (non-empty) texts.

    A chunk is a run of letters, numbers or other characters with one space before it,
    a contraction such as ``'s``, or white space up to the last one before a run.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[lead].astype(np.int32)
    wide = np.flatnonzero(code >= 0x80)
    if len(wide):
        at, first = lead[wide], code[wide]
        more = [data[np.minimum(at + k, len(data) - 1)].astype(np.int32) & 0x3F for k in (1, 2, 3)]
        code[wide] = np.where(first < 0xE0, (first & 0x1F) << 6 | more[0],
                              np.where(first < 0xF0, (first & 0x0F) << 12 | more[0] << 6 | more[1],
                                       (first & 0x07) << 18 | more[0] << 12 | more[1] << 6 | more[2]))
    kind = kinds[code]
    n = len(lead)
    begins = np.zeros(n + 1, dtype=bool)
    begins[np.searchsorted(lead, cuts)] = True
    begins[n] = True
    new_text = begins[:-1]
    run = new_text.copy()
    run[1:] |= kind[1:] != kind[:-1]
    start = run.copy()
    before = np.concatenate(([0], code[:-1]))
    start &= ~((kind != SPACE) & ~new_text & (before == 32))  # a run takes the space before it
    last_white = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~new_text[1:]
    start[:-1] |= last_white
    quote = np.flatnonzero((code == 39) & start)
    if len(quote):
        text_end = np.flatnonzero(begins)
        left = text_end[np.searchsorted(text_end, quote, side="right")] - quote
        one = code[np.minimum(quote + 1, n - 1)]
        two = code[np.minimum(quote + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & (left > 1)
        long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in LONG_ENDINGS], axis=0) & (left > 2)
        for which, size in ((short, 2), (long & ~short, 3)):
            at = quote[which]
            start[at + 1] = False
            next_one = at + size
            next_one = next_one[(next_one < n)]
            next_one = next_one[kind[next_one] == LETTER]
            start[next_one] = True
    return lead[start]


class TokenCounter:
    """Counts tokens as the tokenizer file ``path`` does, without special tokens at the ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or steps.get("type") != "ByteLevel" or steps["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]
        self.transducer = MergeTransducer(merges)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.kinds = character_kinds()
        self.memory = SpanMemory(lambda chunks: [(self.transducer.count(c),) for c in chunks], np.int32)

    def special_spans(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens stand in the bytes, in order and without overlap."""
        text, spans = data.tobytes(), []
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                spans.append((at, at + len(token)))
                at = text.find(token, at + len(token))
        return sorted(spans)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of each text."""
        data, offsets = utf8(column)
        special = [(a, b) for a, b in self.special_spans(data)
                   if offsets[np.searchsorted(offsets, a, side="right")] >= b]
        cuts = np.unique(np.concatenate((offsets[:-1], np.array(special, np.int64).reshape(-1))))
        starts = chunk_starts(data, cuts[cuts < len(data)], self.kinds)
        if special:
            at = np.array(special)
            inside = np.searchsorted(at[:, 0], starts, side="right") - 1
            starts = starts[(inside < 0) | (starts >= at[inside, 1]) | (starts == at[inside, 0])]
        ends = np.append(starts[1:], len(data))
        tokens = np.zeros(0, np.int64)
        if len(starts):
            place, _ = self.memory.look_up(data, starts, ends)
            tokens = self.memory.values[place].astype(np.int64)
            if special:
                tokens[np.searchsorted(starts, at[:, 0])] = 1
        scan = np.concatenate(([0], np.cumsum(tokens)))
        upto = scan[np.searchsorted(starts, offsets)]
        return np.diff(offsets), np.diff(upto)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 n_bytes: str = "n_bytes", n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` without its text, with the UTF-8 bytes and tokens of every whole text.

    ``tokenizer`` is the path of a byte-level byte-pair tokenizer file that every
    executor can read; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  A NULL
    or empty text has no bytes and no tokens.  Rows are neither dropped nor merged, so
    repeated rows and NULL keys stay.  A special token's string inside a text counts as
    that token.  Columns already named like the new ones are replaced.
    """
    need(docs, text)
    python_ready(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), n_bytes.lower(), n_tokens.lower()}]
    body = free_name(docs.select(*kept), "text")
    source = docs.select(*(docs[f"`{c}`"] for c in kept), docs[f"`{text}`"].alias(body))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(n_bytes, T.LongType()), T.StructField(n_tokens, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(TokenCounter, path)
        for batch in slices(batches, body):
            size, tokens = counter.counts(batch.column(body))
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size), pa.array(tokens)], names=[*kept, n_bytes, n_tokens])

    return source.mapInArrow(count, schema)
