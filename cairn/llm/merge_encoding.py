"""Encode texts with merge-type piece vocabularies, and decode them again.

A text starts as single characters.  An agenda holds every pair of neighbouring symbols
that form a piece, the best score first and the leftmost of equal ones; the first pair
is merged and its new neighbours join the agenda, until it is empty.  Pieces hold white
space at their start only, so words are merged apart and each distinct word once: short
ones together, with one row of an array as the agenda of each, long ones with a heap.  The
``sentencepiece`` library encodes the same Arrow batches to check the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, with_fields
from cairn.llm.spans import SpanMemory, held, ranges, slices, utf8

#: The character that stands for a space in pieces.
SPACE_MARK = "▁"
#: Words of up to so many characters are merged together.
SHORT = 16
#: The rank of two symbols that form no piece.
APART = np.iinfo(np.int32).max


class MergeEncoder:
    """Piece ids of texts for the model file ``path``, as the library gives them without begin and end ids."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as layout

        spec = layout.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        rules, kinds = spec.normalizer_spec, layout.ModelProto.SentencePiece
        plain = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        if (spec.trainer_spec.model_type != layout.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in plain)
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)):
            raise ValueError(f"{path} is not a merge-type model with byte fallback that leaves texts as they are")
        self.ids, self.scores = plain, {p: -spec.pieces[i].score for p, i in plain.items()}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE]
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE_MARK, " ").encode()) for p in spec.pieces])
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.memory = SpanMemory(self.merge_words, np.int32)
        # short words: single characters and pairs of pieces as numbers, ranked by score
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[[ord(p) for p in plain if len(p) == 1]] = [i for p, i in plain.items() if len(p) == 1]
        self.letters[32] = plain[SPACE_MARK]
        self.alone = np.concatenate((self.letters[:128] < 0, np.zeros(128, bool)))  # bytes that never merge, such as line feeds
        rank = {score: r for r, score in enumerate(sorted(set(self.scores.values())))}
        pairs = sorted((plain[p[:k]] << 32 | plain[p[k:]], rank[self.scores[p]], i)
                       for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain)
        self.pairs, self.ranks, self.merged = (np.array(x) for x in zip(*pairs))

    def merge(self, word: str) -> list[int]:
        """The ids of one word with the spaces before it."""
        symbols = list(word.replace(" ", SPACE_MARK))
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if pair in self.scores:
                heappush(agenda, (self.scores[pair], left, right, pair))

        for left in range(len(symbols) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two was merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            after[left], after[right] = after[right], -2
            if after[left] >= 0:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        out: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            out += [self.byte_ids[b] for b in symbol.encode()] if known is None else [known]
        return out

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each two neighbours are merged."""
        key = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.ranks[at], APART).astype(np.int32)

    def merge_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word; :meth:`merge` for words that are long or have characters without a piece."""
        letters = self.letters[np.frombuffer(b"".join(words).decode().encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        short = np.flatnonzero((lengths <= SHORT) & (np.minimum.reduceat(letters, begins) >= 0))
        symbols = np.full((len(short), SHORT + 1), -1, np.int32)
        symbols[np.repeat(np.arange(len(short)), lengths[short]), ranges(np.zeros(len(short), np.int64), lengths[short])] = \
            letters[ranges(begins[short], lengths[short])]
        agenda = np.full(symbols.shape, APART, np.int32)
        agenda[:, :-1] = self.pair_ranks(symbols[:, :-1], symbols[:, 1:])
        done, rows, columns = symbols.copy(), np.arange(len(short)), np.arange(SHORT + 1)
        while len(rows):
            at, every = agenda.argmin(axis=1), np.arange(len(rows))  # the leftmost of the best
            more = agenda[every, at] < APART
            done[rows[~more]] = symbols[~more]
            rows, symbols, agenda, at, every = rows[more], symbols[more], agenda[more], at[more], every[:int(more.sum())]
            key = symbols[every, at].astype(np.int64) << 32 | symbols[every, at + 1]
            symbols[every, at] = self.merged[np.searchsorted(self.pairs, key)]
            source = np.minimum(columns + (columns > at[:, None]), SHORT)  # what stands behind the merged pair moves up
            symbols = np.take_along_axis(symbols, source, axis=1)
            symbols[:, -1] = -1
            agenda = np.take_along_axis(agenda, source, axis=1)
            agenda[every, at] = self.pair_ranks(symbols[every, at], symbols[every, np.minimum(at + 1, SHORT)])
            inner = at > 0
            agenda[every[inner], at[inner] - 1] = self.pair_ranks(symbols[every[inner], at[inner] - 1], symbols[every[inner], at[inner]])
        out: list = [None] * len(words)
        for i, row, size in zip(short.tolist(), done.tolist(), (done >= 0).sum(axis=1).tolist()):
            out[i] = row[:size]
        return [self.merge(w.decode()) if ids is None else ids for w, ids in zip(words, out)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text.

        Every text that is not empty gets a space in front.
        """
        texts = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE_MARK, " ")
        space, none = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        return self.encode_bytes(*utf8(texts))

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode` for texts given by their bytes, to which nothing is added."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        alone = self.alone[data]
        first |= alone
        first[1:] |= alone[:-1]
        first[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(first)
        begin, size = self.memory.look_up(data, starts, np.append(starts[1:], len(data)))
        upto = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(starts, offsets)]
        return self.memory.values[ranges(begin, size)], np.diff(upto)


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids``, ``decoded`` and ``library_agrees`` for every whole text.

    ``ids`` has no begin and end ids, ``decoded`` is the text that the library makes of them,
    and ``library_agrees`` tells whether it encodes the text to the same ids.  A NULL or empty
    text has no ids and an empty ``decoded``.  Rows are neither dropped nor merged; columns
    named like the new ones are replaced.  ``model`` is a merge-type ``sentencepiece`` file that
    every executor can read; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    need(docs, text)
    python_ready(docs.sparkSession)
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = with_fields(docs.drop(text), ids=T.ArrayType(T.IntegerType()), decoded=T.StringType(), library_agrees=T.BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(MergeEncoder, path)
        for batch in slices(batches, text):
            ids, counts = encoder.encode(batch.column(text))
            ends = np.concatenate(([0], np.cumsum(counts)))
            mine = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
            checked = encoder.library.encode([t or "" for t in batch.column(text).to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in schema.names[:-3]), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                 pa.array([encoder.library.decode(i) for i in mine], pa.string()), pa.array([a == b for a, b in zip(mine, checked)])],
                names=schema.names)

    return docs.mapInArrow(run, schema)
