"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces of at most one sequence.  Pieces are
dealt by a keyed hash of their number into random groups of bounded size, and
the lengths of each group are packed on their own by first-fit decreasing: the largest piece goes
first, into the first sequence with room for it, which a tournament tree of free
room finds in logarithmic time.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import free_name, need, python_ready, stored
from cairn.llm.spans import SpanMemory, held, ranges, slices, utf8, word_spans
from cairn.llm.token_counts import byte_letters

SEQUENCE_TOKENS = 4096
#: Pieces in a packing group on average: enough of every size to fill the gaps,
#: few enough for a group to fit in a task many times over.
GROUP_PIECES = 2048


class RoomTree:
    """A tournament tree over bins: each node holds the most free room below it."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin that has room for it; return the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bin_, had = node - self.leaves, room[node]
        room[node] = had - size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_, had


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset in the bin; no item is larger than ``capacity``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = RoomTree(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], had = tree.take(int(sizes[i]))
        offsets[i] = capacity - had
    return bins, offsets


class WordTokenizer:
    """Token ids of texts from a lower-casing byte-pair tokenizer that drops white space.

    Such a tokenizer never joins text across white space, so the ids of a text are the
    ids of its words in order; words met before are not tokenized again.  New words are
    merged by ``tiktoken``, which is several times faster on single words: the mark that
    ends a word becomes a zero byte, whose merges come first as they do in the file.
    Words with a zero byte or with the start of a special token go to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, suffix = spec["pre_tokenizer"]["pretokenizers"][0], spec["model"]["end_of_word_suffix"]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not suffix:
            raise ValueError(f"{path} is not a lower-casing byte-pair tokenizer that drops white space")
        letters, ranks = byte_letters(), {}
        for token, number in spec["model"]["vocab"].items():
            stem = token.removesuffix(suffix)
            ranks[bytes(letters[c] for c in stem) + b"\0" * (stem != token)] = number
        self.merge = tiktoken.Encoding("words", pat_str="", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        self.special = min((t["content"].encode()[:2] for t in spec["added_tokens"]), default=b"\0")
        self.tokenizer = Tokenizer.from_file(path)
        self.memory = SpanMemory(lambda words: [self.word_ids(w) for w in words], np.uint32)

    def word_ids(self, word: bytes) -> list[int]:
        """The ids of one word, which holds no white space."""
        if b"\0" in word or self.special in word:
            return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        if word.isalpha():  # of bytes: ASCII letters only
            return self.merge(word.lower() + b"\0")
        text = word.decode()
        if any(unicodedata.category(c) == "Cn" for c in text):  # characters that the two Unicode versions may treat differently
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [i for part in self.parts(text) for i in self.merge(part.encode() + b"\0")]

    def ids(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and the number of ids of each text."""
        data, offsets = utf8(column)
        starts, ends = word_spans(data, offsets)
        words = np.diff(np.searchsorted(starts, offsets))
        begin, size = self.memory.look_up(data, starts, ends) if len(starts) else (np.zeros(0, np.int64),) * 2
        before = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(words)))]
        return np.insert(self.memory.values[ranges(begin, size)], before[1:], end_id), np.diff(before) + 1


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity`` ids.

    Returns ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (unsigned 32-bit little-endian ids).  ``end_id`` closes
    every document, so a NULL or empty text is one piece with that id alone.  Repeated
    rows and NULL keys are documents of their own.  Other columns are left out.
    ``tokenizer`` must drop white space; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    need(docs, key, text)
    python_ready(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(WordTokenizer, path)
        for batch in slices(batches, text):
            ids, totals = words.ids(batch.column(text), end_id)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            start = ranges(np.zeros(len(totals), np.int64), pieces) * capacity
            length = np.minimum(totals[row] - start, capacity)
            ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
            blob = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(totals[row]), blob], names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces are dealt into groups of about ``GROUP_PIECES`` by a hash of their numbers; a
    sequence holds pieces of one group and has no gaps.  Pieces that fill a sequence
    are packed like all others.  Ties in length go by key and start.  Pieces are stored once with a
    number each, so that only their lengths are packed and all else is joined back.
    """
    need(pieces, key, "start", "length")
    group, number = free_name(pieces, "packing_group"), free_name(pieces, "piece_number")
    numbered = stored(pieces.withColumn(number, F.monotonically_increasing_id()), "token_pieces")
    groups = max(1, -(-numbered.count() // GROUP_PIECES))

    def pack(keys: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([key, "start"], kind="stable", ignore_index=True)
        bins, offsets = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        return pd.DataFrame({number: frame[number], "sequence_id": (int(keys[0]) << 32) + bins, "offset": offsets})

    dealt = numbered.select(key, "start", "length", number, F.pmod(F.xxhash64(F.lit(seed), F.col(number)), F.lit(groups)).alias(group))
    places = dealt.groupBy(group).applyInPandas(pack, f"`{number}` long, sequence_id long, offset long")
    return numbered.join(places, number).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = SEQUENCE_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` ids.

    Returns one row per piece with its ids, sequence and offset; see :func:`token_pieces`
    and :func:`pack_pieces`.  An empty table gives an empty result.
    """
    return pack_pieces(token_pieces(docs, tokenizer, end_id, capacity, key, text), capacity, key)
