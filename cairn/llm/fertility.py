"""Quality rules from how well public tokenizer vocabularies fit a text.

Normal prose in a language takes a typical number of characters per token, few
byte-fallback tokens and a typical variety of tokens.  Noise, shouting, repeated
words and broken encodings fall outside.  Vocabularies differ in what they take for
usual, so several are asked.  The measures of every document are compared with bands
fitted on all documents of its language.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, stored, with_fields
from cairn.llm.packing import WordTokenizer
from cairn.llm.spans import WHITE, SpanMemory, held, ranges, slices, utf8, window_hashes, word_spans, span_hashes
from cairn.llm.token_counts import byte_letters

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Columns with the counts of the base rules.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The vocabularies asked by default, files in ``$TOKENIZER_DIR``: with byte fallback, in lower case, and for many languages.
VOCABULARIES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken")
#: The smallest distance from the quartiles to the ends of the band of each measure, where documents hardly differ.
SLACK = {"chars_per_token": 0.05, "fallback_share": 0.02, "token_entropy": 0.05}


def measure_names(vocabularies: int) -> dict[str, float]:
    """The columns with the measures of so many vocabularies, and the slack of each; those of the second end in ``_2``."""
    return {name + f"_{v + 1}" * (v > 0): slack for v in range(vocabularies) for name, slack in SLACK.items()}


#: Columns with the tokenizer measures, each held against a band.
MEASURES = tuple(measure_names(len(VOCABULARIES)))

#: A text with fewer words fails; so does one where over half of the words lie in repeated windows.
LEAST_WORDS = 50
WINDOW = 3
#: How many interquartile ranges beyond the quartiles a band reaches.
REACH = 3.0
#: Splits text for rank files, which do not hold their pattern.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ids of one vocabulary lie below this number.
IDS = 1 << 20


Encode = Callable[[list[bytes]], list]


def is_part(token: bytes) -> bool:
    """Whether a token is a piece of a character."""
    try:
        return not token.decode()
    except UnicodeDecodeError:
        return True


def piece_vocabulary(path: str) -> tuple[Encode, list[bool]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda words: model.encode([w.decode() for w in words], num_threads=1), [model.is_byte(i) for i in range(model.get_piece_size())]


def word_vocabulary(path: str) -> tuple[Encode, list[bool]]:
    words, letters = WordTokenizer(path), byte_letters()
    tokens = sorted(words.tokenizer.get_vocab().items(), key=lambda t: t[1])
    parts = [is_part(bytes(letters[c] for c in token.removesuffix("</w>"))) for token, _ in tokens]
    return lambda spans: [words.word_ids(w) for w in spans], parts


def rank_vocabulary(path: str) -> tuple[Encode, list[bool]]:
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("words", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda words: [encoding.encode_ordinary(f" {w.decode()}") for w in words], [is_part(t) for t in sorted(ranks, key=ranks.get)]


LOADERS = {".model": piece_vocabulary, ".json": word_vocabulary, ".tiktoken": rank_vocabulary}


class Vocabularies:
    """Token ids of single words under several vocabularies; words met before are remembered.

    The ids of a word under all vocabularies stand in one list, those of the second from ``IDS`` on.
    """

    def __init__(self, paths: Sequence[str]) -> None:
        loaded = [LOADERS[os.path.splitext(path)[1]](path) for path in paths]
        self.is_part = [np.array(parts) for _, parts in loaded]
        self.encoders = [encode for encode, _ in loaded]
        self.memory = SpanMemory(self.encode, np.int32)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        every = [encode(words) for encode in self.encoders]
        return [[v * IDS + i for v, ids in enumerate(lists) for i in ids] for lists in zip(*every)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def repeated_words(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """How many words of each text lie in a window of ``width`` words that the text has twice or more."""
    windows, per_text = window_hashes(hashes, counts, width)
    text = np.repeat(np.arange(len(counts)), per_text)
    _, back, seen = np.unique(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    again = (seen[back.reshape(-1)] > 1) & (counts[text] >= width)
    start = ranges((np.cumsum(counts) - counts), per_text)[again]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(width):
        covered[start + k] = True
    return sums(covered, np.concatenate(([0], np.cumsum(counts))))


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def entropy(tokens: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Entropy of the tokens of each text, as a share of the most that so many tokens can have."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    kinds, seen = np.unique(text << 20 | tokens, return_counts=True)
    inner = np.bincount(kinds >> 20, seen * np.log2(seen), len(per_text))
    size = np.maximum(per_text, 2)
    return np.where(per_text > 1, 1 - inner / (size * np.log2(size)), 1.0)


def measure(docs: DataFrame, vocabularies: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the base counts and the measures of every whole text under each vocabulary added.

    ``vocabularies`` are files that every executor can read: sentencepiece models (``.model``),
    lower-casing tokenizers that drop white space (``.json``) or rank files (``.tiktoken``); by
    default ``VOCABULARIES`` in ``$TOKENIZER_DIR``.  ``fallback_share`` counts tokens that are only a
    piece of a character.  A NULL text has no words; a text without words gets measures of 0, 0
    and 1.  Columns named like the new ones are replaced.
    """
    need(docs, text)
    python_ready(docs.sparkSession)
    paths = tuple(vocabularies or (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES))
    measures = measure_names(len(paths))
    schema = with_fields(docs, **{n: T.LongType() for n in COUNTS}, **{n: T.DoubleType() for n in measures})
    kept = schema.names[:-len(COUNTS) - len(measures)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(Vocabularies, paths)
        for batch in slices(batches, text):
            column = batch.column(text)
            data, offsets = utf8(column)
            starts, ends = word_spans(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            n_words = np.diff(bounds)
            chars = sums(((data & 0xC0) != 0x80) & ~WHITE[data], offsets)
            if len(starts):
                repeats = repeated_words(span_hashes(data, starts, ends), n_words, WINDOW)
                begin, size = words.memory.look_up(data, starts, ends)
            else:
                repeats, begin, size = np.zeros(len(n_words), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            tokens = words.memory.values[ranges(begin, size)].astype(np.int64)
            token_bounds = np.concatenate(([0], np.cumsum(size)))[bounds]
            values = [n_words, chars, sums(SYMBOLS[data], offsets), np.array([repeated_lines(t) for t in column.to_pylist()], np.int64), repeats]
            for v, parts in enumerate(words.is_part):
                mine = tokens // IDS == v
                ids, per_text = tokens[mine] % IDS, sums(mine, token_bounds)
                fallback = sums(parts[ids], np.concatenate(([0], np.cumsum(per_text))))
                some = np.maximum(per_text, 1)
                values += [chars / some, fallback / some, entropy(ids, per_text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *map(pa.array, values)], names=schema.names)

    return docs.mapInArrow(run, schema)


def fit_bands(measured: DataFrame, measures: dict[str, float], group: str = "lang", reach: float = REACH) -> DataFrame:
    """The band of every measure for each language, from all its documents that pass the base rules.

    Quartiles are exact over values rounded to three places, so they are the same in every run
    and need one counter for each distinct rounded value, however many documents there are.
    """
    quartiles = [F.percentile(F.round(m, 3), [0.25, 0.75]).alias(m) for m in measures]
    table = measured.where(~base_failed()).groupBy(group).agg(*quartiles)
    ends = []
    for m, slack in measures.items():
        low, high = F.col(m)[0], F.col(m)[1]
        wide = F.greatest(F.lit(reach) * (high - low), F.lit(slack))
        ends += [(low - wide).alias(f"{m}_from"), (high + wide).alias(f"{m}_to")]
    return table.select(F.col(group).alias("band_group"), *ends)


def base_failed() -> F.Column:
    """Too few words, or over half of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, vocabularies: Sequence[str] | None = None, text: str = "text", group: str = "lang") -> DataFrame:
    """``docs`` with counts, measures, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and its measures under every vocabulary lie
    in the bands of its language.  A NULL language is a language of its own.  Measured rows are stored once
    in the shared checkpoint folder, since bands and verdicts both read them; every input
    row, repeated ones included, gives one row.
    """
    need(docs, text, group)
    measured = stored(measure(docs, vocabularies, text), "fertility")
    measures = measure_names(len(vocabularies or VOCABULARIES))
    bands = fit_bands(measured, measures, group)  # one row per language
    inside = F.lit(True)
    for m in measures:
        inside = inside & F.coalesce(F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to")), F.lit(True))
    judged = measured.join(bands, F.col(group).eqNullSafe(F.col("band_group")), "left")
    return judged.select(*measured.columns, base_failed().alias("base_failed"), (~base_failed() & inside).alias("kept"))
