"""Align the tokens of two tokenizers byte by byte, and weigh every link by how common it is.

A text is cut into groups wherever a token of both tokenizers ends.  What a byte range of a
text yields is a fragment: tokens before the first such place (its open head), closed groups,
and tokens after the last one (its open tail).  Two neighbouring fragments join to one by
grouping the tail of the first with the head of the second; the order of joining does not
matter.  So the byte ranges of a very long document are aligned in different tasks, and a
tree of joins puts them together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, stored
from cairn.llm.merge_encoding import SPACE_MARK, MergeEncoder
from cairn.llm.spans import SpanMemory, held, ranges, slices, utf8
from cairn.llm.token_counts import byte_letters, character_kinds, chunk_starts

#: Bytes of a text in one fragment.
RANGE = 1 << 16
#: Fragments joined at a time.
FAN = 8
#: Token ids lie below this number.
IDS = 1 << 20

SIDES = ("head_a", "head_b", "tail_a", "tail_b")
LONGS = T.ArrayType(T.LongType())
#: Open tokens are written as ``end * IDS + id``, with the end as a byte position in the document.
FRAGMENT = T.StructType([
    *(T.StructField(n, LONGS) for n in SIDES), T.StructField("broken", T.BooleanType()), T.StructField("groups", T.StringType()),
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
    T.StructField("links", LONGS), T.StructField("times", LONGS)])


class ByteEncoder:
    """Ids of texts from a byte-level tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        tokens = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.sizes[list(tokens.values())] = [len(t) for t in tokens]
        merge = tiktoken.Encoding("chunks", pat_str="", mergeable_ranks=tokens, special_tokens={})._core_bpe.encode_single_piece
        self.memory = SpanMemory(lambda chunks: [merge(c) for c in chunks], np.int32)
        self.kinds = character_kinds()

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The ids of all texts, one after the other."""
        if not len(data):
            return np.zeros(0, np.int32)
        starts = chunk_starts(data, np.unique(offsets[offsets < len(data)]), self.kinds)
        begin, size = self.memory.look_up(data, starts, np.append(starts[1:], len(data)))
        return self.memory.values[ranges(begin, size)]


class Aligner:
    """Both tokenizers, and the text of every id with each mark that can follow it."""

    def __init__(self, first: str, second: str) -> None:
        self.a, self.b = ByteEncoder(first), MergeEncoder(second)
        a, b = len(self.a.sizes), len(self.b.sizes)
        self.words = np.array([f"{i}{mark}" for n, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(n)], dtype=object)
        self.shift = np.array([0, a, 2 * a, 2 * a + b])

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of both tokenizers over all bytes, as ``end * IDS + id``."""
        out = []
        for ids, sizes in ((self.a.encode_bytes(data, offsets), self.a.sizes), (self.b.encode_bytes(data, offsets)[0], self.b.sizes)):
            out.append(np.cumsum(sizes[ids]) * IDS + ids)
        return out[0], out[1]

    def group(self, a: np.ndarray, b: np.ndarray, zones: np.ndarray) -> dict[str, list]:
        """Groups and links of closed zones: stretches of tokens that end together.

        ``zones`` has the end of every zone; a zone without tokens repeats the end before it.
        """
        end_a, end_b = a // IDS, b // IDS
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        of_a, of_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        last_a, last_b = end_a == shared[of_a], end_b == shared[of_b]
        text = np.empty(len(a) + len(b), dtype=object)
        text[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = self.words[a % IDS + self.shift[last_a.astype(int)]]
        text[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = self.words[b % IDS + self.shift[2 + last_b]]
        # two tokens overlap once, between two neighbouring ends of either tokenizer
        ends = np.union1d(end_a, end_b)
        pair = (a[np.searchsorted(end_a, ends)] % IDS) * IDS + b[np.searchsorted(end_b, ends)] % IDS
        kinds, code = np.unique(pair, return_inverse=True)
        zone = np.searchsorted(zones, ends)
        both, times = np.unique(zone * max(1, len(kinds)) + code.reshape(-1), return_counts=True)
        upto = [np.concatenate(([0], np.searchsorted(x, zones, side="right"))) for x in (end_a, end_b, shared)]
        cuts = np.searchsorted(both, np.arange(len(zones) + 1) * max(1, len(kinds)))
        at = upto[0] + upto[1]
        return {"groups": ["".join(text[i:j].tolist()) for i, j in zip(at[:-1], at[1:])], "n_a": np.diff(upto[0]), "n_b": np.diff(upto[1]),
                "n_groups": np.diff(upto[2]), "links": lists(kinds[both % max(1, len(kinds))], cuts), "times": lists(times, cuts)}


def lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.astype(np.int64)))


def fragment_columns(aligner: Aligner, tokens: tuple[np.ndarray, np.ndarray], bounds: tuple[np.ndarray, np.ndarray],
                     from_start: np.ndarray, base: np.ndarray) -> list[pa.Array]:
    """The fragment of every row, in the order of ``FRAGMENT``.

    The tokens of row i lie between two neighbouring ``bounds``; ends grow over all rows.
    ``from_start`` holds the place where a row's first group begins, or -1 if it began earlier.
    ``base`` is taken from the ends of open tokens, to count them from the start of a document.
    """
    rows = len(from_start)
    shared = np.intersect1d(tokens[0] // IDS, tokens[1] // IDS, assume_unique=True)
    row_of = np.repeat(np.arange(rows), np.diff(bounds[0]))[np.searchsorted(tokens[0] // IDS, shared)]
    low, high = np.searchsorted(row_of, np.arange(rows)), np.searchsorted(row_of, np.arange(rows), side="right")
    some = low < high
    padded = np.append(shared, -1)
    broken = some | (from_start >= 0)
    first = np.where(from_start >= 0, from_start, padded[low])
    last = np.where(some, padded[high - 1], first)
    open_parts, closed = {}, []
    for name, t, bound in zip("ab", tokens, bounds):
        end, row = t // IDS, np.repeat(np.arange(rows), np.diff(bound))
        head = ~broken[row] | (end <= first[row])
        tail = broken[row] & (end > last[row])
        closed.append(t[~head & ~tail])
        moved = t - base[row] * IDS
        for side, mask in (("head", head), ("tail", tail)):
            open_parts[f"{side}_{name}"] = lists(moved[mask], np.concatenate(([0], np.cumsum(mask)))[bound])
    done = aligner.group(*closed, np.maximum.accumulate(np.where(broken, last, 0)))
    return [*(open_parts[n] for n in SIDES), pa.array(broken), *(done[n] if isinstance(done[n], pa.Array) else pa.array(done[n]) for n in FRAGMENT.names[5:])]


def join_fragments(aligner: Aligner, parts: list[dict]) -> dict:
    """One fragment from neighbouring ones, in order; joining in steps gives the same."""
    total = parts[0]
    for part in parts[1:]:
        # what is open between the two; it begins where a group ended unless nothing was closed so far
        side, start = ("tail", 0) if total["broken"] else ("head", -1)
        a, b = (np.array(total[f"{side}_{s}"] + part[f"head_{s}"], np.int64) for s in "ab")
        seam = fragment_columns(aligner, (a, b), (np.array([0, len(a)]), np.array([0, len(b)])), np.array([start]), np.array([0]))
        seam = {n: c.to_pylist()[0] for n, c in zip(FRAGMENT.names, seam)}
        joined = {n: total[n] + seam[n] + part[n] for n in FRAGMENT.names[5:]} | {"broken": seam["broken"]}
        for s in "ab":
            joined[f"head_{s}"] = (total if total["broken"] else seam)[f"head_{s}"]
            joined[f"tail_{s}"] = (part if part["broken"] else seam)[f"tail_{s}"]
        total = joined
    links, code = np.unique(np.array(total["links"], np.int64), return_inverse=True)
    times = np.bincount(code.reshape(-1), np.array(total["times"], np.int64), len(links)).astype(np.int64)
    return total | {"links": links.tolist(), "times": times.tolist()}


#: Bytes after which a space or line feed starts a new token in both tokenizers: all but white space and the last bytes of wide white space.
CLOSING = np.ones(256, dtype=bool)
CLOSING[[*range(33), 127, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def byte_ranges(data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Cut a text into ranges of about ``RANGE`` bytes, each with a stretch around it that can be tokenized alone.

    Yields the start and end of the range, then those of the stretch.  Tokens may cross the ends of
    a range.  Where a text has no safe place for long, its range is longer.
    """
    white = (data[1:] == 32) | (data[1:] == 10)
    safe = np.concatenate(([0], np.flatnonzero(white & CLOSING[data[:-1]]) + 1, [len(data)]))
    cuts = np.arange(RANGE, len(data), RANGE)
    _, first = np.unique(np.searchsorted(safe, cuts), return_index=True)
    cuts = [0, *cuts[first].tolist(), len(data)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield start, end, int(safe[np.searchsorted(safe, start, side="right") - 1]), int(safe[np.searchsorted(safe, end)])


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the aligned tokens of a byte-level tokenizer (A) and a merge-type piece model (B).

    Both read the text with a space in front, and strings of special tokens in it are ordinary text.
    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids such as
    ``a1,a2|b1;a3|b2,b3``), and for :func:`weigh_links` the distinct ``links``, how many ``times``
    each occurs, and the ``batch`` of documents that were aligned together.  NULL and empty texts, and
    texts with the piece model's own mark for a space, whose bytes it does not give back, have no tokens.  Repeated
    rows and NULL keys are documents of their own; other columns are left out.  By default the
    files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    need(docs, key, text)
    python_ready(docs.sparkSession)
    paths = [given or os.path.join(os.environ["TOKENIZER_DIR"], name) for given, name in ((first, "byte_bpe_50k.json"), (second, "piece_bpe_32k.model"))]
    body = F.when((F.length(text) > 0) & ~F.contains(text, F.lit(SPACE_MARK)), F.concat(F.lit(" "), text)).otherwise("")
    source = docs.select(F.col(key).alias("key"), body.alias("text"))
    long = F.octet_length("text") > RANGE
    number = F.lit(0).cast("long")
    whole = source.where(~long).select("key", number.alias("doc"), number.alias("part"), number.alias("skip"),
                                       F.octet_length("text").cast("long").alias("take"), number.alias("at"), "text")
    names = whole.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", 1):
            data, _ = utf8(batch.column("text"))
            for part, (start, end, low, high) in enumerate(byte_ranges(data)):
                values = [doc, part, start - low, end - start, low, data[low:high].tobytes().decode()]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([v]) for v in values)], names=names)
            doc += 1

    ranges_ = stored(source.where(long).mapInArrow(cut, whole.schema), "byte_ranges")
    schema = T.StructType([whole.schema["key"], T.StructField("doc", T.LongType()), T.StructField("part", T.LongType()),
                           T.StructField("batch", T.LongType()), *FRAGMENT.fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = held(Aligner, *paths), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            part, skip, take, at = (batch.column(n).to_numpy() for n in ("part", "skip", "take", "at"))
            data, offsets = utf8(batch.column("text"))
            tokens, bounds = [], []
            for t, sizes in zip(aligner.tokens(data, offsets), (aligner.a.sizes, aligner.b.sizes)):
                start = t // IDS - sizes[t % IDS]
                row = np.searchsorted(offsets, start, side="right") - 1
                inside = start - offsets[row] - skip[row]
                mine = (inside >= 0) & (inside < take[row])
                tokens.append(t[mine])
                bounds.append(np.searchsorted(row[mine], np.arange(len(part) + 1)))
            columns = fragment_columns(aligner, tuple(tokens), tuple(bounds), np.where(part == 0, offsets[:-1], -1), offsets[:-1] - at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc"), batch.column("part"), pa.array(np.full(len(part), number)), *columns], names=schema.names)
            number += 1

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        one = rows[0] | join_fragments(held(Aligner, *paths), rows) | {"part": rows[0]["part"] // FAN}
        return pa.Table.from_pylist([one], schema=table.schema)

    parts = ranges_.repartition("doc", "part").mapInArrow(align, schema)
    most = ranges_.agg(F.max("part")).first()[0] or 0
    while most:
        parts = parts.groupBy("doc", F.expr(f"part div {FAN}").alias("joined")).applyInArrow(join, schema)
        most //= FAN
    done = whole.mapInArrow(align, schema).unionByName(parts.withColumn("batch", -1 - F.col("doc")))
    links = F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y)
    return done.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", links.alias("n_links"), F.rtrim("groups", F.lit(";")).alias("groups"),
                       "links", "times", "batch")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of its ``links``, ``times`` and ``batch``.

    The count of a link is the number of documents that have it.  ``count_sum`` adds the counts of
    all links of a document, and ``n_best`` is how many of them no other link of the same A token
    exceeds.  Every batch of documents gets only the counts of its own links.
    """
    need(aligned, "links", "times", "batch")
    table = stored(aligned, "aligned")
    kept = [c for c in table.columns if c not in ("links", "times", "batch")]
    seen = table.select("batch", F.explode("links").alias("link")).groupBy("batch", "link").agg(F.count("*").alias("docs"))
    counts = seen.groupBy("link").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"link div {IDS}"))
    top = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(top, "a").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))
    wanted = seen.select(F.col("batch").alias("place"), "link").join(counts, "link")
    schema = T.StructType([*(table.schema[c] for c in kept), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def weigh(mine: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("link")
        links = mine.column("links").combine_chunks()
        times = mine.column("times").combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known.column("link").to_numpy(), links.flatten().to_numpy())
        ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
        sums = [np.diff(np.concatenate(([0], np.cumsum(known.column(n).to_numpy()[at] * times)))[ends]) for n in ("best", "docs")]
        return pa.table([*(mine.column(c) for c in kept), *map(pa.array, sums)], names=schema.names)

    return table.groupBy("batch").cogroup(wanted.groupBy("place")).applyInArrow(weigh, schema)
