"""Audit how much the vocabulary of each source differs from that of the other sources of its language.

1. Terms that enough documents of a language have are kept.  Sorted, they are compiled to
   minimal acyclic transducers: automata whose transitions add up to the place of a term in
   lexicographic order.  One holds up to ``SEGMENT`` terms, so the vocabulary may have any size.
2. All texts stream through the transducers, which count every kept term by source.
3. Blocks of terms compare smoothed term frequencies between all sources of a language, in
   whole numbers.  Ordinals stand for the terms until the last step, also to break ties.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, stored
from cairn.llm.spans import LOWER, mix, slices, span_hashes, utf8, word_spans

#: The most terms of a transducer; the ordinals of one transducer start at a multiple of it.
SEGMENT = 1 << 16
#: Terms compared in one task.
BLOCK = 1 << 12
#: Occurrences of terms in documents for which a task gets a copy of a transducer.
SHARE = 4_000_000
#: Counters that a task holds before it passes them on.
COUNTERS = 1 << 22
#: Relative frequencies are whole numbers of this unit.
UNIT = 1_000_000_000

#: Bytes between terms: all of ASCII but letters.
GAPS = np.zeros(256, dtype=bool)
GAPS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


class TermTransducer:
    """A minimal acyclic automaton over sorted terms that maps each to its place among them.

    ``moves`` holds ``state << 8 | byte`` of all transitions in order, ``targets`` their next states and
    ``passed`` how many terms stand before those that take the transition.  The last state is the first one.
    """

    def __init__(self, moves: np.ndarray, targets: np.ndarray, passed: np.ndarray, final: np.ndarray) -> None:
        self.moves, self.targets, self.passed, self.final = moves, targets, passed, final

    @classmethod
    def build(cls, terms: list[bytes]) -> TermTransducer:
        """Compile distinct terms in lexicographic order; equal endings share their states."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []  # terms that can be finished from each state

        def close(depth: int) -> None:
            while len(path) > depth:
                node = tuple(path.pop())
                if node not in known:
                    known[node] = len(known)
                    sizes.append(node[0] + sum(sizes[state] for state in node[2::2]))
                if path:
                    path[-1].append(known[node])

        path: list[list[int]] = [[0]]  # per open state: whether a term ends there, then bytes and their next states
        before = b""
        for term in terms:
            same = 0
            for a, b in zip(before, term):
                if a != b:
                    break
                same += 1
            close(same + 1)
            for byte in term[same:]:
                path[-1].append(byte)
                path.append([0])
            path[-1][0] = 1
            before = term
        close(0)
        moves, targets, passed = [], [], []
        for node, state in known.items():
            upto = node[0]
            for byte, target in zip(node[1::2], node[2::2]):
                moves.append(state << 8 | byte)
                targets.append(target)
                passed.append(upto)
                upto += sizes[target]
        return cls(np.array(moves, np.int64), np.array(targets, np.int64), np.array(passed, np.int64), np.array([n[0] for n in known], bool))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of every span among the terms, or -1; all spans advance byte by byte together."""
        out = np.full(len(starts), -1, np.int64)
        alive = np.arange(len(starts))
        state, place, at = np.full(len(starts), len(self.final) - 1), np.zeros(len(starts), np.int64), starts.copy()
        while len(alive):
            ended = at == ends[alive]
            hit = ended & self.final[state]
            out[alive[hit]] = place[hit]
            alive, state, place, at = alive[~ended], state[~ended], place[~ended], at[~ended]
            if not len(alive) or not len(self.moves):
                break
            move = state << 8 | data[at]
            found = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
            goes = self.moves[found] == move
            found = found[goes]
            alive, state, place, at = alive[goes], self.targets[found], place[goes] + self.passed[found], at[goes] + 1
        return out

    def term(self, place: int) -> bytes:
        """The term with this place."""
        state, out = len(self.final) - 1, bytearray()
        while place or not self.final[state]:
            low, high = np.searchsorted(self.moves, (state << 8, (state + 1) << 8))
            take = low + int(np.searchsorted(self.passed[low:high], place, side="right")) - 1
            out.append(int(self.moves[take]) & 0xFF)
            place -= int(self.passed[take])
            state = int(self.targets[take])
        return bytes(out)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.moves), len(self.final)], np.int64)
        return b"".join(x.tobytes() for x in (sizes, self.moves, self.targets, self.passed, self.final))

    @classmethod
    def from_bytes(cls, blob: bytes) -> TermTransducer:
        moves, states = np.frombuffer(blob, np.int64, 2).tolist()
        return cls(*np.frombuffer(blob, np.int64, 3 * moves, 16).reshape(3, -1), np.frombuffer(blob, bool, states, 16 + 24 * moves))


def distinct_terms(column: pa.Array, groups: np.ndarray, per_text: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct terms of each group of texts, with their groups and counts.

    Counts are occurrences, or texts with the term if ``per_text``.  Letters A-Z are lower-cased.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, GAPS)
    if not len(starts):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(groups)), np.diff(np.searchsorted(starts, offsets)))
    spread = lambda x: mix(x.astype(np.uint64) + np.uint64(1))
    hashes = span_hashes(data, starts, ends)
    where = np.arange(len(starts))
    if per_text:
        where = np.unique(hashes + spread(text), return_index=True)[1]
    _, first, counts = np.unique(hashes[where] + spread(groups[text[where]]), return_index=True, return_counts=True)
    first = where[first]
    return [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())], groups[text[first]], counts


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``term`` and ``docs``: terms in at least so many documents of a language."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("term", T.StringType()), T.StructField("docs", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            terms, group, counts = distinct_terms(batch.column("text"), langs.indices.to_numpy().astype(np.int64), True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(group)), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts)], names=schema.names)

    return docs.select("lang", "text").mapInArrow(run, schema).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)


def compile_vocabulary(terms: DataFrame) -> DataFrame:
    """Transducers over the sorted terms of each language.

    Returns ``lang``, the ``first`` term, ``n_terms``, ``docs`` (sum over its terms) and ``transducer``.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("first", T.StringType()), T.StructField("n_terms", T.LongType()),
                           T.StructField("docs", T.LongType()), T.StructField("transducer", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, held_terms, mass = None, [], 0

        def compiled() -> pa.RecordBatch:
            values = [lang, held_terms[0], len(held_terms), mass, TermTransducer.build([t.encode() for t in held_terms]).to_bytes()]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema=pa.schema(
                [("lang", pa.string()), ("first", pa.string()), ("n_terms", pa.int64()), ("docs", pa.int64()), ("transducer", pa.binary())]))

        for batch in batches:
            for this, term, docs in zip(*(c.to_pylist() for c in batch.columns)):
                if held_terms and (this != lang or len(held_terms) == SEGMENT):
                    yield compiled()
                    held_terms, mass = [], 0
                lang, mass = this, mass + docs
                held_terms.append(term)
        if held_terms:
            yield compiled()

    return terms.select("lang", "term", "docs").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(run, schema)


def count_terms(docs: DataFrame, vocabulary: DataFrame, segments: list) -> DataFrame:
    """Stream all texts through the transducers: ``lang``, ``source``, ``ordinal`` and ``count`` of kept terms.

    ``segments`` has ``lang``, ``first`` and ``copies`` of every transducer in order, and ``vocabulary``
    the transducers with their place in it as ``segment``.  A piece of text goes to
    the transducers that may know its terms, with each distinct term written once; a transducer
    that much text passes through is copied to several tasks.
    """
    bounds: dict[str, tuple[list[bytes], np.ndarray]] = {}
    for name in {s["lang"] for s in segments}:
        mine = [i for i, s in enumerate(segments) if s["lang"] == name]
        bounds[name] = [segments[i]["first"].encode() for i in mine], np.array(mine)
    copies = np.array([s["copies"] for s in segments], np.int64)
    schema = T.StructType([T.StructField("segment", T.LongType()), T.StructField("copy", T.LongType()), T.StructField("is_text", T.BooleanType()),
                           T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                           T.StructField("body", T.BinaryType()), T.StructField("counts", T.ArrayType(T.LongType()))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_number = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            width = len(sources.dictionary)
            terms, group, counts = distinct_terms(batch.column("text"), langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy(), False)
            names, titles = langs.dictionary.to_pylist(), sources.dictionary.to_pylist()
            where = np.full(len(terms), -1, np.int64)
            for code, name in enumerate(names):
                if name in bounds:
                    firsts, numbers = bounds[name]
                    mine = np.flatnonzero(group // width == code)
                    where[mine] = numbers[np.maximum(0, [bisect_right(firsts, terms[i]) - 1 for i in mine.tolist()])]
            order = np.lexsort((group, where))
            order = order[where[order] >= 0]
            cuts = np.flatnonzero(np.diff(where[order] * (len(names) * width) + group[order], prepend=-1))
            rows = []
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
                mine = order[a:b]
                segment, g = int(where[mine[0]]), int(group[mine[0]])
                rows.append((segment, slice_number % int(copies[segment]), True, names[g // width], titles[g % width],
                             b" ".join(terms[i] for i in mine.tolist()), counts[mine]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=schema.names)
            slice_number += 1

    numbered = vocabulary.select(
        F.col("segment"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.lit(False).alias("is_text"),
        "lang", F.lit(None).cast("string").alias("source"), F.col("transducer").alias("body"), F.array("n_terms").alias("counts"))
    meeting = docs.select("lang", "source", "text").mapInArrow(route, schema).unionByName(numbered) \
        .repartition("segment", "copy").sortWithinPartitions("segment", "copy", "is_text")
    counted = T.StructType([T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                            T.StructField("ordinal", T.LongType()), T.StructField("count", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, base, n_terms, totals = None, 0, 0, {}  # one counter for each term and source

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), sums in totals.items():
                some = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array([source] * len(some), pa.string()),
                                                  pa.array(some + base), pa.array(sums[some])], names=counted.names)
            totals.clear()

        for batch in slices(batches, "body"):
            loads = np.flatnonzero(~batch.column("is_text").to_numpy(zero_copy_only=False))
            for first, after in zip([0, *loads.tolist()], [*loads.tolist(), batch.num_rows]):
                part = batch.slice(first, after - first)
                if first in loads and part.num_rows:
                    yield from flushed()
                    transducer = TermTransducer.from_bytes(part.column("body")[0].as_py())
                    base, n_terms = part.column("segment")[0].as_py() * SEGMENT, part.column("counts")[0].as_py()[0]
                    part = part.slice(1)
                if not part.num_rows:
                    continue
                data, offsets = utf8(part.column("body"))
                starts, ends = word_spans(data, offsets, GAPS)
                places, counts = transducer.ordinals(data, starts, ends), part.column("counts").flatten().to_numpy()
                cuts = np.searchsorted(starts, offsets).tolist()
                for name, a, b in zip(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()), cuts[:-1], cuts[1:]):
                    if name not in totals:
                        if (len(totals) + 1) * n_terms > COUNTERS:
                            yield from flushed()
                        totals[name] = np.zeros(n_terms + 1, np.int64)
                    totals[name][places[a:b]] += counts[a:b]  # terms of a piece differ; unknown ones go to the end
                    totals[name][-1] = 0
        yield from flushed()

    return meeting.mapInArrow(count, counted).groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)``, by long division so that no product is too large; ``counts <= totals``."""
    out = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        digit, counts = np.divmod(counts * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def compare_sources(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Compare all sources of a language over each block of terms.

    ``groups`` has one row per ``language``, ``source`` and ``block`` with the source's ``total``, the
    number of ``terms`` of the language and the ``width`` of the block.  A row with ``other`` adds
    ``high << 32 | low`` to the distance of two sources; any other row is one of a source's ``top`` terms of the block.
    """
    schema = T.StructType([*(T.StructField(n, T.StringType()) for n in ("lang", "source", "other")),
                           *(T.StructField(n, T.LongType()) for n in ("ordinal", "high", "low"))])
    kinds = pa.schema([*((n, pa.string()) for n in schema.names[:3]), *((n, pa.int64()) for n in schema.names[3:])])

    def compare(mine: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names = groups.column("source").combine_chunks()
        lang, block, terms, width = (groups.column(n)[0].as_py() for n in ("language", "block", "terms", "width"))
        size = len(names)
        seen = np.zeros((width, size), np.int64)
        if mine.num_rows:
            column = pc.index_in(mine.column("source").combine_chunks(), names).to_numpy()
            seen[mine.column("ordinal").to_numpy() - block * BLOCK, column] = mine.column("count").to_numpy()
        total = groups.column("total").to_numpy()
        high, low, best = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64), []
        step = max(1, (1 << 20) // size)
        for start in range(0, width, step):
            part = seen[start:start + step]
            p = shares(part + 1, total + terms)
            q = shares(part.sum(axis=1, keepdims=True) + 1, np.array([total.sum() + terms]))
            for s in range(size):
                gap = p[:, s:s + 1] - p
                far = gap * gap // p
                high[s] += (far >> 32).sum(axis=0)
                low[s] += (far & 0xFFFFFFFF).sum(axis=0)
            place, who = np.nonzero((part > 0) & (p > q))
            gap = p[place, who] - q[place, 0]
            best.append((who, place + start, gap * gap // q[place, 0]))
        out = []
        one, two = np.nonzero(~np.eye(size, dtype=bool))
        out.append((one, names.take(pa.array(two)), pa.nulls(len(one), pa.int64()), high[one, two], low[one, two]))
        if best:
            who, place, value = (np.concatenate(x) for x in zip(*best))
            order = np.lexsort((place, -value, who))
            rank = np.arange(len(order)) - np.searchsorted(who[order], who[order])
            order = order[rank < top]
            out.append((who[order], pa.nulls(len(order), pa.string()), place[order] + block * BLOCK, value[order] >> 32, value[order] & 0xFFFFFFFF))
        return pa.concat_tables(pa.table([pa.array([lang] * len(who), pa.string()), names.take(pa.array(who)), *map(pa.array, rest)], schema=kinds)
                                for who, *rest in out)

    return counts.withColumn("block", F.expr(f"ordinal div {BLOCK}")).groupBy("lang", "block") \
        .cogroup(groups.groupBy("language", "block")).applyInArrow(compare, schema)


def spelled(ordinals: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The ``term`` of every distinct ``ordinal``."""
    schema = T.StructType([T.StructField("ordinal", T.LongType()), T.StructField("term", T.StringType())])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, wanted in zip(*batch.columns):
                transducer, wanted = TermTransducer.from_bytes(blob.as_py()), wanted.as_py()
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array([transducer.term(i % SEGMENT).decode() for i in wanted], pa.string())],
                                                 names=schema.names)

    lists = ordinals.groupBy(F.expr(f"ordinal div {SEGMENT}").alias("segment")).agg(F.collect_set("ordinal").alias("wanted"))
    return lists.join(vocabulary, "segment").select("transducer", "wanted").mapInArrow(spell, schema)


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """How far each source's vocabulary is from every other source of its language, and which terms stand out.

    A term is a run of letters A-Z in any case and characters beyond ASCII; each language keeps terms that
    ``least`` of its documents have.  The share p of a term in a source is ``1 + floor(UNIT * (count + 1) /
    (N + V))`` for N occurrences of V kept terms, and the distance to a share q is ``floor((p - q)^2 / q)``.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair`` has the distances to
    all other sources, summed over all kept terms; part ``term`` the ``top`` terms that the source
    has more often than its language.  Equal values go by item in UTF-8 order.  NULL texts, languages and sources are
    empty strings, repeated rows count as often as they occur, and an empty table gives an empty result.

    The driver holds the first term of every ``SEGMENT`` kept ones, no others.
    """
    need(docs, text, lang, source)
    spark = docs.sparkSession
    python_ready(spark)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))))
    compiled = stored(compile_vocabulary(stored(kept_terms(texts, least), "kept_terms")), "vocabulary")
    copies = F.expr(f"1 + docs div {SHARE}").alias("copies")
    segments = [r.asDict() | {"segment": i} for i, r in enumerate(compiled.select("lang", "first", copies).orderBy("lang", "first").collect())]
    numbers = spark.createDataFrame(segments, "lang string, first string, copies long, segment long")
    vocabulary = compiled.join(numbers, ["lang", "first"])
    counts = stored(count_terms(texts, vocabulary, segments), "term_counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    pieces = F.explode(F.expr(f"sequence(0, (n_terms - 1) div {BLOCK})")).alias("piece")
    blocks = vocabulary.select("lang", "segment", "n_terms", pieces).select(
        "lang", (F.col("segment") * (SEGMENT // BLOCK) + F.col("piece")).alias("block"), F.least(F.lit(BLOCK), F.col("n_terms") - BLOCK * F.col("piece")).alias("width"))
    sizes = vocabulary.groupBy("lang").agg(F.sum("n_terms").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").join(blocks, "lang", "left") \
        .select(F.col("lang").alias("language"), "source", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("total", "terms", "width")),
                F.coalesce("block", F.lit(-1)).cast("long").alias("block"))
    compared = stored(compare_sources(counts, groups, top), "compared_sources")

    whole = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    pairs = compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")) \
        .agg((whole("high") * F.lit(1 << 32) + whole("low")).cast("long").alias("value"))
    mine = Window.partitionBy("lang", "source")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(mine.orderBy(F.desc("value"), "item")).alias("rank"))
    best = compared.where("other is null").withColumn("value", F.expr("shiftleft(high, 32) + low")) \
        .withColumn("rank", F.row_number().over(mine.orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= top)
    terms = best.join(spelled(best.select("ordinal").distinct(), vocabulary), "ordinal") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionByName(terms)
