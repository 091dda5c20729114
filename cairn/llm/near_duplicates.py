"""Group documents whose sets of word shingles are nearly the same.

1. Documents with equal shingle sets form a class; its smallest key stands for it.
2. MinHash samples of each set are folded into an odd sketch, a small bitmap of
   parities, and hashed in bands.  Classes that share a band are candidates; their
   connected components are the candidate groups.
3. Candidate groups are compared in pairs of blocks of bounded size.  The population
   count of the XOR of two odd sketches sorts out pairs below the threshold, and the
   full shingle sets decide about the others.  A block returns a star of links for
   each cluster that it finds, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.components import components
from cairn.llm.frames import need, python_ready, stored
from cairn.llm.spans import LOWER, mix, release, slices, span_hashes, utf8, window_hashes, word_spans

BANDS = 40
SKETCH_BITS = 1024
#: The most classes and shingles in a block on average; two blocks meet in one task.
BLOCK, BLOCK_SHINGLES = 1000, 500_000

_rng = np.random.Generator(np.random.PCG64(97))
_FACTORS = _rng.integers(0, 1 << 32, 1024, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, 1024, dtype=np.uint64).astype(np.uint32)


def band_rows(similarity: float) -> int:
    """Samples per band, so that a pair at the threshold shares a given band with a chance of
    about a quarter, and at least one of the bands but for one pair in 100,000."""
    return max(1, int(math.log(0.25) / math.log(similarity)))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, all texts in one array, and their numbers.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than ``width`` has one shingle of all its words; a text without words has none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    windows, per_text = window_hashes(span_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64), counts, width)
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    sets = [np.unique(windows[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.fromiter(map(len, sets), np.int64, len(sets))


def min_samples(shingles: np.ndarray, sizes: np.ndarray, samples: int) -> np.ndarray:
    """``samples`` MinHash values of each non-empty set, one row per set."""
    out = np.empty((len(sizes), samples), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum(sizes) - sizes
    for k in range(samples):
        value = short * _FACTORS[k]
        value ^= value >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(value * _FACTORS[-1 - k] + _SHIFTS[k], begins)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold the samples of each set into a bitmap: a bit is set if an odd number of samples fall on it."""
    rows, count = samples.shape
    place = mix(samples.astype(np.uint64) + (np.arange(count, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    hits = np.bincount((np.arange(rows)[:, None] * SKETCH_BITS + place.astype(np.int64)).ravel(), minlength=rows * SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8).reshape(rows, SKETCH_BITS), axis=1)


def most_odd_bits(similarity: float, samples: int) -> float:
    """The XOR count that a pair at the threshold exceeds with a chance below one in a million."""
    differ = 2 * samples * (1 - similarity)
    stay = math.exp(-2 * differ / SKETCH_BITS)
    bits = SKETCH_BITS / 2 * (1 - stay)
    spread = (2 * stay) ** 2 * samples * similarity * (1 - similarity) + bits * (1 - bits / SKETCH_BITS)
    return bits + 5 * math.sqrt(spread)


def fingerprints(docs: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """Per document: ``doc``, ``n_shingles``, ``set_high`` and ``set_low`` (equal for equal sets only),
    ``bands`` and ``sketch``."""
    python_ready(docs.sparkSession)
    rows = band_rows(similarity)
    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_high", T.LongType()), T.StructField("set_low", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in slices(batches, text):
            shingles, sizes = shingle_sets(batch.column(text), width)
            some = np.flatnonzero(sizes)
            high, low = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            lists, sketches = np.zeros(0, np.int64), np.zeros((0, SKETCH_BITS // 8), np.uint8)
            if len(some):
                begins = (np.cumsum(sizes) - sizes)[some]
                high[some] = np.add.reduceat(mix(shingles), begins)
                low[some] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), begins)
                samples = min_samples(shingles, sizes[some], BANDS * rows)
                sketches = odd_sketches(samples)
                parts = samples.reshape(len(some), BANDS, rows).astype(np.uint64)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS))
                for k in range(rows):
                    band = mix(band + parts[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
                lists = band.ravel().view(np.int64)
            filled = np.concatenate(([0], np.cumsum(sizes > 0)))
            bands = pa.ListArray.from_arrays(pa.array((filled * BANDS).astype(np.int32)), pa.array(lists))
            ends = pa.py_buffer((filled * (SKETCH_BITS // 8)).astype(np.int32))
            sketch = pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends, pa.py_buffer(np.ascontiguousarray(sketches))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(sizes), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), bands, sketch], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def candidate_groups(classes: DataFrame) -> DataFrame:
    """The connected components of classes (``doc``, ``bands``) that share a band: ``doc`` and ``candidates``."""
    banded = classes.select("doc", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last").drop("last")
    links = banded.join(hubs, "band").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    return components(links).withColumnsRenamed({"node": "doc", "component": "candidates"})


def block_links(left: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, similarity: float, most: float) -> np.ndarray:
    """The cluster of each member after linking all similar pairs across two blocks, as the
    position of its first member.

    ``left`` marks the first block; without any other members, all pairs within it count.
    """
    count = len(sets)
    root = np.arange(count)
    sizes = np.fromiter(map(len, sets), np.int64, count)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    begins = np.concatenate(([0], ends[:-1]))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    across = not left.all()
    for i in np.flatnonzero(left).tolist():
        others = ~left if across else np.arange(count) > i
        others = np.flatnonzero(others & (root != root[i]))
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= most]
        if not len(others):
            continue
        mine = codes[bounds[i]:bounds[i + 1]]
        length = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
        shared = np.bincount(owners[at], minlength=count)[others]
        # in whole numbers, so that a pair right at the threshold counts
        near = others[shared * 10_000 >= round(similarity * 10_000) * (sizes[i] + sizes[others] - shared)]
        if len(near):
            merged = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, merged)] = merged[0]
    return root


def confirmed_links(docs: DataFrame, groups: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join all classes connected by pairs of at least ``similarity``.

    ``groups`` has ``doc``, ``candidates``, ``n_shingles`` and ``sketch``.  A group of n blocks makes n (n + 1) / 2
    block pairs, each a task's work of bounded size.
    """
    most = most_odd_bits(similarity, BANDS * band_rows(similarity))
    sizes = groups.groupBy("candidates").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = groups.join(sizes, "candidates").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    texts = placed.drop("n_shingles").join(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), "doc")
    schema = T.StructType([*(f for f in texts.schema.fields if f.name != "text"), T.StructField("shingles", T.BinaryType())])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in slices(batches, "text"):
            shingles, counts = shingle_sets(batch.column("text"), width)
            ends = np.concatenate(([0], np.cumsum(counts) * 8)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(shingles)])
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-1]), packed], names=schema.names)

    kind = groups.schema["doc"].dataType

    def compare(table: pa.Table) -> pa.Table:
        release()
        table = table.sort_by("doc")
        names = table.column("doc").combine_chunks()
        block = table.column("block").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(sets), -1)
        root = block_links(block == block.min(), sets, sketches, similarity, most)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names.take(pa.array(linked)), "b": names.take(pa.array(root[linked]))})

    meetings = texts.mapInArrow(to_sets, schema).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.col("candidates"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    links = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return meetings.select(*pair, "doc", "block", "sketch", "shingles").groupBy("candidates", "first", "second").applyInArrow(compare, links)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document its key, ``n_shingles`` and ``component``, the smallest key that near copies lead to.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``similarity``.  ``key`` should be unique; rows that repeat a key are copies of each
    other.  A NULL, empty or blank text has no shingles and no links, so its component is its own
    key; a NULL key gives a NULL component unless another document has the same text.  Other
    columns are left out, and an empty table gives an empty result.
    """
    need(docs, key, text)
    prints = stored(fingerprints(docs, key, text, width, similarity), "fingerprints")
    filled = prints.where("n_shingles > 0")
    classes = filled.groupBy("set_high", "set_low").agg(F.min("doc").alias("doc")).where("doc is not null")
    members = filled.join(classes, ["set_high", "set_low", "doc"], "left_semi").dropDuplicates(["doc"])
    groups = candidate_groups(members)
    sketched = stored(groups.join(members.select("doc", "n_shingles", "sketch"), "doc"), "candidates")
    unique = docs.where(F.col(key).isNotNull()).select(key, text)
    links = confirmed_links(unique, sketched, key, text, width, similarity)
    found = components(links)
    labelled = classes.join(found, classes["doc"] == found["node"], "left") \
        .select("set_high", "set_low", F.coalesce("component", "doc").alias("component"))
    joined = prints.join(labelled, ["set_high", "set_low"], "left")
    return joined.select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", F.col("doc")).alias("component"))
