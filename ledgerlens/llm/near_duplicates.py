"""Exact set-similarity join of documents on word shingles with PartEnum signatures.

The shingle hashes are partitioned by value. Two sets of Jaccard similarity ``s`` or more
differ in few elements, so among enough partitions at least one holds the same elements
in both; the hash of a partition's elements is a signature, and documents that share one are
candidates. Sets are compared within bands of sizes so near that the number of differences
is bounded for all of them.

Candidates are not all pairs of a bucket: each document is first compared with the bucket's
first document, and only buckets that this leaves in several components are compared further.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import stage
from ledgerlens.llm.wordhash import mix, shingle_set

PERCENT = 75
WIDTH = 5
#: Bits of the parity sketch that rules out most candidates before their texts are read.
SKETCH_BITS = 1024
#: Chance, at most, that a set's elements crowd into too few partitions to give a signature.
MISS = 1e-12


@lru_cache
def size_bands(percent: int, top: int) -> tuple[list[int], list[int]]:
    """Largest size of each band and its number of partitions, up to a band that holds ``top``.

    Linked sets lie in the same band or in neighbouring ones.
    """
    highs, parts, low = [], [], 1
    while not highs or highs[-1] < top:
        high = max(low, low * 100 // percent)
        count = 2
        while any(_crowded(n, n * (100 - percent) // percent, count) > MISS for n in {low, (low + high) // 2, high}):
            count = count * 9 // 8 + 1
        highs.append(high)
        parts.append(count)
        low = high + 1
    return highs, parts


def _crowded(size: int, few: int, parts: int) -> float:
    """Upper bound on the chance that ``size`` elements lie in ``few`` of ``parts`` partitions."""
    if few == 0:
        return 0.0
    if few >= parts:
        return 1.0
    ways = math.lgamma(parts + 1) - math.lgamma(few + 1) - math.lgamma(parts - few + 1)
    return math.exp(min(0.0, ways + size * math.log(few / parts)))


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures of one sorted set: of its own size band, and of the band below.

    Of the partitions in order, those before the first equal one all differ, so as many
    non-empty partitions as there can be differences, and one more, are enough.
    """
    size = len(shingles)
    highs, parts = size_bands(percent, 1 << max(size, 1024).bit_length())
    band = int(np.searchsorted(highs, size))
    found = []
    for lower in range(max(band - 1, 0), band + 1):
        most = (highs[lower] + size) * (100 - percent) // (100 + percent)  # differences from a linked set of that band
        place = ((shingles >> np.uint64(32)) * np.uint64(parts[lower])) >> np.uint64(32)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))[: most + 2]
        values = mix(shingles + np.uint64(lower + 1))
        if len(starts) == most + 2:
            values, starts = values[: starts[-1]], starts[:-1]
        found.append(mix(np.add.reduceat(values, starts) + place[starts] * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(found)


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> list[int]:
    """Parity of the number of elements per hash slot: each difference flips one bit at most."""
    counts = np.bincount((mix(shingles + np.uint64(99)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def fine_sketches(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Two sketches that grow with the set: of the next power of two in bits, and of twice that.

    The fixed sketch fills up on long texts. Sets similar enough for a link differ so little in size
    that the finer sketch of the larger one is as long as one of the two of the smaller one.
    """
    bits = 1 << max(len(shingles) - 1, 63).bit_length()
    return sketch(shingles, bits), sketch(shingles, 2 * bits)


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(dtype=np.uint64, keepdims=True))[0]) if len(shingles) else 0


ROWS = "slot long, doc long, sig long, leader long, bits array<long>"


def _pack(slot, doc, sig, leader, bits) -> pa.RecordBatch:
    columns = [pa.array(slot, pa.int64()), pa.array(doc, pa.int64()), pa.array(sig, pa.int64())]
    columns += [pa.array(leader, pa.int64()), pa.array(bits, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=["slot", "doc", "sig", "leader", "bits"])


def _signature_rows(percent: int, width: int):
    """A mapInArrow function from (doc, text) to two kinds of rows.

    A row with ``bits`` describes a document: its set's hash (slot) and size (sig). The others
    say that a document has a signature. Where several documents of a batch share one, all but
    the first name that one as ``leader`` and are spread out; only the first goes on to meet
    the other batches under the signature, so that very frequent ones stay small.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            sets = [shingle_set(t, width) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            whole = [_set_hash(s) for s in sets]
            hashes = np.array(whole, dtype=np.uint64).view(np.int64)
            sizes = [len(s) for s in sets]
            yield _pack(hashes, docs, sizes, [None] * len(docs), [sketch(s) for s in sets])
            firsts: dict[int, int] = {}
            for row in np.argsort(docs, kind="stable").tolist():
                if sizes[row]:
                    firsts.setdefault(whole[row], row)
            found = [signatures(sets[row], percent) for row in firsts.values()]
            if not found:
                continue
            sig = np.concatenate(found).view(np.int64)
            doc = np.repeat(docs[list(firsts.values())], [len(f) for f in found])
            order = np.argsort(sig, kind="stable")  # documents stay in order within a signature
            sig, doc = sig[order], doc[order]
            first = np.concatenate(([True], sig[1:] != sig[:-1]))
            leader = doc[np.flatnonzero(first)[np.cumsum(first) - 1]]
            slot = np.where(first, sig, mix(doc.view(np.uint64) ^ sig.view(np.uint64)).view(np.int64))
            for at in range(0, len(sig), 1 << 17):
                cut = slice(at, at + (1 << 17))
                own = pa.array(sig[cut], mask=first[cut])
                yield _pack(slot[cut], doc[cut], own, pa.array(leader[cut], mask=first[cut]), pa.nulls(len(sig[cut]), pa.list_(pa.int64())))

    return rows


def _longs(values) -> pa.Array:
    return pa.array(values, pa.list_(pa.int64()))


def _whole_sets(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    return {"shingles": _longs([s.view(np.int64) for s in sets])}


def _set_sketches(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    fine, finer = zip(*map(fine_sketches, sets), strict=True)
    return {"size": pa.array([len(s) for s in sets], pa.int64()), "fine": _longs(fine), "finer": _longs(finer)}


def _set_rows(width: int, describe: Callable[[list[np.ndarray]], dict[str, pa.Array]]):
    """A mapInArrow function from (doc, text) to the document, the hash of its set, and what ``describe`` says of the set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(t, width) for t in part.column(1).cast(pa.binary()).to_pylist()]
                hashes = np.array([_set_hash(s) for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_pydict({"doc": part.column(0), "body": pa.array(hashes), **describe(sets)})

    return rows


def _bucket_pairs(percent: int):
    """A mapInArrow function over rows sorted by signature: the pairs that may still be links.

    Members of a bucket are compared sketch by sketch in blocks; pairs that already share a
    component, or whose sizes or sketches exclude a link, are not returned. The larger set comes first.
    """

    def pairs(sig, doc, component, size, bits) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(doc), 256):
            mine = slice(low, low + 256)
            for other in range(0, low + 1, 4096):
                theirs = slice(other, min(other + 4096, low + 256))
                sizes = size[mine, None] + size[None, theirs]
                near = component[mine, None] != component[None, theirs]
                near &= percent * np.maximum(size[mine, None], size[None, theirs]) <= 100 * np.minimum(size[mine, None], size[None, theirs])
                a, b = np.nonzero(near)
                apart = np.bitwise_count(bits[mine][a] ^ bits[theirs][b]).sum(axis=1, dtype=np.int64)
                close = apart * (100 + percent) <= sizes[a, b] * (100 - percent)
                a, b = a[close] + mine.start, b[close] + theirs.start
                larger = (size[a] > size[b]) | ((size[a] == size[b]) & (doc[a] > doc[b]))
                ends = (doc[np.where(larger, a, b)], doc[np.where(larger, b, a)])
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            sig = table.column("sig").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(np.diff(sig)) + 1))
            held = table.slice(edges[-1])
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                yield from pairs(*_members(table.slice(low, high - low)))
        if held is not None and held.num_rows:
            yield from pairs(*_members(held))

    return rows


def _members(bucket: pa.Table) -> list[np.ndarray]:
    flat = bucket.column("bits").combine_chunks().flatten().to_numpy().reshape(bucket.num_rows, -1)
    return [bucket.column(c).to_numpy() for c in ("sig", "doc", "component", "size")] + [flat]


def _differing(left, right):
    """Number of bits in which two sketches of equal length differ."""
    return F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _named_in(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` of documents in ``pairs``."""
    return rows.join(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "doc", "left_semi")


def _of_chosen_text(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """One of ``rows`` per document, about the text that counts for it if it has several."""
    chosen = sets.select("doc", F.col("body").alias("chosen"))
    return rows.join(chosen, "doc").where("body = chosen").drop("body", "chosen").dropDuplicates(["doc"])


SKETCHES = "size long, fine array<long>, finer array<long>"


class NearDuplicates:
    """The join over one documents table; see :func:`near_duplicate_groups`."""

    def __init__(self, documents: DataFrame, percent: int, width: int):
        self.texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
        self.percent, self.width = percent, width
        earlier = Window.partitionBy("slot").orderBy("doc").rowsBetween(Window.unboundedPreceding, 0)
        met = self.texts.mapInArrow(_signature_rows(percent, width), ROWS).withColumn("first", F.first("doc").over(earlier))
        leader = F.coalesce("leader", "first")
        met = met.select("slot", "doc", F.coalesce("sig", "slot").alias("sig"), leader.alias("leader"), "bits")
        fine = self.texts.mapInArrow(_set_rows(width, _set_sketches), f"doc long, body long, {SKETCHES}")
        self.fine = stage(fine, "near_duplicates")
        self.met = stage(met.where(F.col("bits").isNotNull() | (F.col("leader") != F.col("doc"))), "near_duplicates")

    def sets(self) -> DataFrame:
        """Each document's set size, sketch and ``same``, the first document with an equal set."""
        one = F.min(F.struct("slot", F.col("sig").alias("size"), "leader", "bits")).alias("one")
        rows = self.met.where("bits is not null").groupBy("doc").agg(one)
        same = F.when(F.col("one.size") > 0, F.col("one.leader")).otherwise(F.col("doc"))
        return rows.select("doc", F.col("one.slot").alias("body"), F.col("one.size").alias("size"), "one.bits", same.alias("same"))

    def whole_sets(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The shingles of each document in ``pairs``, computed anew from its text."""
        found = _named_in(self.texts, pairs).mapInArrow(_set_rows(self.width, _whole_sets), "doc long, body long, shingles array<long>")
        return _of_chosen_text(found, sets)

    def verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The ``pairs`` (a, b) of documents, larger set first, whose similarity is high enough, by their whole sets.

        Sketches as long as the sets go first, so that whole sets are sent only for pairs that are nearly
        always links.
        """
        pairs = stage(pairs.distinct(), "near_duplicates")
        pairs = stage(self.plausible(pairs, _of_chosen_text(_named_in(self.fine, pairs), sets)), "near_duplicates")
        whole = self.whole_sets(pairs, sets)
        a = whole.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
        b = whole.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
        common = F.size(F.array_intersect("left", "right"))
        union = F.size("left") + F.size("right") - common
        return stage(pairs.join(a, "a").join(b, "b").where(100 * common >= self.percent * union).select("a", "b"), "near_duplicates")

    def plausible(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The ``pairs`` whose fine sketches allow a link, so that few whole sets are sent to meet."""
        long = sets.select(F.col("doc").alias("a"), F.struct("size", "fine").alias("long"))
        short = sets.select(F.col("doc").alias("b"), F.struct("size", "fine", "finer").alias("short"))
        both = pairs.join(long, "a").join(short, "b")
        matching = F.when(F.size("long.fine") == F.size("short.fine"), F.col("short.fine")).otherwise(F.col("short.finer"))
        few = _differing("long.fine", matching) * (100 + self.percent) <= (F.col("long.size") + F.col("short.size")) * (100 - self.percent)
        return both.where(F.coalesce(few, F.lit(True))).select("a", "b")

    def first_links(self, sets: DataFrame) -> DataFrame:
        """Links between documents and the first document of each of their buckets."""
        pairs = self.met.where("bits is null").select("doc", "leader").distinct()
        ends = pairs
        for end, name in (("doc", "a"), ("leader", "b")):
            own = sets.select(F.col("doc").alias(end), F.struct("same", "size", "bits").alias(name))
            ends = ends.join(own, end)
        small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
        ends = ends.where((F.col("a.same") != F.col("b.same")) & (self.percent * large <= 100 * small))
        ends = ends.where(_differing("a.bits", "b.bits") * (100 + self.percent) <= (small + large) * (100 - self.percent))
        one, other = F.struct("a.size", "a.same"), F.struct("b.size", "b.same")
        ends = ends.select(F.greatest(one, other)["same"].alias("a"), F.least(one, other)["same"].alias("b"))
        return self.verified(ends, sets)

    def other_links(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Links inside buckets that the first links leave in several components."""
        known = sets.join(components.withColumnRenamed("node", "same"), "same", "left")
        known = known.select("doc", "same", "size", "bits", F.coalesce("component", "same").alias("component"))
        rows = self.met.where("bits is null").select("sig", "doc", "leader")
        apart = rows.join(known.select("doc", F.col("component").alias("own")), "doc")
        apart = apart.join(known.select(F.col("doc").alias("leader"), F.col("component").alias("first")), "leader")
        split = apart.groupBy("sig").agg(F.count("*").alias("n"), F.max(F.col("own") != F.col("first")).alias("apart"))
        open_rows = rows.join(split.where("apart and n > 1").select("sig"), "sig", "left_semi")
        members = open_rows.select("sig", "doc").unionByName(open_rows.select("sig", F.col("leader").alias("doc")))
        members = members.join(known, "doc").select("sig", F.col("same").alias("doc"), "component", "size", "bits")
        members = members.repartition("sig").dropDuplicates(["sig", "doc"]).sortWithinPartitions("sig")
        return self.verified(members.mapInArrow(_bucket_pairs(self.percent), "a long, b long"), sets)

    def groups(self) -> DataFrame:
        sets = stage(self.sets(), "near_duplicates")
        links = self.first_links(sets)
        links = links.unionByName(self.other_links(sets, connected_components(links)))
        components = connected_components(links).withColumnRenamed("node", "same")
        component = F.coalesce("component", "same").alias("component")
        return sets.join(components, "same", "left").select("doc", F.col("size").alias("n_shingles"), component)


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component`` (its group's smallest doc_id) for each document.

    Two documents are linked if their sets of ``width``-word shingles have at least ``percent``
    percent of their union in common; a group is what links reach. A shorter text is one
    shingle; a text without words has none and is alone. Rows without doc_id take no part;
    rows that repeat a doc_id count once, with one of their texts.
    """
    return NearDuplicates(documents, percent, width).groups()


def keep_first_of_groups(documents: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``documents`` without those whose group has a smaller doc_id; rows without doc_id stay."""
    groups = near_duplicate_groups(documents, percent, width)
    later = groups.where("component < doc").select(F.col("doc").alias("doc_id"))
    return documents.join(later, "doc_id", "left_anti")
