"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Documents whose n-gram sets are at least ``percent`` per cent similar are linked, and
linked documents form groups. The join is exact and avoids comparing everything:

1. Each document becomes its set of distinct n-grams. Documents with equal sets collapse
   into one class, so a thousand copies cost as much as one document.
2. n-grams are ordered rarest first, by counts over all documents in a table of fixed
   size (any order gives the same links; a good one gives fewer candidates). Two similar
   sets must share an n-gram among the first few of this order, the prefix, so classes
   are joined on prefix n-grams only.
3. Candidates pass filters on set size (length), on the places of the shared n-gram
   (positional) and on how both sets spread over hash ranges (suffix), by one bit for each
   range, odd or even. The last filter has as many bits as the sets have n-grams, so it
   tells long documents apart as well as short ones. Each surviving pair is verified once,
   on the whole sets, which are by far the largest rows of the join.

A large group of near copies would still give a candidate for every two members. So the
classes that share a prefix n-gram are first compared with a few hubs among them only;
after that, only classes not yet in the same group are compared, and only where the hubs
left out a pair. No link between groups is lost, and members of one group need no further
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.llm.components import components
from pitchweave.llm.store import saved
from pitchweave.llm.text import batch_words, mix, small_batches, span_hashes, windows
from pitchweave.operators.joins import join_small

# Counters of the frequency table, and how many of them travel in one row.
FREQUENCY_BITS = 20
PART_BITS = 14
# Hubs that the members of a posting list meet first.
HUBS = 3


def _bits(percent: int) -> int:
    """Bits of the suffix filter's first pass: sets that may differ in more n-grams need more to be told apart."""
    return 256 if percent >= 90 else 1024


def _row_key() -> Column:
    """Tells rows apart that differ in id or text, null or not."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one gram, one without words has none."""
    words = batch_words(texts)
    hashes = words.hashes(lower=True)
    grams = windows(hashes, n)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        else:
            yield span_hashes(hashes[a:b], np.zeros(min(1, b - a), int), np.full(min(1, b - a), b - a))


def parities(grams: np.ndarray, bits: int | None = None) -> bytes:
    """One bit for each hash range: whether it holds an odd number of the n-grams.

    ``bits`` is a power of two, by default the first one that is not below the number of n-grams.
    """
    bits = bits or max(64, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """In how many n-grams two sets differ at least, by their ``parities``."""
    if len(a) < len(b):
        a, b = b, a
    x, bits = int.from_bytes(a, "little"), 8 * len(a)
    while bits > 8 * len(b):  # two ranges of the finer one make one of the other
        bits //= 2
        x = x >> bits ^ x & (1 << bits) - 1
    return (x ^ int.from_bytes(b, "little")).bit_count()


def gram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each of ``2**FREQUENCY_BITS`` hash ranges occur in all documents.

    Every task adds up its own table; tables are then added in two steps, so that no task
    reads more than a small share of them. The result has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in small_batches(batches):
            grams = np.concatenate([*gram_sets(batch.column("text"), n)])
            table += np.bincount((grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(table))
        if table.any():
            parts = table.reshape(-1, 1 << PART_BITS)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.arange(len(parts)), pa.int32()),
                "counts": pa.array([p.tobytes() for p in parts], pa.binary()),
            })

    def add(tables: pa.Table) -> pa.Table:
        total = np.zeros(1 << PART_BITS, np.int64)
        for counts in tables.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"part": tables.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    tables = docs.select("text").mapInArrow(count, schema)
    some = tables.withColumn("task", F.spark_partition_id() % 1024).groupBy("part", "task").applyInArrow(add, schema)
    out = np.zeros((1 << FREQUENCY_BITS - PART_BITS, 1 << PART_BITS), np.int64)
    for row in some.groupBy("part").applyInArrow(add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, set digest, prefix n-grams rarest first, and parities of hash ranges, fine and coarse."""
    frequency = docs.sparkSession.sparkContext.broadcast(gram_frequencies(docs, n))
    bits = _bits(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        for batch in small_batches(batches):
            rows = []
            for grams in gram_sets(batch.column("text"), n):
                order = np.argsort(often[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], kind="stable")
                size = len(grams)
                prefix = grams[order[: size - -(-size * percent // 100) + 1]].view(np.int64)
                rows.append((size, digest(grams), prefix, parities(grams), np.frombuffer(parities(grams, bits), np.int64)))
            size, sums, prefix, fine, odd = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_key"), batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(sums, pa.binary()),
                    pa.array(prefix, pa.list_(pa.int64())), pa.array(fine, pa.binary()), pa.array(odd, pa.list_(pa.int64())),
                ],
                names=["row_key", "doc_id", "n_shingles", "digest", "prefix", "parities", "odd"],
            )

    schema = "row_key long, doc_id long, n_shingles long, digest binary, prefix array<long>, parities binary, odd array<long>"
    return docs.select(_row_key(), "doc_id", "text").mapInArrow(sign, schema)


def _digests(docs: DataFrame, n: int) -> DataFrame:
    """Per document: set size and set digest only."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            size, sums = zip(*((len(g), digest(g)) for g in gram_sets(batch.column("text"), n)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(sums, pa.binary())],
                names=["row_key", "doc_id", "n_shingles", "digest"],
            )

    schema = "row_key long, doc_id long, n_shingles long, digest binary"
    return docs.select(_row_key(), "doc_id", "text").mapInArrow(sign, schema)


def digest(grams: np.ndarray) -> bytes:
    """128 bits that tell n-gram sets apart."""
    return np.array([mix(grams).sum(), mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets with this overlap, or at most this overlap, reach the similarity."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """Length and positional filter for two entries of a posting list."""
    size_a, size_b, at_a, at_b = a["size"], b["size"], a["at"], b["at"]
    most = F.least(at_a, at_b) + 1 + F.least(size_a - at_a, size_b - at_b) - 1
    return _similar(F.least(size_a, size_b), size_a, size_b, percent) & _similar(most, size_a, size_b, percent)


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose whole sets are similar enough."""
    side = lambda x: classes.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), F.col("parities").alias(f"parities_{x}"))

    def may_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = map(least_apart, batch.column("parities_a").to_pylist(), batch.column("parities_b").to_pylist())
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            # Sets that differ in d n-grams share (sizes - d) / 2.
            most = (sizes - np.fromiter(apart, np.int64, batch.num_rows)) // 2
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * most >= percent * sizes))

    kept = pairs.distinct().join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "parities_a", "parities_b")
    kept = saved(kept.mapInArrow(may_be_similar, "a long, b long"), "candidates")
    needed = kept.select(F.col("a").alias("class")).union(kept.select("b")).distinct()
    needed = saved(classes.join(needed, "class", "left_semi").select("class", "digest", "first_key"), "candidates")
    n_needed = needed.count()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [*gram_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest(g) for g in found], pa.binary()), pa.array([g.view(np.int64) for g in found], pa.list_(pa.int64()))],
                names=["digest", "grams"],
            )

    # One row of each class is read again, by a key that rows without an id have too.
    keys = needed.select(F.col("first_key").alias("row_key"))
    texts = join_small(docs.select(_row_key(), "text"), keys.distinct(), "row_key", "left_semi", bound_rows=n_needed)
    grams = texts.select("text").mapInArrow(sets, "digest binary, grams array<long>")
    grams = join_small(grams, needed.drop("first_key"), "digest", bound_rows=n_needed)
    grams = saved(grams.select("class", "grams").dropDuplicates(["class"]), "candidates")
    both = kept.join(grams.withColumnsRenamed({"class": "a", "grams": "grams_a"}), "a").join(
        grams.withColumnsRenamed({"class": "b", "grams": "grams_b"}), "b"
    )
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where(_similar(overlap, F.size("grams_a"), F.size("grams_b"), percent)).select("a", "b")


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row of ``docs`` its key, set size, group id and the key of the row that stands for the group."""
    classes = (
        _signatures(docs, n, percent)
        .where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(_id_order("row_key")).getField("row_key").alias("first_key"),
            F.first("n_shingles").alias("size"),
            *(F.first(c).alias(c) for c in ("prefix", "parities", "odd")),
        )
        .withColumn("class", F.monotonically_increasing_id())
    )
    classes = saved(classes, "classes")
    entry = F.struct("class", "size", "at")
    postings = classes.select("class", "size", F.posexplode("prefix").alias("at", "gram")).repartition("gram")
    same = Window.partitionBy("gram")
    hubs = [F.min(F.struct(F.xxhash64("class", F.lit(k)), entry.alias("entry"))).over(same)["entry"] for k in range(HUBS)]
    postings = postings.select("gram", entry.alias("entry"), F.array(*hubs).alias("hubs"), F.count("*").over(same).alias("n"))
    other = lambda hub: (hub["class"] != F.col("entry.class")) & _may_match(hub, F.col("entry"), percent)
    hubs = F.transform(F.filter("hubs", other), lambda hub: hub["class"])
    # With one member at most that is no hub, every two members meet at the hubs.
    unmet = F.size(F.array_distinct(F.transform("hubs", lambda hub: hub["class"]))) + 1 < F.col("n")
    postings = saved(postings.where("n > 1").select("gram", "entry", hubs.alias("hubs"), unmet.alias("unmet")), "postings")
    near = postings.select("entry.class", F.explode("hubs").alias("hub"))
    near = near.select(F.greatest("class", "hub").alias("a"), F.least("class", "hub").alias("b"))
    links = _verified(near, classes, docs, n, percent)
    groups = saved(components(links), "groups")

    # What is left: classes of different groups that share a prefix n-gram.
    entries = postings.where("unmet").select("gram", "entry.*").join(groups.withColumnRenamed("node", "class"), "class", "left")
    entries = entries.withColumn("root", F.coalesce("root", "class"))
    mixed = entries.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    entries = entries.join(mixed.select("gram"), "gram", "left_semi").join(classes.select("class", "odd"), "class")
    entries = saved(entries, "postings")
    x, y = entries.alias("x"), entries.alias("y")
    # The smaller set of a pair needs a shorter prefix only.
    short = F.expr(f"x.at <= x.size - ceil(2 * {percent} * x.size / {100 + percent})")
    ordered = F.expr("x.gram = y.gram AND x.root <> y.root AND (x.size, x.class) < (y.size, y.class)")
    # Each n-gram that only one of two sets has flips one bit of the other's odd counts.
    apart = sum((F.bit_count(F.col("x.odd")[k].bitwiseXOR(F.col("y.odd")[k])) for k in range(_bits(percent) // 64)), F.lit(0))
    sizes = F.col("x.size") + F.col("y.size")
    bits = _similar(F.floor((sizes - apart) / 2), F.col("x.size"), F.col("y.size"), percent)
    places = _may_match(F.struct("x.size", "x.at"), F.struct("y.size", "y.at"), percent)
    rest = x.join(y, ordered & short & places & bits).select(
        F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")
    )
    more = _verified(rest, classes, docs, n, percent)
    groups = components(more.union(groups.select("node", "root")))

    named = classes.select("class", "digest", "doc_id", "first_key").join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min(_id_order("first_key")).getField("first_key").alias("keeper")
    )
    named = named.join(least, "root").select("digest", "component_id", "keeper")
    # Reading the texts again is cheaper than keeping every document's signature until here.
    return _digests(docs, n).join(named, "digest", "left").select(
        "row_key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("keeper", "row_key").alias("keeper")
    )


def _id_order(key: str) -> Column:
    """Rows by id, those without one last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key)


def similar_groups(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
    of fewer than ``n`` words is one n-gram; a null text or one without words has none and
    is linked with nothing. Repeated rows stay repeated. A null ``doc_id`` takes part, but
    names a group only if all its members have none. Other columns are not used.
    """
    return _grouped(docs, n, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``similar_groups`` finds: the one with the smallest ``doc_id``.

    Texts without words belong to no group and stay, except for repeats of one row. Columns
    and values stay as they are.
    """
    grouped = saved(_grouped(docs, n, percent).groupBy("row_key", "keeper").count(), "groups")
    gone = grouped.where("row_key <> keeper").select("row_key")
    again = grouped.where("row_key = keeper AND count > 1").select("row_key")
    keyed = docs.select(F.struct("*").alias("doc"), _row_key())
    single = join_small(keyed, gone.union(again), "row_key", "left_anti", bound_rows=grouped.where("row_key <> keeper OR count > 1").count())
    repeated = join_small(keyed, again, "row_key", "left_semi", bound_rows=again.count()).dropDuplicates(["row_key"])
    return single.union(repeated).select("doc.*")
