"""Groups of near-equal documents: an exact join on the Jaccard similarity of word shingles.

Candidates come from PartEnum signatures. Documents are dealt into bands by
the size of their sets, those near a border into both. A band divides the
domain of shingles into parts; the shingles a document has in one part are one
signature. Of two sets that are similar enough, each difference spoils one part
at most, so they agree in many. A document therefore sends only its largest
parts, one more than differences can spoil, and ``SPARE`` others.

In each bucket of equal signatures all documents are compared with the first,
not all with all, and links join them to components. Most buckets then lie in
one component. In the others, documents that still share ``SPARE`` signatures
with another component meet a second time, by their rarest shingles: two sets
that are similar share one of the rarest fifth of each, and what is left from
there on bounds what they can share. A passage that many texts have comes last
in this order and brings nobody together. Again documents are first compared
with one of each bucket, another one in each round, and only then with those
of other components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import id_filter, id_slot, in_filter, stored
from strata.llm.text_arrays import mix, shingle_sets, text_slices

WORDS = 5
PERCENT = 80
LARGE_BUCKET = 64
LEAST_SHINGLES = 16
SMALL = 64
SPARE = 8
LEADER_ROUNDS = 3
MAP_BITS = 2048


def signatures(shingles: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set of hashes; their low five bits tell the size band.

    Sets of fewer than ``SMALL`` shingles have parts of one shingle. From there on
    a band has as many parts as its smallest set has shingles, which fills more
    than twice the parts that differences can spoil.
    """
    size = len(shingles)
    if not size:
        return shingles
    found, keep = [], size // 4 + SPARE
    band = max(0, size.bit_length() - SMALL.bit_length() + 1)
    bands = [band] if not band or 4 * size >= 5 * (SMALL << band - 1) else [band - 1, band]
    for band in bands:
        if not band:
            marks = mix(shingles + np.uint64(1))
            if len(marks) > keep:
                marks = np.partition(marks, keep - 1)[:keep]
        else:
            part = mix(shingles ^ np.uint64(band)) & np.uint64((SMALL << band - 1) - 1)
            order = np.argsort(part)
            part = part[order]
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            counts = np.diff(first, append=size)
            marks = mix(np.add.reduceat(mix(shingles[order]), first) + part[first])
            if len(marks) > keep:
                # larger parts first, so that a shared passage seldom fills one
                rank = ((np.uint64(255) - counts.clip(0, 255).astype(np.uint64)) << np.uint64(56)) | (marks >> np.uint64(8))
                marks = marks[np.argpartition(rank, keep - 1)[:keep]]
        found.append(marks & ~np.uint64(31) | np.uint64(band))
    return np.concatenate(found)


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + len(shingles)], np.uint64)).view(np.int64)[0])


def bit_map(shingles: np.ndarray) -> bytes:
    """``MAP_BITS`` bits, of which each shingle sets one."""
    bits = np.zeros(MAP_BITS, bool)
    bits[shingles & np.uint64(MAP_BITS - 1)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(maps: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which pairs of sets can be similar, by the rows of their bit maps. Never false for a similar pair.

    A bit that only one set has stands for at least one shingle that the other lacks.
    """
    (a, b), (size_a, size_b) = maps, sizes
    most = np.minimum(size_a - np.bitwise_count(a & ~b).sum(1, dtype=np.int64), size_b - np.bitwise_count(b & ~a).sum(1, dtype=np.int64))
    return 100 * most >= PERCENT * (size_a + size_b - most)


def _sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node) for every row; rows with equal sets share a node, empty sets have none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                sets = [(len(found), _fingerprint(found) if len(found) else None) for found in shingle_sets(data, starts, WORDS)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([node for _, node in sets], pa.int64())], ["doc_id", "n_shingles", "node"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(read, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, node bigint")


def _buckets(docs: DataFrame) -> DataFrame:
    """(mark, node) for every signature that several nodes have."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, starts in text_slices(batch, "text"):
                sets = [found for found in shingle_sets(data, starts, WORDS) if len(found)]
                marks = [signatures(found) for found in sets]
                if marks:
                    nodes = np.repeat(np.array([_fingerprint(found) for found in sets]), [len(each) for each in marks])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks).view(np.int64)), pa.array(nodes)], ["mark", "node"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (mark, node) of the row before, and whether it has gone out
        for batch in batches:
            marks, nodes = (batch.column(c).to_numpy() for c in ("mark", "node"))
            if last:
                marks, nodes = np.concatenate(([last[0]], marks)), np.concatenate(([last[1]], nodes))
            if not len(marks):
                continue
            new = np.concatenate(([True], (marks[1:] != marks[:-1]) | (nodes[1:] != nodes[:-1])))
            marks, nodes = marks[new], nodes[new]
            same = np.concatenate(([False], marks[1:] == marks[:-1], [False]))
            keep = same[1:] | same[:-1]
            sent = bool(last and last[2])
            last = (marks[-1], nodes[-1], bool(keep[-1]) or (sent and len(marks) == 1))
            if sent:
                keep[0] = False
            yield pa.RecordBatch.from_arrays([pa.array(marks[keep]), pa.array(nodes[keep])], ["mark", "node"])

    signed = docs.select("text").mapInArrow(sign, "mark bigint, node bigint")
    return signed.repartition("mark").sortWithinPartitions("mark", "node").mapInArrow(shared, "mark bigint, node bigint")


def _without_chance_meetings(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``buckets`` without documents that are in large ones only by a passage: they have too few of those to be similar to anything there."""
    large = buckets.groupBy("mark").count().where(F.col("count") > LARGE_BUCKET).select("mark", F.lit(True).alias("large"))
    rows = buckets.join(large, "mark", "left").withColumn("band", F.expr("mark & 31"))
    few = rows.where("large").groupBy("node", "band").count().where(F.col("count") < SPARE)
    few = few.join(sets.where(F.col("n_shingles") >= LEAST_SHINGLES).select("node").distinct(), "node").select("node", "band", F.lit(True).alias("few"))
    return rows.join(few, ["node", "band"], "left").where("not (coalesce(large, false) and coalesce(few, false))").select("mark", "node")


def _texts(docs: DataFrame, sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """(node, text, shingles, bits) of one document for each node in a bucket: its text, the size of its set and the set's bit map.

    Most other texts are left out before the shuffle by a bit map of fixed size;
    what it lets through by chance is harmless.
    """
    chosen = sets.join(buckets.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = id_filter(chosen)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(wanted, batch.column("slot").to_numpy())))
            for rows, data, starts in text_slices(batch, "text"):
                sets = [(_fingerprint(found), len(found), bit_map(found)) if len(found) else (None, 0, b"") for found in shingle_sets(data, starts, WORDS)]
                nodes, sizes, maps = zip(*sets, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), rows.column("text"), pa.array(sizes, pa.int64()), pa.array(maps, pa.binary())], ["node", "text", "shingles", "bits"])

    found = docs.select("text", id_slot().alias("slot")).mapInArrow(select, "node bigint, text string, shingles bigint, bits binary")
    return found.where("node is not null").groupBy("node").agg(*(F.first(c).alias(c) for c in ("text", "shingles", "bits")))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have enough in common, counted in full.

    Bit maps, which are much shorter than texts, rule out most others first.
    """

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs.select("a", "b", *(f"{c}_{side}" for c in columns for side in ("a", "b")))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = tuple(np.frombuffer(b"".join(batch.column(f"bits_{side}").to_pylist()), np.uint64).reshape(-1, MAP_BITS // 64) for side in ("a", "b"))
            sizes = tuple(batch.column(f"shingles_{side}").to_numpy() for side in ("a", "b"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(maps, sizes)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                sides = [[found for part in text_slices(rows, c) for found in shingle_sets(part[1], part[2], WORDS)] for c in ("text_a", "text_b")]
                common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides, strict=True)]
                similar = [100 * n >= PERCENT * (len(a) + len(b) - n) for n, a, b in zip(common, *sides, strict=True)]
                yield rows.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = with_both(pairs, "shingles", "bits").mapInArrow(possible, "a bigint, b bigint")
    return with_both(left, "text").mapInArrow(compare, "a bigint, b bigint")


def _names(labels: DataFrame) -> list[DataFrame]:
    return [labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("a", "b")]


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component, size) after the components that ``links`` connect have become one.

    Every component takes the smallest neighbour's name until no link is left
    between two. Names are hashes, so a chain shrinks by a constant share each time.
    """
    while True:
        names = _names(labels)
        links = stored(links.join(names[0], "a").join(names[1], "b").where("of_a <> of_b").select("a", "b", "of_a", "of_b"), "links")
        if links.isEmpty():
            return labels
        ends = links.select("of_a", "of_b").union(links.select("of_b", "of_a"))
        least = ends.groupBy(F.col("of_a").alias("component")).agg(F.min("of_b").alias("least"))
        labels = stored(labels.join(least, "component", "left").select("node", F.least("component", "least").alias("component"), "size"), "labels")
        links = links.select("a", "b")


def _of_open(rows: DataFrame) -> DataFrame:
    """The rows (mark, component, ...) of buckets that more than one component is in."""
    open_marks = rows.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("mark")
    return rows.join(open_marks, "mark")


def _with_leaders(rows: DataFrame, order: str) -> DataFrame:
    """Pairs (a, b) of every node in an open bucket with the bucket's first by ``order``."""
    rows = stored(_of_open(rows), "open-buckets")
    first = rows.groupBy("mark").agg(F.min_by(F.struct("node", "component", "size"), F.expr(order)).alias("first"))
    pairs = rows.join(first, "mark").where("component <> first.component").where(f"100 * least(size, first.size) >= {PERCENT} * greatest(size, first.size)")
    return pairs.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()


def _open_nodes(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The nodes that may be similar to one of another component: they share ``SPARE`` signatures of a band with it, or are small."""
    rows = _of_open(buckets.join(labels, "node"))
    return rows.groupBy("node", F.expr("mark & 31")).agg(F.count("*").alias("shared"), F.max("size").alias("size")).where(f"shared >= {SPARE} or size < {LEAST_SHINGLES}").select("node").distinct()


def _rare_shingles(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(mark, node, size, rest): the shingles of ``nodes`` that can be the rarest one shared with a similar node.

    ``rest`` counts the shingles of the node that are at least as common, this
    one included: no more can be shared if this is the rarest.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                sets = list(shingle_sets(data, starts, WORDS))
                counts = [len(found) for found in sets]
                nodes = np.repeat(rows.column("node").to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(nodes), pa.array(np.repeat(counts, counts))], ["mark", "node", "size"])

    rows = stored(texts.join(nodes, "node").select("node", "text").mapInArrow(split, "mark bigint, node bigint, size bigint"), "shingles")
    counts = rows.groupBy("mark").agg(F.count("*").alias("nodes")).where("nodes > 1")
    rest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("nodes"), F.desc("mark")))
    return rows.join(counts, "mark").select("mark", "node", "size", rest.alias("rest")).where(f"100 * rest >= {PERCENT} * size")


def _between_components(rare: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that have enough shingles left from a shared one on."""
    rows = stored(_of_open(rare.join(labels.drop("size"), "node")), "open-shingles")
    small, large = (rows.select("mark", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "rest", "component"))) for side in ("a", "b"))
    # the smaller set of a similar pair lacks the least
    small = small.where(f"{100 + PERCENT} * rest_a >= {2 * PERCENT} * size_a")
    pairs = small.join(large, "mark").where("component_a <> component_b and (size_a, node_a) < (size_b, node_b)")
    pairs = pairs.where(f"{100 + PERCENT} * least(rest_a, rest_b) >= {PERCENT} * (size_a + size_b)")
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their sets of five-word shingles are at least 80 %
    alike; a component's id is its smallest doc_id. A shorter text is one
    shingle; null texts and those without words link with nothing.
    """
    sets = stored(_sets(docs), "shingle-sets")
    buckets = stored(_without_chance_meetings(stored(_buckets(docs), "signatures"), sets), "buckets")
    texts = stored(_texts(docs, sets, buckets), "candidate-texts")
    sizes = sets.groupBy("node").agg(F.max("n_shingles").alias("size"))
    labels = stored(buckets.select("node").distinct().join(sizes, "node").select("node", F.col("node").alias("component"), "size"), "labels")
    labels = _joined(labels, _similar(_with_leaders(buckets.join(labels, "node"), "node"), texts))
    rare = stored(_rare_shingles(texts, _open_nodes(buckets, labels)), "rare-shingles")
    for turn in range(LEADER_ROUNDS):
        labels = _joined(labels, _similar(_with_leaders(rare.join(labels.drop("size"), "node"), f"xxhash64(mark, node, {turn})"), texts))
    labels = _joined(labels, _similar(_between_components(rare, labels), texts))
    members = sets.join(labels.drop("size"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that repeat its id and text one stays; rows that share its id but
    not its text all stay.
    """
    kept = near_copies(docs).where("doc_id <=> component_id").groupBy("doc_id").count()

    def rows(which: str) -> DataFrame:
        return docs.alias("docs").join(kept.where(which).alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")

    return rows("count = 1").unionByName(rows("count > 1").dropDuplicates(["doc_id", "text"]))
