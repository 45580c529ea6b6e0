"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of 5-word shingles.  Instead of many independent hash
tables with long keys, a few short sketches of three minimum hashes each are
computed, and every *pair* of sketches forms the key of a table: 18 sketches
(54 hashes) give 153 tables of 6 hashes, which independently would take 918.
Documents that agree in two sketches are candidates, and every link is
confirmed on the full sets.  First each document meets only the leading
document of its tables; then those that share a key and are still unconnected
meet each other.  Texts that merely have a passage in common therefore never
form one large group.  A pair at similarity 0.75 is missed with
probability below 0.001, at 0.8 below 0.0001.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.components import connected_components
from razao.llm.textbytes import LOWER, SpanHashes, mix, pieces, word_spans
from razao.session import work_dir

SHINGLE = 5
SKETCHES = 18
SKETCH_HASHES = 3
SIMILARITY = 75   # percent
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 400_000

_ODD = mix(np.arange(1, 2 * SKETCHES * SKETCH_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_WEIGHTS = mix(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and their number before each text.

    A text of fewer than five words has its whole word sequence as one shingle.
    """
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    words = np.append(SpanHashes(data)(starts, ends), np.zeros(SHINGLE, np.uint64))
    counts = np.diff(before)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(bounds[-1]) + np.repeat(before[:-1] - bounds[:-1], shingles)
    stop = np.repeat(before[1:], shingles)
    total = np.zeros(len(first), np.uint64)
    for j in range(SHINGLE):
        total += np.where(first + j < stop, words[first + j] * _WEIGHTS[j], np.uint64(0))
    return mix(total), bounds


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of sketches for each text that has shingles."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    short, lowest = (hashes >> np.uint64(32)).astype(np.uint32), []
    for k in range(SKETCHES * SKETCH_HASHES):
        lowest.append(np.minimum.reduceat(short * _ODD[2 * k] + _ODD[2 * k + 1], heads)
                      if len(heads) else np.zeros(0, np.uint32))
    lowest = np.array(lowest, np.uint64).reshape(SKETCHES, SKETCH_HASHES, -1)
    result = np.zeros((len(heads), SKETCHES), np.uint64)
    for j in range(SKETCH_HASHES):
        result = mix(result * np.uint64(31) + lowest[:, j].T + np.uint64(j + 1))
    return result


SIGNATURE = "doc_id bigint, n_shingles bigint, content bigint, sketches array<bigint>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in pieces(batch.column(1)):
            hashes, bounds = shingle_hashes(data, offsets)
            sizes, content = np.zeros(high - low, np.int64), np.zeros(high - low, np.uint64)
            for row in range(high - low):
                own = np.unique(hashes[bounds[row]:bounds[row + 1]])
                sizes[row] = len(own)
                content[row] = mix(own).sum(dtype=np.uint64)
            filled = np.concatenate([[0], np.cumsum(sizes > 0)]) * SKETCHES
            values = sketches(hashes, bounds).astype(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(sizes), pa.array(content.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(filled.astype(np.int32)), pa.array(values))],
                ["doc_id", "n_shingles", "content", "sketches"])


def table_keys(signatures: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key, first): the keys of each document that other documents have too.

    ``signatures`` holds one doc_id, n_shingles and sketches for each distinct
    set; ``first`` is the smallest doc_id with the key.  Sketches that no other
    document has cannot match and form no keys.
    """
    spread = signatures.select("doc_id", "n_shingles", F.posexplode("sketches").alias("sketch", "value"))
    common = (spread.groupBy("sketch", "value").agg(F.count("*").alias("docs"))
              .where("docs > 1").select("sketch", "value"))
    tables = F.expr("""explode(flatten(transform(shared, (x, place) ->
        transform(slice(shared, place + 2, size(shared)), y ->
                  xxhash64(x.sketch, x.value, y.sketch, y.value)))))""")
    keys = (spread.join(common, ["sketch", "value"]).groupBy("doc_id", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("sketch", "value"))).alias("shared"))
            .where("size(shared) > 1").select("doc_id", "n_shingles", tables.alias("key")).checkpoint())
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    return keys.join(first.where("docs > 1").drop("docs"), "key").checkpoint()


def link_sets(ids: np.ndarray, side: np.ndarray, hashes: np.ndarray,
              bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all documents with similar enough sets.

    Documents of side 0 are compared with those of side 1, or with each other
    if there is no side 1, by counting common shingles in matrix products.
    Every document is linked to the smallest one that it reaches, so there are
    fewer links than documents, however dense the group is.
    """
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(own) for own in sets])
    shingle, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    useful = np.bincount(number, minlength=len(shingle)) > 1
    place = np.cumsum(useful) - 1
    owner, number = owner[useful[number]], place[number[useful[number]]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if (side == 1).any() else left
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(useful.sum()), 2048):
        a, b = np.searchsorted(number, [low, low + 2048])
        present = np.zeros((len(ids), 2048), np.float32)
        present[owner[a:b], number[a:b] - low] = 1
        common += present[left] @ present[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    rows, columns = np.nonzero(100 * common >= SIMILARITY * union)
    rows, columns = left[rows], right[columns]
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, rows, before[columns])
        np.minimum.at(lowest, columns, lowest[rows])
        if (lowest == before).all():
            break
    linked = lowest < ids
    return ids[linked], lowest[linked]


def _compare_blocks(group: pa.Table) -> pa.Table:
    found = [(shingle_hashes(data, offsets)) for _, _, data, offsets in pieces(group.column("text"))]
    counts = np.concatenate([np.diff(bounds) for _, bounds in found])
    a, b = link_sets(group.column("doc_id").to_numpy(), group.column("side").to_numpy(),
                     np.concatenate([hashes for hashes, _ in found]),
                     np.concatenate([[0], np.cumsum(counts)]))
    return pa.table({"a": a, "b": b})


def _blocks(docs: str, shingles: str) -> Column:
    """How many blocks of about BLOCK_DOCS documents and BLOCK_SHINGLES shingles hold a group."""
    return F.greatest(F.ceil(F.col(docs) / BLOCK_DOCS), F.ceil(F.col(shingles) / BLOCK_SHINGLES))


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _meet(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) of the documents that meet in a group (family, low, high)."""
    return (meetings.join(texts, "doc_id")
            .groupBy("family", "low", "high").applyInArrow(_compare_blocks, "a bigint, b bigint"))


def closest_leaders(keys: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, leader): of the first documents of its keys, the one with most of them."""
    return (keys.where("doc_id <> first").groupBy("doc_id", "n_shingles", "first").agg(F.count("*").alias("common"))
            .groupBy("doc_id", "n_shingles").agg(F.max(F.struct("common", (-F.col("first")).alias("order"))).alias("best"))
            .select("doc_id", "n_shingles", (-F.col("best.order")).alias("leader")))


def leader_links(led: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents and their leaders, by their full shingle sets.

    The followers of one leader are dealt into blocks, and each block gets a
    copy of the leader's text.
    """
    blocks = (led.groupBy("leader").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
              .select("leader", _blocks("docs", "shingles").alias("blocks")))
    followers = led.join(blocks, "leader").select(
        "doc_id", F.col("leader").alias("family"), _dealt(F.col("blocks")).alias("low"), F.lit(1).alias("side"))
    leaders = blocks.select(F.col("leader").alias("doc_id"), F.col("leader").alias("family"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("low"),
                            F.lit(0).alias("side"))
    return _meet(followers.unionByName(leaders).withColumn("high", F.col("low")), texts)


def remaining_links(keys: DataFrame, led: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a key but are not connected yet.

    ``components`` (node, component) holds what the leaders connected.  A key
    whose documents are all connected has nothing to add, and keys with the
    same documents are compared once.  Elsewhere the largest component of a key
    meets the other documents, and these meet each other too.  Large keys are
    dealt into blocks that meet in pairs, so no task holds one whole.
    """
    placed = (keys.join(components, F.col("doc_id") == F.col("node"), "left")
              .select("key", "first", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    parts = placed.groupBy("key", "first", "component").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"), F.max("doc_id").alias("last"),
        F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("mark2"))
    mixed = (parts.groupBy("key", "first").agg(
        F.max(F.struct("docs", "shingles", "component")).alias("main"), F.count("*").alias("parts"),
        F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"), F.max("last").alias("last"),
        F.bit_xor("mark").alias("mark"), F.bit_xor("mark2").alias("mark2")).where("parts > 1"))
    mixed = (mixed.groupBy("mark", "mark2", "docs", "shingles", "first", "last")
             .agg(F.min(F.struct("key", "main")).alias("one"))
             .select("one.*", "docs", "shingles", "first", "last"))
    # A leader and one follower have met already.
    met = led.select(F.col("doc_id").alias("last"), F.col("leader").alias("first"), F.lit(2).cast("long").alias("docs"))
    mixed = (mixed.join(met, ["first", "last", "docs"], "left_anti")
             .withColumn("rest_docs", F.col("docs") - F.col("main.docs"))
             .withColumn("rest_shingles", F.col("shingles") - F.col("main.shingles"))
             .select("key", F.col("main.component").alias("main"), (_blocks("docs", "shingles") == 1).alias("small"),
                     _blocks("main.docs", "main.shingles").alias("mains"),
                     _blocks("rest_docs", "rest_shingles").alias("rests")))
    zero = F.lit(0).cast("long")
    in_main = F.col("component") == F.col("main")
    dealt = (placed.join(mixed, "key")
             .withColumn("block", F.when(F.col("small"), zero).when(in_main, _dealt(F.col("mains")))
                         .otherwise(F.col("mains") + _dealt(F.col("rests"))))
             .withColumn("other", F.explode(
                 F.when(F.col("small"), F.array(zero))
                 .otherwise(F.sequence(F.when(in_main, F.col("mains")).otherwise(zero),
                                       F.col("mains") + F.col("rests") - 1)))))
    return _meet(dealt.select("doc_id", F.col("key").alias("family"), F.least("block", "other").alias("low"),
                              F.greatest("block", "other").alias("high"),
                              (F.col("block") > F.col("other")).cast("int").alias("side")), texts)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when they share at least 75 % of their distinct
    shingles; ``component_id`` is the smallest doc_id reachable over links and
    ``kept`` marks that document.  Null texts and texts without words have no
    shingles, link with nothing and are kept.  Rows with one doc_id count as
    one document; rows without a doc_id are kept and link with nothing.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_sign, SIGNATURE).checkpoint()
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("content", "n_shingles")
            .agg(F.min(F.struct("doc_id", "sketches")).alias("one"))
            .select("content", "n_shingles", "one.*"))
    # Repeated rows are one document.
    keys = table_keys(sets)
    texts = (docs.join(keys.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    led = closest_leaders(keys).checkpoint()
    near = leader_links(led, texts).checkpoint()
    far = remaining_links(keys, led, connected_components(near), texts)
    same = (signed.where("n_shingles > 0 and doc_id is not null").select("doc_id", "content", "n_shingles")
            .join(sets.select("content", "n_shingles", F.col("doc_id").alias("first")), ["content", "n_shingles"])
            .where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = connected_components(near.unionByName(far).unionByName(same))
    return (signed.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, with all its columns.

    It is the row with the smallest doc_id.  Texts are compared whatever their
    doc_id: repeated rows and equal texts without a doc_id leave one row, and
    different texts under one doc_id all stay.  Rows without words stay too,
    one for each doc_id and text.
    """
    # Names each distinct pair of doc_id and text; only rows that repeat share one.
    place = F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), "text", F.col("text").isNull())
    found = (near_duplicates(docs.select(place.alias("doc_id"), "text"))
             .groupBy(F.col("doc_id").alias("place"))
             .agg(F.min("component_id").alias("component"), F.count("*").alias("copies")))
    owners = docs.select(place.alias("place"), "doc_id").groupBy("place").agg(F.min("doc_id").alias("owner"))
    found = found.join(owners, "place").checkpoint()
    chosen = (found.groupBy("component")
              .agg(F.min(F.struct(F.col("owner").isNull(), "owner", "place")).alias("one"))
              .select("one.place").checkpoint())
    dropped = found.join(chosen, "place", "left_anti").select("place")
    repeated = found.where("copies > 1").join(chosen, "place", "left_semi").select("place").checkpoint()

    columns = [F.col(f"`{name}`") for name in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), place.alias("place"))
    kept = rows.join(dropped.unionByName(repeated), "place", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, "place", "left_semi").dropDuplicates(["place"]))
    return kept.select("row.*")
