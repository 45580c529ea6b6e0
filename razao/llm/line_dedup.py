"""Lines that many documents share, such as menus, licences and footers.

Only hashes of lines travel.  They are partitioned by ranges of the hash and
sorted by document and position within, so one pass over each range sees the
places of a line in order and numbers the documents that hold it.  What comes
back to a document is a bitmap of the lines it keeps, not text.

A few lines can hold a large share of all places.  Their hashes are found by a
frequent-items sketch and spread over slices by document; the counts of their
slices are added up afterwards.  The sketch decides how work is spread, never
what is dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.llm.words import SPACES
from razao.session import scratch_path

MIN_DOCS = 10
HOT_SHARE = 1000     # a line is hot if it takes more than a 1000th of all places
SLICES = 64          # of each hot line
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DOCUMENT = ["doc_id", "content"]
LINE = ["high", "low"]
WORD = 64            # lines in one word of a bitmap


def line_key(line: Column) -> Column:
    """A line as it is compared: without white space at its ends, A-Z in lower case.

    Trimming and ``translate`` walk through single characters, so lines that
    need neither take the faster way.
    """
    ends = reduce(or_, [line.startswith(space) | line.endswith(space) for space in SPACES])
    trimmed = F.when(ends, F.btrim(line, F.lit(SPACES))).otherwise(line)
    only_ascii = F.octet_length(line) == F.length(line)
    return F.when(only_ascii, F.lower(trimmed)).otherwise(F.translate(trimmed, CAPITALS, CAPITALS.lower()))


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_places(docs: DataFrame) -> DataFrame:
    """(doc_id, content, line, high, low): where each line that is not blank stands.

    ``content`` is a hash of the text, which tells documents without an id
    apart; ``high`` and ``low`` are 128 bits of hash of the line.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("content"),
                        F.posexplode(text_lines(F.col("text"))).alias("line", "value"))
    keys = lines.select(*DOCUMENT, "line", line_key(F.col("value")).alias("key")).where("key != ''")
    return keys.select(*DOCUMENT, "line", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def hot_hashes(places: DataFrame) -> list[int]:
    """At most HOT_SHARE hashes: those of lines with the largest shares of all places."""
    found = places.agg(F.count("*").alias("places"),
                       F.expr(f"approx_top_k(high, {HOT_SHARE}, {100 * HOT_SHARE})").alias("top")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] * HOT_SHARE > found["places"]]


def common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """(doc_id, content, line): all places of lines that at least ``min_docs`` documents hold.

    With ``keep_first`` the first place of each line, by doc_id and position,
    is not among them.
    """
    # Written once, since looking for hot lines and for range bounds reads them too.
    path = scratch_path(docs.sparkSession, "line-places")
    line_places(docs).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    hot = hot_hashes(places)
    sliced = F.col("high").isin(hot)
    slice_of = F.when(sliced, F.pmod(F.xxhash64(*DOCUMENT), F.lit(SLICES))).otherwise(0).cast("int")
    same_line = Window.partitionBy(*LINE, "slice")
    counted = (places.withColumn("slice", slice_of).repartitionByRange("high", "slice")
               .withColumn("nth_place", F.row_number().over(same_line.orderBy(*DOCUMENT, "line")))
               .withColumn("nth_document", F.dense_rank().over(same_line.orderBy(*DOCUMENT)))
               .withColumn("docs", F.max("nth_document").over(same_line)))
    path = scratch_path(docs.sparkSession, "common-lines")
    counted.where(sliced | (F.col("docs") >= min_docs)).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # One row for each hot line, so no more than a few thousand bytes.
    place = F.struct(*DOCUMENT, "line")
    totals = (found.where(sliced & (F.col("nth_place") == 1)).groupBy(*LINE)
              .agg(F.sum("docs").alias("all_docs"), F.min(place).alias("first")))
    spread = found.where(sliced).join(F.broadcast(totals), LINE).where(F.col("all_docs") >= min_docs)
    whole = found.where(~sliced)
    if keep_first:
        spread, whole = spread.where(~place.eqNullSafe(F.col("first"))), whole.where("nth_place > 1")
    return whole.select(*DOCUMENT, "line").unionByName(spread.select(*DOCUMENT, "line"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """(doc_id, content, keep): one bitmap for each document that loses lines.

    A bitmap lists words of 64 lines, a set bit for a line that stays.  Words
    that keep all their lines are left out; ``skip`` counts those before a word.
    """
    words = (dropped.groupBy(*DOCUMENT, F.floor(F.col("line") / WORD).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD})")).alias("gone")))
    listed = words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("words"))
    gaps = F.transform("words", lambda word, i: F.struct(
        (word["word"] - F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1) - 1).alias("skip"),
        F.bitwise_not(word["gone"]).alias("bits")))
    return listed.select(*DOCUMENT, gaps.alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bits are set; those after the last word of the bitmap stay too."""
    full = F.flatten(F.transform(keep, lambda word: F.concat(
        F.array_repeat(F.lit(-1).cast("bigint"), word["skip"]), F.array(word["bits"]))))

    def stays(bits: Column, i: Column) -> Column:
        word = F.coalesce(F.get(bits, F.floor(i / WORD).cast("int")), F.lit(-1).cast("bigint"))
        return F.getbit(word, i % WORD) == 1

    # As a lambda variable the unpacked bitmap is computed once, not once for each line.
    return F.transform(F.array(full), lambda bits: F.filter(lines, lambda line, i: stays(bits, i)))[0]


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """The documents without lines that at least ``min_docs`` of them hold.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  Blank lines always stay, and so does the text of a document that
    loses nothing.  ``n_dropped`` tells how many lines a document lost; a
    column of that name is replaced.

    Repeated rows (same doc_id and text) count as one document and all get the
    same result.  Rows without a doc_id are documents of their own if their
    texts differ.  A null text has nothing to lose and stays null, a text that
    loses all lines becomes empty, and an empty table gives no rows.
    """
    bitmaps = keep_bitmaps(common_lines(docs, min_docs, keep_first)).select(
        F.struct(*DOCUMENT).alias("_document"), F.col("keep").alias("_keep"))
    lost = F.aggregate("_keep", F.lit(0).cast("bigint"), lambda n, word: n + WORD - F.bit_count(word["bits"]))
    text = F.when(F.col("_keep").isNull(), F.col("text")).otherwise(
        F.array_join(kept_lines(text_lines(F.col("text")), F.col("_keep")), "\n"))
    document = F.struct(F.col("doc_id"), F.xxhash64("text").alias("content"))
    return (docs.join(bitmaps, document.eqNullSafe(F.col("_document")), "left")
            .withColumns({"text": text, "n_dropped": F.coalesce(lost, F.lit(0).cast("bigint"))})
            .drop("_document", "_keep"))


def line_report(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document: its lines, how many it loses and the checksum of what is left."""
    docs = docs.select("doc_id", "text", F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"))
    return drop_common_lines(docs, min_docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
