"""Exact histogram of encoded text lengths, and what it says about context limits.

Documents are encoded once and counted by length.  Suffix sums over the small
histogram then give, for every context limit, how many documents fit, how many
tokens are left after truncation, and the quantile that the limit stands for.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How the byte-pair vocabularies split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# White space as the patterns know it, in runs too long for their look-ahead.
LONG_GAP = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}"
GAP_CHARS = 10_000


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file of base64 tokens; by default one from TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoded_length(encoding: tiktoken.Encoding, text: str, gap_chars: int = GAP_CHARS) -> int:
    """The number of tokens of a text, however long its white space is.

    SPLIT_PATTERN takes a run of white space as one part, but for its last
    character if a word follows, which starts the next part.  Runs of
    ``gap_chars`` or more are cut out there and encoded without the pattern.
    """
    total = low = 0
    for gap in re.finditer(LONG_GAP % gap_chars, text):
        high = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[low:gap.start()]))
        total += len(encoding._encode_single_piece(text[gap.start():high]))
        low = high
    return total + len(encoding.encode_ordinary(text[low:]))


def length_histogram(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return n_tokens and n_docs: how many texts are encoded in that many tokens.

    A null text has length 0; very long texts are encoded whole.  The vocabulary, under 1 MB, goes to the tasks
    with the function.  Each task counts its lengths before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        for batch in batches:
            sizes = [encoded_length(encoding, text.as_py() or "") for text in batch.column(0)]
            length, number = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(number)],
                                             ["n_tokens", "n_docs"])

    return (docs.select("text").mapInArrow(count, "n_tokens bigint, n_docs bigint")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answer every context limit that is the length of some document.

    For a limit of ``n_tokens``: ``n_docs`` of exactly that length,
    ``docs_longer`` that are cut, ``tokens_kept`` in all when longer ones are
    truncated, ``tokens_total`` untruncated, and ``quantile``, the share of
    documents that fit whole.  Between two lengths ``tokens_kept`` grows by
    ``docs_longer`` with each token, so limits in between follow exactly.

    The window runs over distinct lengths.  Texts of L different lengths hold
    at least L * (L - 1) / 2 tokens, so there are few of them at any size.
    """
    rising = Window.orderBy("n_tokens")
    longer = rising.rowsBetween(1, Window.unboundedFollowing)
    fitting = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (histogram
            .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_kept", F.sum(tokens).over(fitting)
                        + F.col("n_tokens") * F.col("docs_longer"))
            .withColumn("tokens_total", F.sum(tokens).over(everything))
            .withColumn("quantile", F.sum("n_docs").over(fitting)
                        / F.sum("n_docs").over(everything)))
