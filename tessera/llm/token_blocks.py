"""Token ids of a corpus in a compact binary format, and back.

The corpus is one long sequence of ids in document order, each document
ending with an end id.  It is stored as a Parquet table of blocks
that decode on their own.  In a block, ids are ranked by their frequency
there, so that the most frequent take one byte and all others two to four.
The byte counts stand apart from the bytes, two bits per id, four ids to a
control byte; a 256-row table turns control bytes into positions, and numpy
decodes a block without a loop over ids.

Columns of a block: ``part`` and ``block`` give the order, ``docs`` the
document ids with their id counts, ``ranked`` the ids by frequency (32-bit),
``control`` and ``data`` the coded ranks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import broadcast_if_small
from tessera.session import new_output_dir

END_ID = 2
BLOCK_IDS = 2_000_000
#: Widths in bytes of the four ids behind each control byte.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
#: Marks that a vocabulary parts from the letters before them; an apostrophe may begin a short form instead.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LINE_ENDS = re.compile("(\n+)")


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked, control, data) of 32-bit ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[order] = np.arange(len(order))
    ranks = rank[ids]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    octets = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return (order.astype("<u4").tobytes(), control.tobytes(),
            octets[np.arange(4) <= extra[:, None]].tobytes())


def decode_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids behind coded ranks."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    octets = np.append(np.frombuffer(data, np.uint8), np.zeros(4, np.uint8))
    first = np.cumsum(widths) - widths
    ranks = octets[first].astype(np.uint32)
    for k in (1, 2, 3):
        wider = np.flatnonzero(widths > k)
        ranks[wider] |= octets[first[wider] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


class Spelling(dict):
    """How a byte-level vocabulary writes a character, by code point; filled as characters occur."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordEncoder:
    """Encodes texts with a byte-level vocabulary, each word once as long as it is remembered.

    Such a vocabulary splits a text before the blank that precedes a word,
    between letters and marks, and at line ends, so the parts are encoded on
    their own.  Words of letters go straight to the vocabulary's merge rules;
    whatever is harder to split is encoded as a whole.  Special tokens in a
    text get their own ids, as is the library's default.

    Words are remembered in two generations: once the recent one holds
    ``cache_words``, it replaces the older one, so words stay that occur again.
    """

    def __init__(self, content: str, cache_words: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.cache_words = Tokenizer.from_str(content), cache_words
        self.merge, self.spelling = self.tokenizer.model.tokenize, Spelling()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def between(self, marks: str) -> bytes:
        """Ids of marks or line ends; there are few different ones."""
        if marks not in self.marks:
            if len(self.marks) > self.cache_words:
                self.marks = {"": b""}
            self.marks[marks] = self.whole(marks)
        return self.marks[marks]

    def letters(self, word: str, after_blank: bool = True) -> bytes | None:
        """Ids of a word of letters and the marks behind it; None for other words."""
        stem = word.rstrip(MARKS)
        if not stem.isalpha():
            return None
        # No word holds a blank, so a blank at the end tells words without one before them.
        key = stem if after_blank else stem + " "
        ids = self.recent.get(key) or self.older.get(key)
        known = ids is not None
        if not known:
            spelled = stem if stem.isascii() else stem.translate(self.spelling)
            ids = array("I", [t.id for t in self.merge(self.spelling[32] + spelled if after_blank else spelled)]).tobytes()
        self.recent[key] = ids
        if len(word) > len(stem):
            ids += self.marks.get(word[len(stem):]) or self.between(word[len(stem):])
            if known and after_blank:
                self.recent[word] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of the text between two blanks, with the first of them."""
        if "\n" not in word:
            found = [self.letters(word)]
        else:
            first, *pieces = LINE_ENDS.split(word)
            found = [self.letters(first)]
            for ends, piece in zip(pieces[::2], pieces[1::2]):
                # The last line end before a word stands apart from those before it.
                found += [self.between(ends[:-1]), self.between(ends[-1]), self.letters(piece, after_blank=False)]
        if None in found:
            found = [self.older.get(word) or self.whole(" " + word)]
            self.recent[word] = found[0]
        return b"".join(found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [(t or "").split(" ") for t in texts]
        words = [w for parts in split for w in parts[1:]]
        found = list(map(self.recent.get, words))
        odd = set()
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            if not word or word[0].isspace():
                odd.add(i)
                found[i] = b""
            else:
                found[i] = self.recent.get(word) or self.word(word)
        if len(self.recent) > self.cache_words:
            self.older, self.recent = self.recent, {}
        out, at = [], 0
        for text, parts in zip(texts, split):
            end = at + len(parts) - 1
            # A blank before other white space can't be split off.
            whole = odd and not odd.isdisjoint(range(at, end))
            out.append(self.whole(text) if whole else self.whole(parts[0]) + b"".join(found[at:end]))
            at = end
        return out


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS,
                       part_chars: int = 16_000_000, order: Column | None = None) -> None:
    """Encode whole texts and write them as blocks, in ascending ``order``, by default of the id.

    Null and empty texts are a single end id.  Rows with a null order come
    first; rows that repeat an id are all written.  A part holds about
    ``part_chars`` characters; a block ends after the document that brings it
    to ``block_ids``.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        state = spark.sparkContext.broadcast({"content": file.read()})
    id_type = docs.schema[id_col].dataType.simpleString()
    ending = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # A Python worker keeps its encoder for the tasks that follow.
        encoder = state.value.get("encoder") or state.value.setdefault("encoder", WordEncoder(state.value["content"]))
        keys, pieces, number = [], [], 0

        def block() -> pd.DataFrame:
            ranked, control, data = encode_ids(np.frombuffer(b"".join(pieces), "<u4"))
            sizes = [len(p) // 4 for p in pieces]
            return pd.DataFrame({"block": [number], "docs": [[{"id": k, "n": n} for k, n in zip(keys, sizes)]],
                                 "n_ids": [sum(sizes)], "ranked": [ranked], "control": [control], "data": [data]})

        waiting = 0
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = batch.iloc[start:start + 100]
                for key, ids in zip(rows["id"].astype(object), encoder.encode(list(rows["text"]))):
                    keys.append(None if pd.isna(key) else key)
                    pieces.append(ids + ending)
                    waiting += len(ids) // 4 + 1
                    if waiting >= block_ids:
                        yield block()
                        keys, pieces, number, waiting = [], [], number + 1, 0
        if keys:
            yield block()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       (F.col(id_col) if order is None else order).alias("order"))
    characters = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = int(characters // part_chars) + 1
    # Rows without an order are dealt by their text, so that many of them don't meet in one task.
    order = ["order", F.when(F.col("order").isNull(), F.xxhash64("text"))]
    (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order, "id", "text").select("id", "text")
     .mapInPandas(encode, f"block int, docs array<struct<id:{id_type},n:long>>, n_ids long,"
                          " ranked binary, control binary, data binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str, id_name: str = "doc_id") -> DataFrame:
    """(id, start, ids) per document; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (blocks.select("part", "block", within.alias("before_block"), "n_ids").join(before, "part")
              .select("part", "block", (F.col("before_part") + F.col("before_block")).alias("start")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.array([d["n"] for d in row.docs])
                ids = decode_ids(row.ranked, row.control, row.data, row.n_ids)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"id": [d["id"] for d in row.docs], "start": row.start + ends - sizes,
                                    "ids": [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, sizes)]})

    return (blocks.join(broadcast_if_small(starts), ["part", "block"])
            .mapInPandas(decode, f"id {id_type}, start long, ids binary").withColumnRenamed("id", id_name))


def token_digest(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 order: Column | None = None) -> DataFrame:
    """Write ``docs`` as token blocks in ascending ``order``, by default of the id, read them back, and sum up each document.

    Returns (id, start, n_tokens, ids_crc32), the checksum over the ids as
    little-endian 32-bit integers.
    """
    path = new_output_dir(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, tokenizer_file, id_col, text_col, order=order)
    return read_token_blocks(docs.sparkSession, path, id_col).select(
        id_col, "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
