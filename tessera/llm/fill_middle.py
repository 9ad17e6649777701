"""Fill-in-the-middle examples: a text is cut in three and its middle put last.

Cuts are drawn in code points, but texts are cut as UTF-8 bytes.  Almost all
characters take one byte, so only the others are recorded: where they stand
and how many bytes they take in excess.  A binary search in this sparse index
turns a code-point cut into a byte cut, or back; in a stretch without such
characters both differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class TextBytes:
    """The texts of an Arrow column as bytes, with the index of their multibyte characters."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        first = int(self.offsets[0])
        self.data = memoryview(data or b"")[first:int(self.offsets[-1])]
        self.offsets = self.offsets - first
        octets = np.frombuffer(self.data, np.uint8)
        self.at_byte = np.flatnonzero(octets >= 0xC0)
        lead = octets[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_char = self.at_byte - self.excess[:-1]
        self.first_char = self.chars(self.offsets)

    def chars(self, at_byte: np.ndarray) -> np.ndarray:
        """How many characters of all texts start before these bytes."""
        return at_byte - self.excess[np.searchsorted(self.at_byte, at_byte)]

    def bytes(self, at_char: np.ndarray) -> np.ndarray:
        """The first byte of these characters, counted over all texts."""
        return at_char + self.excess[np.searchsorted(self.at_char, at_char)]


def as_strings(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


def draw_cuts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
              share: float = 0.9, suffix_first: float = 0.2) -> DataFrame:
    """(id, text, n, form, cut, next_cut): how each text is to be cut, drawn from a hash of ``seed`` and the id.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) for a part ``suffix_first`` of the cut texts, or ``plain``: empty
    texts, those that hold a marker already, and all but a part ``share`` of
    the rest.  Both shares count in whole percent.  A null text is an empty
    one.  Rows with equal ids get equal draws; a null id draws as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), F.length(text).cast("long").alias("n"), digest.alias("digest"))

    def draw(k: int, below: Column | int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") % below

    plain = (F.col("n") == 0) | (draw(2, 100) >= round(100 * share))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(F.col("text"), F.lit(marker))
    form = F.when(plain, "plain").when(draw(3, 100) < round(100 * suffix_first), "spm").otherwise("psm")
    cuts = [draw(0, F.col("n") + 1), draw(1, F.col("n") + 1)]
    return rows.select(id_col, "text", "n", form.alias("form"), F.least(*cuts).alias("cut"), F.greatest(*cuts).alias("next_cut"))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) per row of ``docs``.

    ``options`` are those of :func:`draw_cuts`.  Lengths are in code points,
    and null where the form is ``plain``; the output is then the text itself.
    Other columns are neither read nor returned.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBytes(batch["text"])
            cuts = [texts.bytes(texts.first_char[:-1] + batch[c].to_numpy()).tolist() for c in ("cut", "next_cut")]
            bounds, outputs = texts.offsets.tolist(), []
            for form, start, cut, next_cut, end in zip(batch["form"].to_pylist(), bounds, *cuts, bounds[1:]):
                if form == "plain":
                    outputs.append(bytes(texts.data[start:end]))
                    continue
                parts = [marks[0], texts.data[start:cut], marks[1], texts.data[next_cut:end]]
                if form == "spm":
                    parts = parts[2:] + parts[:2]
                outputs.append(b"".join([*parts, marks[2], texts.data[cut:next_cut]]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in (id_col, "n", "form", "cut", "next_cut")), as_strings(outputs)],
                                             [id_col, "n", "form", "cut", "next_cut", "output"])

    id_type = docs.schema[id_col].dataType.simpleString()
    is_cut = F.col("form") != "plain"
    return (draw_cuts(docs, id_col, text_col, **options)
            .mapInArrow(arrange, f"`{id_col}` {id_type}, n long, form string, cut long, next_cut long, output string")
            .select(id_col, "n", "form", F.when(is_cut, F.col("cut")).alias("prefix_chars"),
                    F.when(is_cut, F.col("next_cut") - F.col("cut")).alias("middle_chars"), "output"))


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text that an ``output`` of this ``form`` was made of.

    A text that is cut holds no markers, so the markers of its output are
    found by splitting at them.
    """
    parts = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = (F.when(F.col("form") == "psm", parts[k]).otherwise(parts[3 - k]) for k in (1, 2))
    return examples.withColumn("restored", F.when(F.col("form") == "plain", F.col("output"))
                               .otherwise(F.concat(prefix, parts[3], suffix)))
