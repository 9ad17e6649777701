"""Benchmark passages in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names inside sentences and units
after numbers become typed placeholders, other words are kept in lower case.
Windows of template words are hashed and joined with those of the benchmark
items.  Where many windows of an item line up in a document, the values
behind the placeholders are compared: in a question with changed parameters,
each value of the benchmark turns into one value of the document throughout.
Each way to line them up is judged on its own, so that another copy of the
item, or its own parallel clauses, don't blur the comparison.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.common import BROADCAST_ROWS, stored

#: Units that follow a number, in the singular or plural.
UNITS = ("mm cm dm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonne tonnes ounce ounces lb lbs "
         "pound pounds ml cl l litre litres liter liters gallon gallons second seconds minute minutes hour hours day "
         "days week weeks month months year years euro euros dollar dollars cent cents percent degree degrees "
         "watt watts kw volt volts hz kb mb gb tb").split()
#: Control characters that mark placeholders; they sort before all other words.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"


def template_words(text: Column, values: bool = False) -> Column:
    """The words of a text in lower case, with a mark in place of each number, unit and name.

    With ``values``, each mark is followed by the value that it stands for.
    The words have the same positions either way.
    """
    name, number, unit = ("$1", "$0", "$2") if values else ("", "", "")
    text = F.lower(F.regexp_replace(text, r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)", NAME + name))
    text = F.regexp_replace(text, r"\p{N}++(?:[.,]\p{N}++)*+", f" {NUMBER}{number} ")
    text = F.regexp_replace(text, rf"({NUMBER}\S*\s+)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}{unit}")
    apart = rf"(?:[^\p{{L}}\p{{M}}\p{{N}}.,{NUMBER}{UNIT}{NAME}]|[.,](?!\p{{N}}))++"
    return F.split(F.trim(F.regexp_replace(text, apart, " ")), " ")


def window_hashes(words: Column, width: int) -> Column:
    """The hash of each window of ``width`` template words, by position; shorter texts have none."""
    return F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width))))


def alignments(shift: Column, windows: Column) -> Column:
    """The ways to line up an item of so many windows that a match at ``shift`` is part of.

    They are its own shift, for copies without inserted words; the two
    overlapping ranges of shifts around it, for copies with some, where the
    ranges are too narrow to hold two copies; and the whole document.
    """
    half = F.greatest(F.lit(1), F.floor(windows / 2))
    near = F.floor(shift / half)
    return F.array(*[F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
                     for kind, at in ((0, shift), (1, near), (1, near - 1), (2, F.lit(0)))])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                       least_share: float = 0.5, least_consistency: float = 0.8) -> DataFrame:
    """(id, item, share, consistency) per document and benchmark item found in it.

    ``share`` is the part of the item's windows that line up in the document,
    ``consistency`` the part of the placeholder values in them that turn into
    one value each.  An item is found if one of its :func:`alignments` reaches
    both limits; the figures are those of the fullest one that does.  Items with fewer than ``width`` words say too little and are
    never found.  Null texts hold nothing; rows with a null id are skipped;
    rows that repeat an id count as one document.  Other columns are neither
    read nor returned.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"),
                                    template_words(F.col(item_text_col)).alias("words"))
                   .where(F.col("item").isNotNull() & (F.size("words") >= width)), "benchmark-words")
    item_windows = stored(items.select("item", F.posexplode(window_hashes(F.col("words"), width))
                                       .alias("item_at", "window")), "benchmark-windows")
    wanted = item_windows.select("window").distinct()
    n_wanted = wanted.count()
    windows = (docs.where(F.col(id_col).isNotNull())
               .select(F.col(id_col).alias("id"), template_words(F.col(text_col)).alias("words"))
               .select("id", F.posexplode(window_hashes(F.col("words"), width)).alias("at", "window")))
    found = stored(windows.join(F.broadcast(wanted) if n_wanted <= BROADCAST_ROWS else wanted, "window", "left_semi"),
                   "found-windows")

    # A window that a text repeats, as long rows of numbers do, counts once on either side.
    distinct_windows = item_windows.select("item", "window").distinct()
    sizes = distinct_windows.groupBy("item").agg(F.count("*").alias("windows"))
    candidates = stored(found.select("id", "window").distinct().join(distinct_windows, "window")
                        .groupBy("id", "item").agg(F.count("*").alias("common")).join(sizes, "item")
                        .where(F.col("common") / F.col("windows") >= least_share).select("id", "item", "windows"),
                        "candidates")
    matches = stored(found.join(candidates, "id").join(item_windows, ["item", "window"]).withColumn("shift", F.col("at") - F.col("item_at")),
                     "candidate-matches")
    aligned = F.explode(alignments(F.col("shift"), F.col("windows"))).alias("aligned")
    shares = (matches.select("id", "item", "window", "windows", aligned).groupBy("id", "item", "aligned")
              .agg((F.countDistinct("window") / F.first("windows")).alias("share"))
              .where(F.col("share") >= least_share))

    values = (items.select("item", F.posexplode(template_words(F.col("text"), values=True)).alias("value_at", "value"))
              .where(F.col("value") < "\x04")
              .withColumn("item_at", F.explode(F.sequence(F.col("value_at") - width + 1, F.col("value_at")))))
    places = (matches.withColumn("run", F.count("*").over(Window.partitionBy("id", "item", "shift")))
              .join(values, ["item", "item_at"])
              .select("id", F.struct("item", "windows", "value_at", "value", "shift", "run").alias("place"))
              .groupBy("id").agg(F.collect_set("place").alias("places")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    places = stored(places, "value-places")
    small = places.count() <= BROADCAST_ROWS // 100
    held = (texts.join(F.broadcast(places) if small else places, "id")
            .withColumn("words", template_words(F.col("text"), values=True))
            .select("id", F.explode(F.transform("places", lambda p: F.struct(
                p.alias("place"),
                F.try_element_at("words", (p["value_at"] + p["shift"] + 1).cast("int")).alias("held")))).alias("pair"))
            .select("id", "pair.place.*", "pair.held")
            .where(F.substring("held", 1, 1) == F.substring("value", 1, 1)))
    # Where matches at several shifts hold a value, the longest one counts, and of equal ones that with the same value.
    turned = (held.select("id", "item", "value_at", "value", "held", "run", aligned)
              .groupBy("id", "item", "aligned", "value_at", "value")
              .agg(F.max(F.struct("run", F.col("held") == F.col("value"), "held"))["held"].alias("held")))
    consistency = turned.groupBy("id", "item", "aligned").agg(
        (F.countDistinct("value") / F.countDistinct("value", "held")).alias("consistency"))
    return (shares.join(consistency, ["id", "item", "aligned"], "left")
            .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
            .where(F.col("consistency") >= least_consistency)
            .groupBy("id", "item").agg(F.max(F.struct("share", "consistency")).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.share", "best.consistency"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    leaks = stored(find_contamination(docs, benchmark, id_col, **options).select(id_col).distinct(), "leaks")
    return docs.join(F.broadcast(leaks) if leaks.count() <= BROADCAST_ROWS else leaks, id_col, "left_anti")
