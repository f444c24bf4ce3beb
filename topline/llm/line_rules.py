"""Quality rules on documents, and removal of lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topline.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A document needs this many words, and at most this share of them may lie in repeated three-word runs.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A line is boilerplate if so many documents of a host have it.
LINE_DOCUMENTS = 10
#: A document is depleted if less than this share of its words is left.
LEFT_SHARE = 0.3


def _bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once even where inner functions use it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _line(text: Column) -> Column:
    """What a line is compared by: its hash without case, digits and extra white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(text, F.lit(SPACE))), r"[\x20\x09-\x0D0-9]+", " "))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word run that the text has twice or more."""
    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(runs: Column) -> Column:
        twice = F.filter(runs, lambda x, k: (x["h"] == F.get(runs, k - 1)["h"]) | (x["h"] == F.get(runs, k + 1)["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["k"]))

    def measured(hashes: Column) -> Column:
        """Only texts with a repeated run need the positions."""
        runs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        any_twice = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(any_twice, _bind(_bind(runs, repeated), covered)).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)))
    return _bind(hashes, measured)


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_boilerplate, kept, text) per row.

    Words are runs of anything but white space. ``base_failed`` holds for documents of under 50 words and for
    those with over half of their words in repeated three-word runs. The verdict on the others rests on lines:
    they are compared without case, digits and extra white space, and one that at least 10 documents of a host
    share is boilerplate, however large the host is. Equal texts count as one document there, so copies don't turn
    a text into boilerplate. ``n_boilerplate`` counts the words in such lines; ``kept`` is false if under 30 % of the
    words would be left without them. The text comes back without its boilerplate lines, and otherwise as it was.

    A null text has no words, fails and stays null; a null host is a host of its own. Null and repeated ids are judged row
    by row. All work is on built-in functions. Counts per line are made before anything is joined.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, SPACE, "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.col(text_col).alias("whole"), text.alias("text"), F.xxhash64(text).alias("copy"), F.length(bare).alias("word_chars"),
                       (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).alias("n_symbols"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    facts = _bind(lines, lambda found: F.struct(
        (F.size(found) - F.size(F.array_distinct(found))).alias("dup"),
        F.transform(found, lambda x: F.struct(_line(x).alias("line"), F.size(_words(x)).alias("words"))).alias("lines")))
    counts = _bind(_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    rows = rows.withColumn("facts", facts).withColumn("counts", counts).select(
        "row", "id", "host", "copy", "whole", F.col("counts.n").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("facts.dup").cast("long").alias("n_dup_lines"),
        F.col("counts.repeated").alias("n_repeat_words"), "facts.lines")
    rows = stored(rows, "line-rules")

    texts = rows.groupBy("host", "copy").agg(F.min("row").alias("row"))
    first = rows.join(texts.select("row"), "row", "left_semi")
    shared = first.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    shared = shared.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LINE_DOCUMENTS).select("host", "line")
    lost = rows.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.line", "at.words")
    lost = lost.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_boilerplate"), F.collect_set("line").alias("shared"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate")
    # A blank line has no words and is never boilerplate, though its hash may equal that of a line of digits.
    own = F.filter(F.split("whole", "\n"), lambda x: (F.length(F.btrim(x, F.lit(SPACE))) == 0) | ~F.array_contains("shared", _line(x)))
    cleaned = F.when(F.col("shared").isNull(), F.col("whole")).otherwise(F.array_join(own, "\n"))
    return (rows.drop("lines").join(lost, "row", "left").na.fill(0, ["n_boilerplate"])
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    "n_boilerplate", (~failed & (left >= LEFT_SHARE * F.col("n_words"))).alias("kept"), cleaned.alias(text_col)))
