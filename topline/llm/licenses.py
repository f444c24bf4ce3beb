"""Licences of files: from statements, headers and whole licences in their text, or inherited from licence files above them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topline.llm.storage import stored

#: Least cosine between a part of a text and a licence template.
COSINE = 0.8
#: File names, without extension and in lower case, that speak for their whole directory.
LICENSE_NAMES = ("license", "licence", "copying", "notice", "unlicense")
#: Comments of several lines: (opening, closing, at which occurrence of the closing they end).
COMMENTS = (("/*", "*/", 1), ("<!--", "-->", 1), ('"""', '"""', 2), ("'''", "'''", 2))
#: The first line that is neither blank nor a comment.
CODE = r"(?m)^[ \t]*+(?!#|//|--|;|%|\*)\S"


def terms(text: Column) -> Column:
    """The distinct terms of a text: runs of letters and digits in lower case, version numbers whole."""
    found = F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.+(?=[^\p{L}\p{N}]|$)")
    return F.filter(F.array_distinct(found), lambda x: F.length(x) > 0)


def _speaks_for_folder(path: Column) -> Column:
    name = F.lower(F.element_at(F.split(path, "/"), -1))
    return F.regexp_replace(name, r"\..*$", "").isin(*LICENSE_NAMES)


def _header(text: Column) -> Column:
    """The comment that a text opens with, after a line for the interpreter; empty if there is none."""
    body = F.ltrim(F.regexp_replace(text, r"\A(?:#!|<\?)[^\n]*\n", ""), F.lit(" \t\r\n"))
    header = F.get(F.split(body, CODE, 2), F.lit(0))
    for opening, closing, count in COMMENTS:
        header = F.when(F.startswith(body, F.lit(opening)), F.substring_index(body, closing, count)).otherwise(header)
    return header


def parts(path: Column, text: Column) -> Column:
    """What is compared with the templates: lines, paragraphs, the header, and all of a licence file."""
    longer = F.concat(F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), F.array(_header(text)), F.when(_speaks_for_folder(path), F.array(text)).otherwise(F.array().cast("array<string>")))
    return F.concat(F.split(text, "\n"), F.filter(longer, lambda x: F.contains(x, F.lit("\n"))))


def _vectors(templates: DataFrame) -> DataFrame:
    """(license, template, term, idf, weight, length): unit TF-IDF vectors of the templates, their terms' idf and their length before."""
    words = templates.select("license", "template", F.explode("terms").alias("term"))
    many = templates.count()
    idf = words.groupBy("term").agg((F.lit(1.0) + F.log((F.lit(many) + 1) / (F.count(F.lit(1)) + 1))).alias("idf"))
    words = words.join(F.broadcast(idf), "term")
    norm = F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(Window.partitionBy("template")))
    return words.select("license", "template", "term", "idf", (F.col("idf") / norm).alias("weight"), norm.alias("length"))


def scan_licenses(files: DataFrame, templates: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, license, cosine, origin) for every file with a path.

    ``templates`` (license string, text string) holds the wording of each licence; a licence may have several.
    Every line and paragraph of every text, the comment at its head, and licence files as a whole are compared
    with all templates by the cosine of their sparse TF-IDF vectors, so wrapped wording counts like unwrapped. A
    file has the licence of its most similar part, if the cosine is 0.8 or more (ties: the first licence by name).
    ``origin`` is then 'text'. A file without one takes that of the licence file (LICENSE, COPYING, ...) in the
    nearest directory above it, and ``origin`` is that file's path. Otherwise both are null. Of several licence
    files in a directory the most similar counts, then the first by path. Null texts have no lines; rows
    without a path are left out, and repeated rows are judged alike.

    A term counts once in a part. Terms that no template has weigh as much as a template's rarest, which
    bounds the cosine by counts alone, and vectors of too different length can't be similar: few parts meet a template. Templates have to fit into a broadcast.
    """
    templates = templates.where(F.col("text").isNotNull() & F.col("license").isNotNull())
    templates = templates.select("license", F.xxhash64("license", "text").alias("template"), terms(F.col("text")).alias("terms")).where(F.size("terms") > 0).distinct()
    vectors = _vectors(templates)
    weights = vectors.agg(F.collect_set("term").alias("vocabulary"), F.coalesce(F.max("idf"), F.lit(1.0)).alias("most")).first()
    vocabulary, most = sorted(weights[0]), F.lit(weights[1])

    files = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    lines = files.select("path", F.explode(parts(F.col("path"), F.col("text"))).alias("line")).select("path", terms(F.col("line")).alias("terms"))
    lines = lines.select("path", "terms", F.filter("terms", lambda x: x.isin(vocabulary)).alias("known"))
    lines = lines.where(F.size("known") >= COSINE ** 2 * F.size("terms")).where(F.size("known") > 0)
    lines = lines.select("path", F.xxhash64("terms").alias("line"), (F.size("terms") - F.size("known")).alias("strange"), "known").distinct()
    pairs = lines.select("path", "line", "strange", F.explode("known").alias("term"))
    idf = vectors.select("term", "idf").distinct()
    length = Window.partitionBy("path", "line")
    pairs = pairs.join(F.broadcast(idf), "term").withColumn(
        "norm", F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(length) + F.col("strange") * most * most))
    near = F.col("norm").between((COSINE - 1e-6) * F.col("length"), F.col("length") / (COSINE - 1e-6))
    scores = pairs.join(F.broadcast(vectors.select("license", "template", "term", "weight", "length")), "term").where(near).groupBy("path", "line", "license", "template").agg(
        F.sum(F.col("idf") * F.col("weight") / F.col("norm")).alias("cosine")).where(F.col("cosine") >= COSINE)
    own = scores.groupBy("path").agg(F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license")).alias("best")).select(
        "path", "best.license", (-F.col("best.order")).alias("cosine"))
    own = stored(own, "licenses")

    folder = lambda path: F.regexp_replace(path, "[^/]*$", "")
    above = own.where(_speaks_for_folder(F.col("path"))).select(folder(F.col("path")).alias("folder"), "license", "cosine", "path")
    above = above.groupBy("folder").agg(F.min(F.struct((-F.col("cosine")).alias("order"), "path", "license")).alias("from"))
    folders = files.select(folder(F.col("path")).alias("home")).distinct()
    folders = folders.select("home", F.posexplode(F.split("home", "/")).alias("depth", "step")).select(
        "home", "depth", F.when(F.col("depth") == 0, "").otherwise(F.expr("concat(substring_index(home, '/', depth), '/')")).alias("folder"))
    nearest = folders.join(above, "folder").groupBy("home").agg(F.max_by("from", "depth").alias("from"))
    found = files.select("path", folder(F.col("path")).alias("home")).join(own, "path", "left").join(nearest, "home", "left")
    return found.select(F.col("path").alias(path_col), F.coalesce("license", "from.license").alias("license"),
                        F.coalesce("cosine", -F.col("from.order")).alias("cosine"), F.when(F.col("license").isNotNull(), "text").otherwise(F.col("from.path")).alias("origin"))
