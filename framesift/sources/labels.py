"""Annotation files: box labels and polygon shapes, one text file per image.

Box label lines are ``class cx cy w h [prob]`` (centre and size as
fractions); shape lines are ``n,x1..xn,y1..yn,TEXT,`` (all x values first).
Files arrive as ``(path, text)`` rows (whole-file text, e.g.
``spark.read.text(folder, wholetext=True)`` with the file path); ``image_id``
is the file stem.  Parsing runs in column expressions: lines are split,
numbered and filtered inside each row's arrays, so no shuffle is needed and
line numbers come from the file itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framesift.functions.text import fixed6, fixed6_list
from framesift.sources.writers import write_text_files

OUTER_SPACE = r"(?U)^\s+|\s+$"
INNER_SPACE = r"(?U)\s+"


def read_text_files(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Whole-file ``(path, text)`` rows of the text files in a folder."""
    return (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def image_id_of(path) -> F.Column:
    """``image_id`` from ``.../image_id=<id>/...`` when present, else the file stem, as a long."""
    part = F.regexp_extract(path, r"image_id=([^/]+)/", 1)
    stem = F.regexp_extract(path, r"([^/]*?)(\.txt)?$", 1)
    return F.when(part != "", part).otherwise(stem).try_cast("long")


def _lines(files: DataFrame) -> DataFrame:
    """Per file: ``image_id, path`` and an array of ``(line_no, line)`` for non-blank trimmed lines."""
    raw = F.split(F.col("text"), "\n")
    numbered = F.transform(raw, lambda s, i: F.struct(i.alias("line_no"),
                                                       F.regexp_replace(s, OUTER_SPACE, "").alias("line")))
    kept = F.filter(numbered, lambda x: x["line"] != "")
    return files.select("path", image_id_of(F.col("path")).alias("image_id"), kept.alias("_lines"))


def _parsed_boxes(files: DataFrame) -> DataFrame:
    def parse(x):
        f = F.split(x["line"], INNER_SPACE)
        n = F.size(f)
        cls = F.get(f, 0).try_cast("int")
        cx, cy, w, h = (F.get(f, i).try_cast("double") for i in (1, 2, 3, 4))
        prob_txt = F.get(f, 5)
        prob = F.when(n == 6, prob_txt.try_cast("double"))
        ok = ((n >= 5) & cls.isNotNull() & cx.isNotNull() & cy.isNotNull() & w.isNotNull() & h.isNotNull()
              & ((n != 6) | prob.isNotNull()))
        return F.struct(x["line_no"].alias("line_no"), x["line"].alias("line"), ok.alias("ok"),
                        cls.alias("class_id"), prob.alias("score"),
                        (cx - w / 2).alias("x1"), (cy - h / 2).alias("y1"),
                        (cx + w / 2).alias("x2"), (cy + h / 2).alias("y2"))
    return _lines(files).select("path", "image_id", F.transform("_lines", parse).alias("_rows"))


def read_box_labels(files: DataFrame) -> DataFrame:
    """Box labels ``image_id, det_id, class_id, score, x1, y1, x2, y2``.

    ``det_id`` numbers a file's well-formed lines from 0; ``score`` is the
    sixth field only on lines of exactly six fields.
    """
    good = F.filter("_rows", lambda r: r["ok"])
    return (_parsed_boxes(files).select("image_id", F.posexplode(good).alias("det_id", "_r"))
            .select("image_id", F.col("det_id").cast("int"), "_r.class_id", "_r.score",
                    "_r.x1", "_r.y1", "_r.x2", "_r.y2"))


def malformed_box_lines(files: DataFrame) -> DataFrame:
    """Quarantine: ``path, line_no`` (1-based) and the line text of unusable label lines."""
    bad = F.filter("_rows", lambda r: ~r["ok"])
    return (_parsed_boxes(files).select("path", F.explode(bad).alias("_r"))
            .select("path", (F.col("_r.line_no") + 1).alias("line_no"), F.col("_r.line").alias("line")))


def box_label_lines(labels: DataFrame) -> DataFrame:
    """Label rows -> ``image_id, line_no, class_id, cx, cy, w, h, score`` in ``det_id`` order."""
    return labels.select(
        "image_id", F.col("det_id").alias("line_no"), "class_id",
        ((F.col("x1") + F.col("x2")) / 2).alias("cx"), ((F.col("y1") + F.col("y2")) / 2).alias("cy"),
        (F.col("x2") - F.col("x1")).alias("w"), (F.col("y2") - F.col("y1")).alias("h"), "score")


def _fixed6(c):
    return fixed6(F.col(c))


def format_box_lines(labels: DataFrame, write_probs: bool = True) -> DataFrame:
    """``image_id, line_no, line``: 'class cx cy w h [prob]' with six decimals.

    The probability is written when the label has one and ``write_probs``
    is set.
    """
    lines = box_label_lines(labels)
    body = F.concat_ws(" ", F.col("class_id").cast("string"), _fixed6("cx"), _fixed6("cy"), _fixed6("w"), _fixed6("h"))
    if not write_probs:
        return lines.select("image_id", F.col("line_no").cast("int"), body.alias("line"))
    line = F.when(F.col("score").isNull(), body).otherwise(F.concat_ws(" ", body, _fixed6("score")))
    return lines.select("image_id", F.col("line_no").cast("int"), line.alias("line"))


def write_box_labels(labels: DataFrame, folder: str, images: DataFrame | None = None,
                     write_probs: bool = True) -> DataFrame:
    """Write ``folder/<image_id>.txt`` per image; ``images`` (``image_id``) adds empty files."""
    lines = format_box_lines(labels, write_probs)
    if images is not None:
        lines = lines.unionByName(images.select("image_id", F.lit(None).cast("int").alias("line_no"),
                                                F.lit(None).cast("string").alias("line")))
    return write_text_files(lines, "image_id", "line_no", "line", folder)


def _parsed_shapes(files: DataFrame) -> DataFrame:
    def parse(x):
        f = F.split(x["line"], ",")
        total = F.size(f)
        n = F.get(f, 0).try_cast("int")
        enough = n.isNotNull() & (n >= 0) & (total >= n.cast("long") * 2 + 1)
        n = F.when(enough, n).otherwise(0)
        xs = F.transform(F.slice(f, 2, n), lambda v: v.try_cast("double"))
        ys = F.transform(F.slice(f, n + 2, n), lambda v: v.try_cast("double"))
        nums_ok = ~F.exists(F.concat(xs, ys), lambda v: v.isNull())
        ok = F.coalesce(enough & nums_ok, F.lit(False))
        pts = F.transform(F.arrays_zip(xs.alias("x"), ys.alias("y")), lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
        text = F.coalesce(F.get(f, n * 2 + 1), F.lit(""))
        return F.struct(x["line_no"].alias("line_no"), x["line"].alias("line"), ok.alias("ok"),
                        F.when(ok, pts).alias("pts"), text.alias("text"))
    return _lines(files).select("path", "image_id", F.transform("_lines", parse).alias("_rows"))


def read_shapes(files: DataFrame) -> DataFrame:
    """Polygons ``image_id, shape_id, pts array<struct<x,y>>, text`` (text '' when absent)."""
    good = F.filter("_rows", lambda r: r["ok"])
    return (_parsed_shapes(files).select("image_id", F.posexplode(good).alias("shape_id", "_r"))
            .select("image_id", F.col("shape_id").cast("int"), "_r.pts", "_r.text"))


def malformed_shape_lines(files: DataFrame) -> DataFrame:
    """Quarantine: ``path, line_no`` (1-based) and the text of unusable shape lines."""
    bad = F.filter("_rows", lambda r: ~r["ok"])
    return (_parsed_shapes(files).select("path", F.explode(bad).alias("_r"))
            .select("path", (F.col("_r.line_no") + 1).alias("line_no"), F.col("_r.line").alias("line")))


def format_shape_lines(shapes: DataFrame, min_points: int = 3) -> DataFrame:
    """``image_id, line_no, line`` for shapes of at least ``min_points`` points:
    'n,' then every x and every y with six decimals and a comma, then 'TEXT,'."""
    kept = shapes.filter(F.size("pts") >= min_points)
    xs = fixed6_list(F.transform("pts", lambda p: p["x"]))
    ys = fixed6_list(F.transform("pts", lambda p: p["y"]))
    line = F.concat(F.size("pts").cast("string"), F.lit(","), xs, ys,
                    F.coalesce(F.col("text"), F.lit("")), F.lit(","))
    numbered = kept.select("image_id", "shape_id", line.alias("line"))
    # Renumber the written lines of each image from 0 in shape order.
    w = Window.partitionBy("image_id").orderBy("shape_id")
    return numbered.select("image_id", (F.row_number().over(w) - 1).cast("int").alias("line_no"), "line")


def write_shapes(shapes: DataFrame, folder: str, images: DataFrame | None = None) -> DataFrame:
    """Write ``folder/<image_id>.txt`` per image; images whose shapes are all dropped get empty files."""
    lines = format_shape_lines(shapes)
    ids = shapes.select("image_id") if images is None else images.select("image_id")
    lines = lines.unionByName(ids.distinct().select("image_id", F.lit(None).cast("int").alias("line_no"),
                                                    F.lit(None).cast("string").alias("line")))
    return write_text_files(lines, "image_id", "line_no", "line", folder)
