"""Allowing and blocking pages by their URLs.

Rules for hosts and paths decide first.  For other URLs, host names are split into words (``redshoes`` into
``red shoes``) by the most likely split under word frequencies of the pages' own text, and naive Bayes, taught by
the URLs that rules do decide, judges the words of host and path.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns
from framesift.llm.saved import saved

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
PIECE = 24  # letters by which names and words find each other
BUCKETS = 1 << 18  # of word hashes, so that the classifier's size is bounded
TOKENS = re.compile(r"[^\W\d_]+|[0-9]+")


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def rule_for(rules) -> Column:
    """The longest rule that fits columns host and path, as struct(rule, verdict); else null."""
    out = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out


def split_name(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The most likely split into words (Viterbi); an unknown stretch, one piece, costs ``unknown`` for each letter and once more."""
    sizes = sorted({len(w) for w in cost}, reverse=True)
    best, stretch = [(0.0, 0)], (math.inf, 0)  # the best split up to each place, and the best that ends in an unknown stretch
    for end in range(1, len(name) + 1):
        stretch = min((stretch[0] + unknown, stretch[1]), (best[end - 1][0] + 2 * unknown, end - 1))
        words = ((best[end - n][0] + cost[name[end - n:end]], end - n) for n in sizes if n <= end and name[end - n:end] in cost)
        best.append(min([stretch, *words]))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def segment_hosts(hosts: DataFrame, texts: DataFrame) -> DataFrame:
    """``host`` and ``words`` for each distinct host, by word counts over all of ``texts`` (column text, may hold tags).

    Each distinct name between dots, digits and the like is split once, however many hosts hold it.  Names find words by pieces
    of up to PIECE letters; a longer word is found by its start.
    """
    hosts = hosts.select("host").distinct().select("host", F.posexplode(F.split("host", r"[^\p{L}]+")).alias("at", "name"))
    names = hosts.select("name").distinct()
    pieces = names.where("name != ''").select("name", F.explode(F.expr(
        f"""array_distinct(flatten(transform(sequence(1, length(name)), i -> transform(
            sequence(1, least({PIECE}, length(name) - i + 1)), n -> substring(name, i, n)))))""")).alias("piece"))
    visible = F.lower(F.regexp_replace("text", r"<[^>]*>", " "))
    words = texts.select(F.explode(F.regexp_extract_all(visible, F.lit(r"\p{L}+"), 0)).alias("word")).groupBy("word").count()
    words = saved(words, "word-counts")
    total = math.log(1 + (words.agg(F.sum("count")).first()[0] or 0))
    found = pieces.join(words.withColumn("piece", F.substring("word", 1, PIECE)), "piece").where(F.contains("name", "word"))
    known = found.groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    def each():
        def split(batch: pa.RecordBatch) -> list:
            out = []
            for name, found in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist()):
                cost = {w["word"]: total - math.log(w["count"]) for w in found or ()}
                out.append(split_name(name, cost, total + 1))
            return [pa.array(out, pa.list_(pa.string()))]
        return split

    split = append_columns(names.join(known, "name", "left"), each, "words array<string>", ["name"])
    in_order = F.sort_array(F.collect_list(F.struct("at", "words")))
    return hosts.join(split, "name").groupBy("host").agg(F.flatten(F.transform(in_order, lambda x: x["words"])).alias("words"))


def bucket_counts(words: list[str], path: str) -> Counter:
    """Hashed words of host and path; a number counts by its length."""
    tokens = [f"h {w}" for w in words] + [f"p {len(t) if t.isdigit() else t.lower()}" for t in TOKENS.findall(path)]
    return Counter(zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in tokens)


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides; ``rule`` is null where none fits, and naive Bayes decides.  Without any URL that
    a rule blocks all others are allowed.  Null URLs and those without ``://`` have an empty host and path and are judged alike.
    """
    host, path = url_parts()
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("by rule", rule_for(rules))
    words = segment_hosts(judged.where("host != ''"), pages.select(F.col("html").alias("text")))
    words = saved(words, "host-words")
    judged = saved(judged.join(words, "host", "left"), "urls")

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for w, p, rule in zip(*(batch.column(c).to_pylist() for c in ("words", "path", "by rule"))):
                blocked = int(rule["verdict"] == "block")
                found[-1, blocked] += 1
                for bucket, n in bucket_counts(w or [], p).items():
                    found[bucket, blocked] += n
            yield pa.RecordBatch.from_arrays([pa.array([*x], pa.int64()) for x in zip(*((b, c, n) for (b, c), n in found.items()))]
                                             or [pa.array([], pa.int64())] * 3, names=["bucket", "blocked", "n"])

    table = (judged.where("`by rule` is not null").mapInArrow(count, "bucket long, blocked long, n long")
             .groupBy("bucket", "blocked").agg(F.sum("n").alias("n")).toArrow())
    bucket, blocked, n = (table.column(c).to_numpy() for c in ("bucket", "blocked", "n"))
    seen, prior = np.zeros((2, BUCKETS)), np.zeros(2)
    seen[blocked[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    prior[blocked[bucket < 0]] = n[bucket < 0]
    kinds = max(1, int((seen.sum(0) > 0).sum()))
    weight = np.log((seen[1] + 1) / (seen[1].sum() + kinds)) - np.log((seen[0] + 1) / (seen[0].sum() + kinds))
    weight[seen.sum(0) == 0] = 0
    offset = math.log((prior[1] + 1) / (prior[0] + 1)) if prior[1] else -math.inf
    shared = pages.sparkSession.sparkContext.broadcast(weight.astype(np.float32))

    def each():
        def judge(batch: pa.RecordBatch) -> list:
            rows = zip(batch.column("words").to_pylist(), batch.column("path").to_pylist())
            return [pa.array([offset + sum(n * float(shared.value[b]) for b, n in bucket_counts(w or [], p).items()) for w, p in rows], pa.float64())]
        return judge

    verdict = F.coalesce(F.col("`by rule`.verdict"), F.when(F.col("odds") > 0, "block").otherwise("allow"))
    return append_columns(judged, each, "odds double").select(
        "page_id", "host", "path", F.col("`by rule`.rule").alias("rule"), verdict.alias("verdict"), "words", "odds")
