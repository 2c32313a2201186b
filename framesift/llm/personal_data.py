"""Finding and masking personal data, in SQL functions only.

Mail and IP addresses, card and phone numbers have patterns of their own and always count.
Credentials, names of people and street addresses don't: long mixed strings, values after credential words and
capitalised words near titles or street words are candidates, and three labelers vote on each, by its shape (pattern),
by known words (gazetteer) and by what stands before it (context).  Expectation-maximisation estimates from the
vote counts how far each labeler can be trusted, and the resulting probabilities teach the classifier that decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "name", "address")
NAMES = "p(?:ass(?:word|wd)?|wd)|token|secret|api[_-]?key|credential|auth|bearer"
TITLES = "Mrs?|Ms|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
CALLED = "[Nn]ame(?: is)?|[Nn]ombre|[Nn]om|heiße|appelle|llamo|[Ss]igned|[Cc]ontact|[Dd]ear"
AFTER_NUMBER = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Square"
BEFORE_NAME = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Pp]lace|[Cc]hemin|[Qq]uai|[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo"
WORD = r"\p{Lu}[\p{L}.\x27-]{0,30}+"
VALUE = r"[^\s\x22\x27,;<>]"
# What stands before a candidate and belongs to its match, but not to the span.
CUES = {
    "secret": rf"(?i:{NAMES})(?:[\x22\x27]?\x20{{0,2}}[=:]\x20{{0,2}}[\x22\x27]?|(?:\x20is)?\x20[\x22\x27]?(?={VALUE}{{0,80}}[0-9]))",
    "name": rf"(?<!\p{{L}})(?:(?:{CALLED})[\x20:=,]{{1,3}})?+(?:(?:{TITLES})\b\.?\x20)*+(?<=[\x20:=,])",
    "address": r"(?:(?i:address|adresse|anschrift|dirección|domicilio)\x20?[:=]\x20?)",
}
KEY = r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*+[0-9])(?=[0-9/+_-]*+[A-Za-z])[A-Za-z0-9/+_-]{16,}+"
# The patterns begin at the start of a run or where the last match ended, and never give characters back:
# matches are the same, but time stays linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "key": KEY,
    "secret": rf"{CUES['secret']}{VALUE}++|{KEY}",
    "name": rf"(?<!\p{{L}})(?=(?:{CALLED}|{TITLES})[\x20:=,.]){CUES['name']}{WORD}(?:\x20{WORD}){{0,3}}+",
    "address": rf"(?<![\p{{L}}0-9])(?=[\p{{Lu}}0-9a-r])(?:{CUES['address']}(?:[\p{{Lu}}0-9][\p{{L}}0-9.-]{{0,30}}+,?\x20?){{2,8}}+"
               rf"|(?<![0-9])[0-9]{{1,5}}[a-z]?,?\x20(?:{WORD}\x20){{1,4}}?(?:{AFTER_NUMBER})\b"
               rf"|(?<![0-9])[0-9]{{1,4}},?\x20(?:{BEFORE_NAME})\x20(?:(?:de|du|des|la|le|les)\x20){{0,2}}{WORD}(?:\x20{WORD}){{0,3}}+"
               rf"|(?<!\p{{L}})(?:{BEFORE_NAME})\x20(?:(?:de|del|la|las|los)\x20){{0,2}}(?:{WORD},?\x20){{1,4}}[0-9]{{1,4}}(?![0-9])"
               r"|(?<![\p{L}-])\p{Lu}[\p{L}-]{0,30}(?:straße|strasse|str\.|weg|platz|allee|gasse)\x20[0-9]{1,4}[a-z]?(?![\p{L}0-9]))",
}
# What a text must hold for a search to pay.
DIGIT = "body rlike '[0-9]'"


def holds(*words: str) -> str:
    return "(" + " or ".join(f"contains(lower(body), '{w}')" for w in words) + ")"


HINTS = {
    "email": "contains(body, '@')", "ip": "contains(body, '.')", "card": DIGIT, "phone": "contains(body, '+')",
    "secret": holds("pass", "pwd", "token", "secret", "api", "credential", "auth", "bearer"),
    "name": f"body rlike '(?<![\\\\p{{L}}])(?:{CALLED}|{TITLES})[ :=,.]'",
    "address": f"{DIGIT} and (body rlike '(?<![\\\\p{{L}}])(?:{AFTER_NUMBER}|{BEFORE_NAME})(?![\\\\p{{L}}])' or "
               + holds("straße ", "strasse ", "str. ", "weg ", "platz ", "allee ", "gasse ", "address", "adresse", "anschrift", "dirección", "domicilio") + ")",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": rf"x.value rlike '^{BYTE}(?:[.]{BYTE}){{3}}$'",
    "card": f"length({DIGITS}) between 14 and 19 and luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 10 and 15",
}
HEX = "(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{16,}|[0-9A-F]{16,})"
UUID = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
MIXED = "(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])(?:[^0-9]*[0-9]+[^0-9]){4}.*"
VOTES = {
    "secret": {
        "shape": f"x.value rlike '^(?:AKIA[0-9A-Z]{{16}}|{UUID}|{MIXED})$|(?:^|[/+_-]){HEX}(?:$|[/+_-])'",
        "known": f"lower(x.before) rlike '(?:{NAMES}|key|uuid|guid)(?: is)?[^a-z]*$'",
        "placed": "x.before rlike '(?:[=:]| is) ?[\"\\']?$'",
    },
    "name": {
        "shape": "x.value rlike '^[^ ]+ [^ ]+'",
        "known": f"x.before rlike '(?:{TITLES}|[Nn]ame(?: is)?|[Nn]ombre|[Nn]om|heiße|appelle|llamo)[^a-z]*$'",
        "placed": "x.before rlike '(?:[:=,.]|is|heiße|appelle|llamo) ?$'",
    },
    "address": {
        "shape": "x.value rlike '[0-9]'",
        "known": f"x.value rlike '(?:{AFTER_NUMBER}|{BEFORE_NAME}|straße|strasse|str[.]|weg|platz|allee|gasse)'",
        "placed": "lower(x.before) rlike '(?:[:=,]|at|in|address|adresse|wohnt?|habite|vive|vivo) ?$'",
    },
}
FEATURES = {"upper": "x.value rlike '[A-Z]'", "lower": "x.value rlike '[a-z]'", "length": "least(length(x.value) div 8, 8)"}
SPANS = "array<struct<start:int,end:int,value:string>>"


def located(kind: str) -> str:
    """All matches in column ``body`` with their places: matches, and the text between them, add up to the text."""
    pattern = PATTERNS[kind].replace("\\", "\\\\")
    return f"""aggregate(zip_with(split(body, '{pattern}', -1), regexp_extract_all(body, '{pattern}', 0), (gap, value) -> struct(gap, value)),
        struct(0 as at, cast(array() as {SPANS}) as found), (s, x) -> if(x.value is null, s, struct(
            s.at + length(x.gap) + length(x.value) as at,
            concat(s.found, array(struct(s.at + length(x.gap) as start, s.at + length(x.gap) + length(x.value) as end, x.value as value))) as found)),
        s -> s.found)"""


def candidates(docs: DataFrame) -> DataFrame:
    """Append ``body`` (the text, null as empty) and the matches of each kind as columns ``found <kind>``."""
    docs = docs.withColumn("body", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        none = f"cast(array() as {SPANS})"
        rest = f"if({DIGIT}, {located('key')}, {none})" if kind == "secret" else none
        docs = docs.withColumn(f"found {kind}", F.expr(f"if({HINTS[kind]}, {located(kind)}, {rest})"))
    for kind, cue in CUES.items():
        cue = "^(?:" + cue.replace("\\", "\\\\") + ")"
        if kind == "name":  # its end looks back at the cue
            cue += "(?=.)"
        values = f"""transform(`found {kind}`, x -> struct(x.start + length(regexp_extract(x.value, '{cue}', 0)) as start,
            trim(trailing ' .,:!?)' from regexp_replace(x.value, '{cue}', '')) as value))"""
        docs = docs.withColumn(f"found {kind}", F.expr(f"""transform(filter({values}, x -> x.value != ''), x -> struct(
            x.start as start, x.start + length(x.value) as end, x.value as value,
            substring(body, greatest(x.start - 15, 0) + 1, least(x.start, 15)) as before))"""))
    return docs


def reliabilities(votes: dict[tuple, int], rounds: int = 60) -> dict[tuple, float]:
    """The probability that a candidate with these votes is real, by expectation-maximisation over vote counts."""
    n = len(next(iter(votes), ()))
    prior, hit, false = 0.5, [0.8] * n, [0.2] * n
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for v in votes:
            real, not_real = prior, 1 - prior
            for vote, a, b in zip(v, hit, false):
                real, not_real = real * (a if vote else 1 - a), not_real * (b if vote else 1 - b)
            chance[v] = real / (real + not_real)
        total = sum(votes.values())
        positive = sum(chance[v] * c for v, c in votes.items())
        prior = (positive + 1) / (total + 2)
        hit = [(sum(chance[v] * c for v, c in votes.items() if v[j]) + 4) / (positive + 5) for j in range(n)]
        false = [(sum((1 - chance[v]) * c for v, c in votes.items() if v[j]) + 1) / (total - positive + 5) for j in range(n)]
    return chance


def span_classifiers(docs: DataFrame) -> dict[str, str]:
    """For each kind without a pattern of its own a SQL condition on a candidate x, taught by the labelers' votes on all of ``docs``.

    Only counts of equal votes and features, some hundreds at most, reach the Spark driver.
    """
    names = [*VOTES["secret"], *FEATURES]
    seen = [f"transform(`found {kind}`, x -> struct('{kind}' as kind, "
            + ", ".join(f"cast({e} as int) as {k}" for k, e in (votes | FEATURES).items()) + "))" for kind, votes in VOTES.items()]
    rows = candidates(docs.select("text")).select(F.expr(f"inline(concat({', '.join(seen)}))")).groupBy("kind", *names).count().collect()
    return {kind: taught_condition(votes, [r for r in rows if r["kind"] == kind]) for kind, votes in VOTES.items()}


def taught_condition(labelers: dict[str, str], rows: list) -> str:
    """The condition of one kind, from its counts of equal votes and features."""
    features = labelers | FEATURES
    votes: dict[tuple, int] = defaultdict(int)
    for r in rows:
        votes[tuple(r[k] for k in labelers)] += r["count"]
    chance = reliabilities(votes)
    weights: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
    total = [1.0, 1.0]
    for r in rows:
        real = chance[tuple(r[k] for k in labelers)]
        for side, share in ((0, 1 - real), (1, real)):
            total[side] += share * r["count"]
            for k in features:
                weights[k, r[k]][side] += share * r["count"]
    terms = [repr(math.log(total[1] / total[0]))]
    for (k, value), (no, yes) in sorted(weights.items()):
        terms.append(f"if(cast({features[k]} as int) = {value}, {math.log(yes / total[1]) - math.log(no / total[0])!r}D, 0D)")
    return f"({' + '.join(terms)}) > 0"


def find_personal_data(docs: DataFrame, classifiers: dict[str, str] | None = None) -> DataFrame:
    """Append ``spans``, all spans as structs (start, kind number in KINDS, end) in order.

    Places count code points from 0, ends are exclusive.  Null and empty texts have no spans; repeated rows have the same.
    An input column named spans is replaced.
    """
    conditions = VALID | (classifiers or span_classifiers(docs))
    found, own = candidates(docs.select(F.struct("*").alias("own"), "text")), docs.columns
    kinds = [f"transform(filter(`found {kind}`, x -> {conditions[kind]}), x -> struct(x.start as start, {i} as kind, x.end as end))"
             for i, kind in enumerate(KINDS)]
    found = found.withColumn("spans", F.expr(f"array_sort(concat({', '.join(kinds)}))"))
    return found.select(*(F.col("own")[c].alias(c) for c in own if c.lower() != "spans"), "spans")


def as_text(spans: str) -> Column:
    names = f"array({', '.join(map(repr, KINDS))})"
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', element_at({names}, s.kind + 1), s.start, s.end)), ',')")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Each document's counts by kind, a digest of the spans with a pattern of their own, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text")).drop("text")
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = {i})")).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    base = as_text(f"filter(spans, s -> s.kind < {len(VALID)})")
    return found.select("doc_id", *counts[:4], F.sha2(base, 256).alias("base_sha256"), as_text("spans").alias("spans"), *counts[4:])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one.

    ``n_chars``, if there is one, follows the new text.  A null text stays null.
    """
    tags = f"array({', '.join(repr(f'[{k.upper()}]') for k in KINDS)})"
    masked = F.expr(f"""aggregate(spans, struct(0 as at, '' as out), (s, x) -> struct(
        greatest(s.at, x.end) as at,
        if(x.start < s.at, s.out, concat(s.out, substring(text, s.at + 1, x.start - s.at), element_at({tags}, x.kind + 1))) as out),
        s -> concat(s.out, substring(text, s.at + 1)))""")
    own = {c: f"own {c}" for c in docs.columns if c != "text"}
    found = find_personal_data(docs.withColumnsRenamed(own))
    found = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    found = found.drop("spans").withColumnsRenamed({new: old for old, new in own.items()})
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
