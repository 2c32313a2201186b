import random
import re

from framesift.llm.license_scan import license_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
              " documentation files, to deal in the Software without restriction")


def expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
              for i in range(len(words) - n + 1) if words[i:i + n] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_counted_names_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "License,", "apache", "CC", "BY", "by-nc", "gnu general", "public license", "the", "\n", "é", "GNU", "K", "İx", "mit license"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "mit", "MIT-License MIT license", texts[0], texts[0], "word " * 300_000 + "cc by"]
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id]), texts[r.doc_id]
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and (r.score > 0) == bool(r.labels)


def test_quotations_with_changes_add_labels(spark):
    cases = {
        1: (PERMISSION, "mit"),
        2: (f"Some words first. {PERMISSION.replace('hereby ', '').replace('associated', 'its own')} and more", "mit"),
        3: ("Permission is granted to any person who asks for a copy", ""),
        4: ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
        5: ("the license of this software and the use of it", ""),
        6: (" ".join([PERMISSION] * 3 + ["BSD license"]), "bsd,mit"),
    }
    frame = spark.createDataFrame([(i, t, "x") for i, (t, _) in cases.items()], "doc_id long, text string, label string")
    got = {r.doc_id: r.labels for r in license_report(frame).collect()}
    assert got == {i: labels for i, (_, labels) in cases.items()}
    assert license_report(frame.limit(0)).count() == 0


def test_runs_without_python(spark):
    plan = license_report(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
