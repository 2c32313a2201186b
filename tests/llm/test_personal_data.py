import hashlib
import random
import re

from framesift.llm.personal_data import mask_personal_data, personal_data_report, reliabilities

# All addresses, numbers and keys here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "phone": 10 <= len(digits) <= 15,
                    "card": 14 <= len(digits) <= 19 and luhn(digits)}[kind]:
                out.append((m.start(), k, m.end(), kind))
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(out)]


def test_patterns_equal_plain_expressions(spark):
    rng = random.Random(7)
    pieces = ["a.b@c.de", "@", ".", "x@y.z_q@r.s", "1.2.3.4", "300.1.1.1", "001.2.3.255", "1.2.3.4.5.6.7.8", "+1 (555) 010-9999", "+", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "0" * 17, "é", "😀", " ", "\n", "-", "12", "%", "a" * 40, "+49 30 1234567"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)] + [None, "", "a" * 4000 + "@", "1" * 4000, "1." * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a@b.c"), (0, texts[0])], "doc_id long, text string")
    for r in personal_data_report(docs).collect():
        want = expected("a@b.c" if r.doc_id is None else texts[r.doc_id])
        base = [s for s in r.spans.split(",") if s and not s.startswith(("secret", "name", "address"))]
        assert base == want, (r.doc_id, texts[r.doc_id or 0][:200])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]


def test_votes_find_credentials_and_masks_hide_them(spark):
    rng = random.Random(9)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=24)) + "a1"
    texts = [f"é 😀 password={secret()} end mail a@b.cd." for _ in range(30)] + [f"token = \"{secret()}\" x" for _ in range(30)]
    texts += [f"part Modell{i}Baureihe2000Xyz of it" for i in range(60)] + [None, "clean text"]
    docs = spark.createDataFrame([(i, t, 3, "s") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, spans string")
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[0].text == "é 😀 password=[SECRET] end mail [EMAIL]." and masked[0].n_chars == len(masked[0].text) and masked[0].spans == "s"
    assert masked[30].text == "token = \"[SECRET]\" x"
    assert [masked[i].text for i in range(60, 122)] == texts[60:]
    assert mask_personal_data(docs.limit(0)).count() == personal_data_report(docs.limit(0)).count() == 0


def test_short_and_broken_credentials_names_and_addresses_are_hidden(spark):
    # All people, places and keys are made up for the test.
    cases = {
        "so password=hunter2 works": "so password=[SECRET] works", "my password is tr0ub4dor.": "my password is [SECRET].",
        "secret: ab/cd+ef-gh_ij end": "secret: [SECRET] end", "uuid 3f2b8c1e-9a4d-4e7f-8b6a-1c2d3e4f5a6b end": "uuid [SECRET] end",
        "key wJa1rXUt/nFE2MI+K7MDENG_bPx5RfiCY end": "key [SECRET] end", "Name: Anna Meyer, 40": "Name: [NAME], 40",
        "we met Mr. John Smith there": "we met Mr. [NAME] there", "lives at 12 High Street now": "lives at [ADDRESS] now",
        "wohnt in Hauptstraße 12 dort": "wohnt in [ADDRESS] dort", "habite 5 rue de la Paix ici": "habite [ADDRESS] ici",
        "The secret of the token is old": "The secret of the token is old", "see 2020/01/some-article-title": "see 2020/01/some-article-title"}
    usual = [f"{name}{hashlib.md5(bytes([i])).hexdigest()} end" for i in range(20) for name in ("password=", "token: ")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*cases, *usual])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_a_labeler_that_guesses_counts_little():
    chance = reliabilities({(1, 1, 0): 300, (1, 1, 1): 300, (0, 0, 1): 500, (0, 0, 0): 500})
    assert min(chance[1, 1, 0], chance[1, 1, 1]) > 0.95 and chance[0, 0, 1] < 0.05
