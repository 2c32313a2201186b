
from framesift.llm.url_filter import judge_urls, segment_hosts, split_name

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    path = rest[end:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path.split("?")[0].split("#")[0]


def rule(host, path):
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_split_takes_the_most_likely_words():
    cost = {"red": 2.0, "shoes": 3.0, "re": 1.5, "dsh": 9.0}
    assert split_name("redshoes", cost, 10.0) == ["red", "shoes"]
    assert split_name("xqz", {}, 10.0) == ["xqz"] and split_name("", {}, 1.0) == []


def test_unknown_stretches_stay_whole_however_long():
    cost = {"red": 2.0, "shoes": 3.0, "q" * 40: 5.0}
    unknown = "xyz" * 20
    assert split_name(f"red{unknown}shoes", cost, 10.0) == ["red", unknown, "shoes"]
    assert split_name("shoes" + "q" * 40 + "red", cost, 10.0) == ["shoes", "q" * 40, "red"]


def test_long_words_of_the_texts_are_found(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    hosts = spark.createDataFrame([(f"red{long}.1.com",), ("1.2.3.4",)], "host string")
    texts = spark.createDataFrame([(f"red {long} {long}skapitän com",)], "text string")
    assert {r.host: r.words for r in segment_hosts(hosts, texts).collect()} == {f"red{long}.1.com": ["red", long, "com"], "1.2.3.4": []}


def test_hosts_are_split_by_the_texts_words(spark):
    texts = spark.createDataFrame([("<b>Red</b> shoes and red hats",), ("shoes",), (None,)], "text string")
    hosts = spark.createDataFrame([("redshoes.example.com",), ("redshoes.example.com",), ("hats-2.org",)], "host string")
    got = {r.host: r.words for r in segment_hosts(hosts, texts).collect()}
    assert got == {"redshoes.example.com": ["red", "shoes", "example", "com"], "hats-2.org": ["hats", "org"]}


def test_rules_and_odd_urls(spark):
    urls = ["http://a.example.net/en/1", "https://Example.NET/de/2?x=/en/", "http://net", "http://net/", "http://x.notexample.com/de/", "http://b.example.com/de/#a",
            "http://c.org/fr/x", "http://c.org/fr", "HTTP://É.ORG/", "no scheme", "", None, "a://b://c/d", "http://x?y#z", "http://host\nline/pa\nth?q", "http://" + "a" * 3000 + ".com/"]
    pages = spark.createDataFrame([(i, u, "<p>text a</p>", "x") for i, u in enumerate(urls * 2)] + [(None, urls[0], None, None)],
                                  "page_id long, url string, html string, words string")
    got = judge_urls(pages).collect()
    assert len(got) == len(urls) * 2 + 1
    for r in got:
        host, path = parts(urls[(r.page_id or 0) % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule(host, path))
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_words_decide_where_no_rule_fits(spark):
    """Hosts under .net are blocked by rule and under .org allowed; the same words elsewhere follow them."""
    rows = [(i, f"http://{'cheappills' if i % 2 else 'bookclub'}.{'net' if i % 2 else 'org'}/fr/{i}", "cheap pills book club") for i in range(60)]
    rows += [(100, "http://cheappills.com/x", ""), (101, "http://bookclub.com/x", "")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[100] == "block" and got[101] == "allow"
