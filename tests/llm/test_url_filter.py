import pytest

from logsmith.llm.url_filter import judge_urls

RULES = (("allow", "org/"), ("block", "site.org/es/"), ("allow", "site.org/es/good"), ("block", "com/de/"))


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme/com/de/", "", "", None, "allow"),
    ("http://WWW.Site.ORG/es/1?x#y", "www.site.org", "/es/1", "site.org/es/", "block"),
    ("http://site.org/es/good/1", "site.org", "/es/good/1", "site.org/es/good", "allow"),
    ("http://mysite.org/es/", "mysite.org", "/es/", "org/", "allow"),
    ("http://site.org", "site.org", "", None, "allow"),
    ("http://a.com?b://c", "a.com", "", None, "allow"),
    ("http://a.com/de/free-porn", "a.com", "/de/free-porn", "com/de/", "block"),
    ("http://porn.net/", "porn.net", "/", None, "block"),
    ("http://pornography-studies.net/", "pornography-studies.net", "/", None, "allow"),
    ("http://cheap-cheap.net/", "cheap-cheap.net", "/", None, "allow"),
    ("http://cheap-pills.net/", "cheap-pills.net", "/", None, "block"),
    ("http://a.net/Casino/FREE", "a.net", "/Casino/FREE", None, "block"),
])
def test_verdicts(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


@pytest.mark.parametrize("path", ["free-delivery?x=1", "loans/cheap", "track/1?free=1", "farm/win", "spam-filter",
                                  "a?sex=f&casino=no", "online/deals/" + "free/" * 2000])
def test_ordinary_addresses_stay(spark, path):
    pages = spark.createDataFrame([(1, f"http://a.net/{path}")] * 2, "page_id long, url string")
    assert [row.verdict for row in judge_urls(pages).collect()] == ["allow"] * 2


def test_no_pages_and_clashing_names(spark):
    pages = spark.createDataFrame([], "page_id long, url string, host string, terms int")
    assert judge_urls(pages).collect() == []
