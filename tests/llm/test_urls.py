from furrow.llm.queries import SITE_RULES
from furrow.llm.urls import SiteRule, TermBlocklist, classify_urls
from tests.llm.support import PAGE_SCHEMA, table
from tests.support import get_physical_plan, collect_tuples


def run_url_filter(spark, urls, *filter_args):
    return classify_urls(
        table(spark, [(None, url, None) for url in urls], PAGE_SCHEMA), *filter_args
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Shop.EXAMPLE.com/en/1?x#y": (
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/porn": (
            "notexample.com",
            "/en/porn",
            "com/",
            "allow",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=/en/": ("example.com", "", None, "allow"),
        "https://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        "x://É.net/es/a://b": ("É.net", "/es/a://b", "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [*cases, None], SITE_RULES)
    assert collect_tuples(result_df.select("host", "path", "rule", "verdict")) == [
        *cases.values(),
        cases[None],
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "a/%50orn.html": ("block", ["porn"], []),
        "x" * 500_000 + "?q=link_farm": ("block", ["link farm"], []),
        "onlinecasino24": ("block", ["online casino"], []),
        "freebets": ("block", [], ["bets", "free"]),
        "casino/casino-casino": ("allow", [], ["casino"]),
        "free-download": ("allow", [], ["download", "free"]),
        "essex/alphabets/winter/sextant": ("allow", [], []),
    }
    result_df = run_url_filter(spark, [f"http://example.org/{path}" for path in cases])
    assert collect_tuples(
        result_df.select("verdict", "strict_terms", "soft_terms")
    ) == list(cases.values())


def test_block_rule_wins_ties_and_empty_inputs_are_supported(spark):
    rules = [SiteRule("allow", "example.org"), SiteRule("block", "example.org")]
    assert (
        run_url_filter(spark, ["http://example.org"], rules, TermBlocklist((), {}))
        .first()
        .verdict
        == "block"
    )
    assert collect_tuples(run_url_filter(spark, [])) == []
