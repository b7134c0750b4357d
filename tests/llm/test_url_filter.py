import random

from tallymart.llm import sql
from tallymart.llm.queries import URL_RULES, url_verdicts
from tallymart.llm.url_filter import evaluate_urls, create_rule_table
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns

CASES = {
    "https://WWW.Example.NET/en/a?x=/de/#y": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?u=http://example.com/de/": ("example.net", "", None, "allow"),
    "http://a.b.example.com/de/x/y/z": (
        "a.b.example.com",
        "/de/x/y/z",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "://É.ORG/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "ftp://planet/": ("planet", "/", None, "allow"),
    "file:///net/": ("", "/net/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 20_000}net{'/b' * 20_000}": (
        "a." * 20_000 + "net",
        "/b" * 20_000,
        "net/",
        "block",
    ),
}


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_handles_edge_case_and_duplicate_urls_with_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_pages(spark, CASES).union(make_pages(spark, CASES))
    )
    results = collect_sorted_by_id(
        evaluate_urls(pages, create_rule_table(spark, URL_RULES))
    )
    assert [
        (row.host, row.path, row.rule, row.verdict) for row in results[::2]
    ] == list(CASES.values())
    assert results[::2] == results[1::2]
    assert results[0].digest == results[0]["a.b"] == "mine"


def test_many_rules_match_brute_force_without_broadcast(spark, nothing_fits):
    rng = random.Random(1)

    def generate_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("ab", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_and_path(rng.randint(1, 3), rng.randint(1, 4)),
        )
        for _ in range(120)
    ]
    url_parts = [
        generate_host_and_path(rng.randint(1, 5), rng.randint(0, 7)) for _ in range(600)
    ]

    def match_longest_rule(host, path):
        host_matches = [
            (verdict, h, p) for verdict, h, p in rules if f".{host}".endswith(f".{h}")
        ]
        matches = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in host_matches
            if path.startswith(p)
        ]
        return max(matches)[1:] if matches else ("block", None)

    urls = [f"http://{host}{path}" for host, path in url_parts]
    verdicts_df = evaluate_urls(
        make_pages(spark, urls), create_rule_table(spark, rules), "block"
    )
    assert [(row.verdict, row.rule) for row in collect_sorted_by_id(verdicts_df)] == [
        match_longest_rule(*parts) for parts in url_parts
    ]


def test_hash_prefix_collision_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr("tallymart.llm.url_filter.PREFIX_HEX_DIGITS", 1)
    verdicts_df = evaluate_urls(
        make_pages(spark, [f"http://h{n}/" for n in range(200)]),
        create_rule_table(spark, [("block", "H7", "/")]),
    )
    assert [row.host for row in verdicts_df.where("verdict = 'block'").collect()] == [
        "h7"
    ]


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = make_pages(spark, ["http://a", "http://b/", None])
    rules = create_rule_table(
        spark,
        [
            ("block", "a", None),
            ("block", None, "/"),
            ("block", "", ""),
            ("maybe", "b", "/"),
        ],
    )
    assert [
        row.verdict for row in collect_sorted_by_id(evaluate_urls(pages, rules))
    ] == ["block", "allow", "allow"]
    assert [
        row.verdict
        for row in collect_sorted_by_id(
            evaluate_urls(pages, create_rule_table(spark, []))
        )
    ] == ["allow"] * 3
    assert evaluate_urls(pages.limit(0), rules).collect() == []


def test_sample_verdicts_match_sql(spark, sample):
    assert_tables_equal(
        url_verdicts(spark, sample), run_sql(sql.URL_VERDICTS_SQL, sample)
    )
