"""Test the URL filter against a brute-force check of every rule on every URL. All URLs are synthetic."""

import random
import re

import duckdb
import pytest

from staycast.llm import jobs, jobs_sql
from staycast.llm.url_filter import (
    BlockedBloomFilter,
    find_candidate_rules,
    apply_url_rules,
)
from staycast.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import sort_rows, collect_sorted_tuples

RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org",
    "http://org/",
    "HTTPS://WWW.Example.ORG/es/a?b#c",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org/en/15",
    "http://example.org/en/2?/en/1",
    "http://example.org:80/es/",
    "http://a.com?next=http://b.com/de/",
    "http://É.com/de/\nx",
    "http://a.com/fr/" + "x" * 100_000,
]


def expected_verdict(url, rules):
    host, path = (
        re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        if "://" in (url or "")
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def assert_verdicts_match_rules(spark, urls, rules, further_rules=(), **options):
    rows = [*enumerate(urls), (0, urls[0]), (1, urls[-1]), (None, urls[-1])]
    pages_df = create_small_df(spark, rows, "page_id bigint, url string").selectExpr(
        "*", "1 host", "2 rule", "3 block"
    )
    result_df = apply_url_rules(
        pages_df,
        create_small_df(spark, [*rules, *further_rules], RULE_SCHEMA),
        **options,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (*row, *expected_verdict(row[1], rules)) for row in rows
    )


def test_edge_case_urls_with_default_rules(spark):
    assert_verdicts_match_rules(
        spark,
        EDGE_CASE_URLS,
        jobs.URL_RULES,
        further_rules=[("block", None, "/"), (None, "com", None)],
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"max_blocks": 1, "broadcast_bytes": 0}],
    ids=["roomy", "overfull, shuffled"],
)
def test_join_removes_bloom_filter_false_positives(spark, options):
    rng = random.Random(0)

    def random_host_path():
        labels = rng.choices("abcdef", k=rng.randint(2, 4))
        path = rng.choices("xy/", k=rng.randrange(5))
        return ".".join(labels), "/" + "".join(path)

    rules = [(rng.choice(["allow", "block"]), *random_host_path()) for _ in range(600)]
    assert_verdicts_match_rules(
        spark,
        ["http://" + "".join(random_host_path()) for _ in range(1_000)],
        rules,
        **options,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id", "concat('site', id, '.example/') AS key"
    )
    hits_df = BlockedBloomFilter.of(
        keys_df.where("id < 10000"), "key", 10_000 * 16 // 512
    ).possible_members(keys_df, "key")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 150


def test_path_prefixes_are_generated_only_for_listed_domains(spark):
    domain_filter = BlockedBloomFilter.of(
        create_small_df(spark, [("b.example",)], "key string"), "key", 4
    )
    rows = [
        (page_id, "", host, "/" + "x" * 79)
        for page_id, host in enumerate(["a.b.example", "a.c.example"])
    ]
    urls_df = create_small_df(
        spark, rows, "page_id bigint, url string, host string, path string"
    )
    candidates_df = find_candidate_rules(
        urls_df, domain_filter, [1, 2, 3, 4], list(range(1, 200))
    )
    assert collect_sorted_tuples(candidates_df, "page_id", "rule") == sort_rows(
        (0, "b.example/" + "x" * n) for n in range(80)
    )


def test_empty_tables(spark):
    assert_verdicts_match_rules(spark, EDGE_CASE_URLS, [])
    empty_pages_df = create_small_df(spark, [], "page_id bigint, url string")
    assert apply_url_rules(
        empty_pages_df, create_small_df(spark, jobs.URL_RULES, RULE_SCHEMA)
    ).isEmpty()


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(Exception, match="Not a URL rule: deny"):
        assert_verdicts_match_rules(spark, EDGE_CASE_URLS, [("deny", "com", "/")])


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = conn.sql(jobs_sql.URL_FILTER_SQL).to_arrow_table()
    result_df = jobs.url_filter(spark, sample_dir)
    assert_same_rows(result_df.toArrow(), expected)
    result_df.explain()
    assert not re.findall("Python|Arrow|html|NestedLoop", capsys.readouterr().out)
