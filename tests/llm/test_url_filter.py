"""Test URL rules and character n-gram models. The URLs are synthetic test data."""

import math
from collections import Counter, defaultdict

import pytest

from odograph.llm import queries
from odograph.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.llm.support import read_sample_column, generate_words
from tests.support import assert_same_rows, create_df, collect_rows


def run_url_filter(spark, urls, rules, **options):
    pages = create_df(spark, [(url,) for url in urls], "url string")
    return classify_urls(pages, create_df(spark, rules, RULES_SCHEMA), **options)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    matched_cases = [
        (
            "http://A.Example.ORG/es/1?q=/x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        *[("http://example.org/en/2", "example.org", "/en/2", "org/", "allow")] * 2,
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://É.com/fr/?to=http://a.org/", "É.com", "/fr/", "com/fr/", "allow"),
        ("x://tie.net/", "tie.net", "/", "tie.net/", "block"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    unmatched_cases = [
        ("http://example.org?a=/es/", "example.org", ""),
        ("http://a.com/DE/", "a.com", "/DE/"),
        ("http://a.org:80/", "a.org:80", "/"),
        *((url, "", "") for url in ("example.org/es/", "", None)),
    ]
    edge_case_rules = [("allow", "tie.net", "/"), ("block", "TIE.net", "/")]
    edge_case_rules += [(None, "com", ""), ("block", None, "")]
    pages = create_df(
        spark, [case[:1] for case in matched_cases + unmatched_cases], "url string"
    )
    pages = pages.selectExpr("*", "1 AS score", "2 AS host")
    result = classify_urls(
        pages, create_df(spark, [*queries.URL_RULES, *edge_case_rules], RULES_SCHEMA)
    )
    assert result.columns[1:] == [
        "score",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    ]

    rows = collect_rows(result.drop("score"))
    assert_same_rows([row[:5] for row in rows if row[3]], matched_cases)
    assert_same_rows([row[:3] for row in rows if not row[3]], unmatched_cases)
    assert all(
        row[4] == ("block" if row[5] > 0.5 else "allow") for row in rows if not row[3]
    )


def test_models_generalise_rules_to_unseen_hosts(spark):
    def generate_urls(pattern, seed, count):
        return [
            pattern.format(word, n)
            for n, word in enumerate(generate_words(seed, count))
        ]

    training_urls = generate_urls("http://{}.good.org/library/{}", 1, 150)
    training_urls += generate_urls("http://{}-casino.bad.org/win{}", 2, 150)
    benign_urls = generate_urls("http://{}.net/library/{}", 3, 30)
    spam_urls = generate_urls("http://{}-casino.net/win{}", 4, 30)
    rules = [("allow", "good.org", "/"), ("block", "bad.org", "/")]
    verdicts = dict(
        collect_rows(
            run_url_filter(
                spark, training_urls + benign_urls + spam_urls, rules
            ).select("url", "verdict")
        )
    )
    assert {verdicts[url] for url in benign_urls} == {"allow"}
    assert {verdicts[url] for url in spam_urls} == {"block"}


def test_score_matches_smoothed_per_character_likelihood_ratio(spark):
    def extract_ngrams(url):
        padded = f"\x02\x02{url}\x03"
        return [
            ([padded[i - n : i] for n in range(3)], padded[i])
            for i in range(2, len(padded))
        ]

    def mean_log_likelihood(url, training_urls):
        counts, total = defaultdict(Counter), 0
        for contexts, char in (
            ngram
            for training_url in training_urls
            for ngram in extract_ngrams(training_url)
        ):
            for context in contexts:
                counts[context][char] += 1
        for contexts, char in extract_ngrams(url):
            probability = 1 / 256
            for char_counts in (
                counts[context] for context in contexts if counts[context].total() >= 3
            ):
                probability = (char_counts[char] + len(char_counts) * probability) / (
                    char_counts.total() + len(char_counts)
                )
            total += math.log(probability)
        return total / len(extract_ngrams(url))

    allowed, blocked, unmatched = (
        {f"x://{host}/{w}" for w in generate_words(ord(host), 20)} for host in "abc"
    )
    rules = [("allow", "a", ""), ("block", "b", None)]
    result = run_url_filter(
        spark, allowed | blocked | unmatched, rules, order=2, calibration_share=0
    )
    for url, *_, block_probability in collect_rows(result):
        log_ratio = mean_log_likelihood(url, blocked) - mean_log_likelihood(
            url, allowed
        )
        assert block_probability == pytest.approx(1 / (1 + math.exp(-log_ratio)))


def test_model_defaults_to_allow_when_training_data_lacks_a_class(spark):
    result = run_url_filter(spark, ["x://a/", "x://b/"], [("block", "a", "/")])
    assert sorted(collect_rows(result.select("host", "verdict"))) == [
        ("a", "block"),
        ("b", "allow"),
    ]
    assert collect_rows(run_url_filter(spark, [], [])) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    urls = read_sample_column(sample_dir, "pages", "url")
    rows = collect_rows(queries.url_verdicts(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(urls)
    for page_id, host, path, rule, verdict, _ in rows:
        assert f"://{host}{path}".lower() in urls[page_id].lower()
        matching_rules = {
            domain + prefix: rule_verdict
            for rule_verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        assert rule == max(
            matching_rules, key=len, default=None
        ) and verdict == matching_rules.get(rule, verdict)
