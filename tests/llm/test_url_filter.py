import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
)
from wattweave.llm import url_filter
from wattweave.llm.queries import URL_RULES
from wattweave.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    fit_platt_scaling,
    score_urls,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "verdict": pa.string()}
)

# All URLs are synthetic test data.
MATCHED_URLS = {
    "http://WWW.Example.ORG/es/x?y=/z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", BLOCK),
    "https://É.com/fr/"
    + "é" * 30_000: ("É.com", "/fr/" + "é" * 30_000, "com/fr/", ALLOW),
}
UNMATCHED_URLS = {
    "http://example.org?q=/es/": ("example.org", ""),
    "http://example.org:80/es/": ("example.org:80", "/es/"),
    "http://a.com/FR/😀": ("a.com", "/FR/😀"),
    "example.org/es/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def generate_labelled_urls(
    seed: int, n_urls: int, hosts: dict[str, str]
) -> list[tuple]:
    """Generate labelled URLs, using one synthetic language for allowed paths and another for blocked paths."""
    rng = random.Random(seed)
    verdicts = rng.choices([ALLOW, BLOCK], k=n_urls)
    paths = (
        generate_text(rng, 5, "aa" if verdict == ALLOW else "bb").replace(" ", "/")
        for verdict in verdicts
    )
    return [
        (n, f"http://{hosts[verdict]}/{next(paths)}", verdict)
        for n, verdict in enumerate(verdicts)
    ]


def test_rules_label_matched_urls_and_model_classifies_unmatched_urls(spark):
    train_rows = generate_labelled_urls(0, 400, {ALLOW: "a.com/fr", BLOCK: "a.com/de"})
    test_rows = generate_labelled_urls(1, 200, dict.fromkeys((ALLOW, BLOCK), "b.net"))
    rows = [
        *train_rows,
        *test_rows,
        *((None, url) for url in [*MATCHED_URLS, *UNMATCHED_URLS, *UNMATCHED_URLS]),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            stored(spark, rows, PAGES_SCHEMA), "host", "key", "gram"
        ),
        URL_RULES,
    )
    verdicts = classified_df.collect()
    by_url = {row.url: row for row in verdicts}

    assert len(verdicts) == len(rows) and {row.verdict for row in verdicts} == {
        ALLOW,
        BLOCK,
    }
    assert {
        url: tuple(by_url[url][c] for c in ("host", "path", "rule", "verdict"))
        for url in MATCHED_URLS
    } == MATCHED_URLS
    assert {
        url: (by_url[url].host, by_url[url].path)
        for url in UNMATCHED_URLS
        if by_url[url].rule is None
    } == UNMATCHED_URLS
    assert sum(
        by_url[url].verdict == verdict for _, url, verdict in test_rows
    ) >= 0.98 * len(test_rows)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("broadcast_grams", [100_000, 8])
def test_scores_match_reference_witten_bell_models(spark, monkeypatch, broadcast_grams):
    monkeypatch.setattr(url_filter, "_BROADCAST_GRAMS", broadcast_grams)
    labelled_df = stored(
        spark,
        generate_labelled_urls(2, 60, {ALLOW: "good.org", BLOCK: "bad.com"}),
        PAGES_SCHEMA,
    )
    next_char_counts = defaultdict(Counter)

    def extract_ngrams(url: str):
        padded = f"\x02\x02\x02{url}\x03"
        return [
            ([padded[end - n : end] for n in range(4)], padded[end])
            for end in range(3, len(padded))
        ]

    def log_likelihood(url: str, verdict: str) -> float:
        total = 0
        for contexts, character in extract_ngrams(url):
            probability = 1 / 256
            for counts in filter(
                None, (next_char_counts[verdict, context] for context in contexts)
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    for row in labelled_df.where("pmod(xxhash64(url), 5) > 0").collect():
        for contexts, character in extract_ngrams(row.url):
            for context in contexts:
                next_char_counts[row.verdict, context][character] += 1
    test_df = stored(
        spark,
        enumerate(["http://good.org/thing", "https://bad.com/ü😀", "", "zzz"]),
        PAGES_SCHEMA,
    )
    for row in score_urls(test_df, fit_url_model(labelled_df, order=3)).collect():
        expected = (log_likelihood(row.url, BLOCK) - log_likelihood(row.url, ALLOW)) / (
            len(row.url) + 1
        )
        assert row.score == pytest.approx(expected, abs=1e-8)


def test_platt_scaling_recovers_logistic_curve_and_stays_finite_on_separable_data():
    blocked_counts = {x / 2: round(1e6 / (1 + math.exp(1 - x))) for x in range(-6, 7)}
    histogram = [
        row
        for x, n in blocked_counts.items()
        for row in ((x, True, n), (x, False, 10**6 - n))
    ]
    assert fit_platt_scaling(histogram) == pytest.approx((2, -1), rel=1e-3)
    slope, intercept = fit_platt_scaling([(-1, False, 10**9), (3, True, 8)])
    assert 1 / (1 + math.exp(-3 * slope - intercept)) == pytest.approx(0.9, abs=1e-3)


def test_handles_empty_rules_or_pages(spark):
    classified_df = classify_urls(
        stored(spark, [(1, "http://a.net/")], PAGES_SCHEMA), []
    )
    assert collect_multiset(classified_df, "rule", "verdict", "block_probability") == {
        (None, ALLOW, 0.5): 1
    }
    assert (
        classify_urls(
            stored(spark, [], PAGES_SCHEMA), [UrlRule(BLOCK, "net", "/")]
        ).collect()
        == []
    )
