"""Secret scanning tests. All credentials are randomly generated test data, not real secrets."""

import random
import re
import string

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
)
from wattweave.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    fit_secret_model,
    score_candidates,
    scan_secrets,
)
from wattweave.session import create_small_dataframe

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_fake_key(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )


def findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings. Each negative differs from a secret in just one of value, context or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key, prefix, suffix = (
            generate_fake_key(rng),
            generate_text(rng, 2),
            generate_text(rng, 3),
        )
        assignment = f'{prefix} {rng.choice(["token", "apiKey", "password"])} = "'
        rows += [
            *[
                (generate_fake_key(rng), assignment, suffix, "app/settings.py", True)
                for _ in range(3)
            ],
            (key, assignment, suffix, "tests/fixtures.py", False),
            (key, f'{prefix} checksum = "', suffix, "app/settings.py", False),
            (key, assignment, f'" # revoked {suffix}', "app/settings.py", False),
            (
                "".join(map(str.title, rng.sample(DICTIONARY, 5))),
                assignment,
                suffix,
                "app/settings.py",
                False,
            ),
            ("x" * len(key), assignment, suffix, "app/settings.py", False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, None, None, True),
        ("unlabelled", None, None, None, None),
        ("0" * 20, None, None, None, False),
    ]
    return fit_secret_model(
        with_conflicting_columns(
            create_small_dataframe(
                spark, findings(0, 150) + edge_cases, FINDINGS_SCHEMA
            ),
            "f",
            "lot",
        ),
        n_trees=15,
    )


def test_model_separates_held_out_secrets_from_non_secrets(spark, model):
    scored_df = score_candidates(
        create_small_dataframe(spark, findings(1, 50), FINDINGS_SCHEMA), model
    )
    confusion_matrix = collect_multiset(
        scored_df.selectExpr("is_secret", "probability >= 0.5")
    )
    assert (
        confusion_matrix[True, False] + confusion_matrix[False, True]
        <= 0.02 * confusion_matrix.total()
    )


def test_detects_keys_distinguished_only_by_prefix(spark):
    rng = random.Random(5)

    def make_findings_df(count: int):
        prefixes = ("QZKY", "") * count
        values = (
            prefix + "".join(rng.choices(string.ascii_uppercase, k=20 - len(prefix)))
            for prefix in prefixes
        )
        return create_small_dataframe(
            spark,
            [(value, "", "", "", value.startswith("QZKY")) for value in values],
            FINDINGS_SCHEMA,
        )

    scored_df = score_candidates(
        make_findings_df(100), fit_secret_model(make_findings_df(200))
    )
    assert collect_multiset(
        scored_df.selectExpr("is_secret", "probability >= 0.5")
    ) == {(True, True): 100, (False, False): 100}


def test_finds_candidates_with_document_offsets(spark):
    key = generate_fake_key(random.Random(2))
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        key,
        f'😀 é pass: "hunter2!!"\n{key} {key}==',
        f"{generate_text(rng, 50_000)} {key}",
        "A1" * 40_000,
    ]
    texts += [
        "Averyveryverylongplainword and_another_plain_name",
        'said "quotation" twice',
    ]
    candidates = find_candidates(stored(spark, enumerate(texts))).collect()
    assert sorted(row.value for row in candidates) == sorted(
        [key, "hunter2!!", key, f"{key}==", key, "A1" * 40_000]
    )
    for row in candidates:
        assert texts[row.doc_id][row.start - len(row.before) :].startswith(
            row.before + row.value + row.after
        )


def test_scan_reports_only_secrets(spark, model):
    key = generate_fake_key(random.Random(4))
    path = "app/settings.py"
    text = (
        f'checksum = "{key}"\npassword = "xxxxxxxxxxxxxxxxxxxxxxxxxxx"\ntoken = "{key}"'
    )
    rows = [
        *((doc_id, text, None, path) for doc_id in (1, 1, None)),
        (2, text, None, "tests/fixtures.py"),
    ]
    docs_df = with_conflicting_columns(
        stored(spark, [*rows, (3, None), (4, "plain words")]),
        "value",
        "path",
        "probability",
    )
    start = text.rindex(key)
    assert collect_multiset(
        scan_secrets(docs_df, model), "doc_id", "start", "value"
    ) == {(1, start, key): 2, (None, start, key): 1}
    plan = (
        score_candidates(find_candidates(docs_df), model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|UDF|ExistingRDD", plan)


def test_empty_training_set_flags_every_candidate(spark):
    untrained_model = fit_secret_model(
        create_small_dataframe(spark, [], FINDINGS_SCHEMA)
    )
    assert collect_multiset(
        scan_secrets(stored(spark, [(1, "0" * 16)]), untrained_model), "probability"
    ) == {(1.0,): 1}
    assert scan_secrets(stored(spark, []), untrained_model).collect() == []
