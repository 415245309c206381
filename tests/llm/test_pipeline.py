import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from wattweave.sources.scratch import stage


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=240)
    clean = [
        (n, generate_text(rng, rng.randint(60, 200), lang), lang, f"s{n % 3}")
        for n, lang in enumerate(languages)
    ]
    clean += [
        (240, generate_text(rng, 3000), None, None),
        (None, generate_text(rng, 80), "aa", "s0"),
    ]
    non_alphabetic = [(300, None), (301, ""), (302, "1 2 3 %", "aa", "s0")]
    exact_duplicates = [(400, clean[0][1].replace(" ", " \n"), *clean[0][2:]), clean[1]]
    near_duplicates = [
        (500, f"{clean[2][1]} thing", *clean[2][2:]),
        (501, clean[3][1].partition(" ")[2], None, "s1"),
    ]
    docs = with_conflicting_columns(
        stored(spark, clean + non_alphabetic + exact_duplicates + near_duplicates),
        "score",
        "kept",
        "copies",
        "length",
    )

    results = [docs]
    for name, apply_stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(stage(apply_stage(spark, results[-1], ""), name))
    _, language_filtered, exact_deduped, near_deduped, mixed, packed = results

    assert all(result.columns == docs.columns for result in results[:-1])
    for result, expected in (
        (language_filtered, clean + exact_duplicates + near_duplicates),
        (exact_deduped, clean + near_duplicates),
        (near_deduped, clean),
    ):
        assert collect_multiset(result, "doc_id", "text", "lang", "source") == Counter(
            expected
        )
    sampled_rows = mixed.collect()
    assert (
        abs(
            sum(len(words(row.text)) for row in sampled_rows)
            / sum(len(words(row[1])) for row in clean)
            - 1.5
        )
        < 0.01
    )
    assert Counter(row.source for row in sampled_rows)["s0"] == 2 * sum(
        row[3] == "s0" for row in clean
    )
    assert collect_multiset(packed.filter("piece = 0"), "doc_id") == collect_multiset(
        mixed, "doc_id"
    )


def test_empty_input(spark, tmp_path):
    stored(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
