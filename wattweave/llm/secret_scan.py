"""Detect credentials in text without running Python on the executors.

A high-recall regex extracts candidates. A random forest trained on labelled findings then distinguishes
secrets from checksums, identifiers and placeholders. The trees are trained with MLlib and evaluated as SQL
CASE expressions.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweave.functions.numeric import deterministic_uniform
from wattweave.llm.frames import select_id_and_text
from wattweave.sources.scratch import stage

# A candidate is either a quoted value of 8 or more characters in an assignment, or 16 or more characters from
# the base64 alphabets that include a digit or a non-leading uppercase letter.
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ASSIGNED_VALUE_PATTERN = r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])"""
_KEY_LIKE_PATTERN = rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{16}})(?=[0-9]|.[a-z+/_-]*+[A-Z0-9]){_KEY_CHARACTER}++={{0,2}}"
CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_KEY_LIKE_PATTERN}"

# Words commonly found in code identifiers and placeholders.
DICTIONARY = tuple(
    """abstract access account adapter admin api application auth base bean buffer builder cache change class client
    code config connection context controller create data default delete dummy element enter error event example
    exception factory fake file get handler here http image index input insert instance internal item key list
    listener local login manager message model module name node none null number object output page password path
    placeholder private provider public query reader redacted replace request resource response sample secret server
    service session set source src static stream string system table test the this token type update user util value
    version view with writer your""".split()
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3
_CONTEXT_COLUMNS = ("before", "after", "path")
# Providers give their keys a short fixed prefix, so a value's prefixes are also treated as cue words.
_CUE_COLUMNS = (*_CONTEXT_COLUMNS, "value")
_PREFIX_LENGTHS = (4, 3)
_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]")
_CUE_Z_SCORE = 2.0


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier. `cues` maps (column, indicates a secret) to cue words. Each tree returns 1 for a secret."""

    dictionary: Sequence[str]
    cues: Mapping[tuple[str, bool], Sequence[str]]
    trees: Sequence[str]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: `doc_id`, `start` (0-based character offset), `value`, `before`, `after`, `path`.

    `path_col` names the column holding each text's origin. Nulls in it and in `text` are treated as empty strings.
    Each row is scanned in full and independently, even if its id is null or duplicated. Other columns are ignored.
    """
    texts = select_id_and_text(
        docs, F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    )
    matched = texts.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "value": F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0),
        }
    )
    with_gaps = matched.filter("size(value) > 0").withColumn(
        "gaps", F.split("text", CANDIDATE_PATTERN)
    )
    before, after = (F.slice("gaps", start, F.size("value")) for start in (1, 2))
    candidates = with_gaps.select(
        "place",
        "doc_id",
        "path",
        F.posexplode(
            F.arrays_zip("value", before.alias("before"), after.alias("after"))
        ),
    ).select(
        *("place", "pos", "doc_id", "col.value", "path"),
        F.length("col.before").alias("gap"),
        F.right("col.before", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left("col.after", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
    )
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("place").orderBy("pos")
    )
    return stage(candidates, "candidates").select(
        "doc_id", (end - F.length("value")).alias("start"), "value", *_CONTEXT_COLUMNS
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 20_000,
    n_cues: int = 200,
    n_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a secret classifier on rows with `value`, `before`, `after`, `path` and the label `is_secret`.

    The `n_cues` most predictive context words, path words and value prefixes are selected from all findings. The
    forest is trained on at most `max_examples` distinct rows, sampled by hash so the model is independent of
    partitioning. Rows without a label or value are dropped, and other nulls are treated as empty strings. With no
    training data, the model classifies every candidate as a secret.
    """
    text_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("value", *_CONTEXT_COLUMNS)
    )
    labelled = findings.select(*text_cols, F.col("is_secret").cast("boolean"))
    labelled = stage(
        labelled.filter("value != '' AND is_secret IS NOT NULL").distinct(), "findings"
    )
    n_findings, positive_rate = labelled.agg(
        F.count("*"), F.avg(F.col("is_secret").cast("double"))
    ).first()
    if positive_rate in (None, 0, 1):
        return SecretModel(dictionary, {}, ["0D" if positive_rate == 0 else "1D"])

    cues = _select_cues(labelled, positive_rate, n_cues)
    # Sample before the limit, which would otherwise pull `max_examples` rows from every partition into one task.
    presample = labelled.withColumn(
        "lot", deterministic_uniform(*labelled.columns)
    ).filter(F.col("lot") < max_examples / n_findings)
    sample = presample.orderBy("lot").limit(max_examples)
    examples = sample.select(
        _build_features(dictionary, cues).alias("f"),
        F.col("is_secret").cast("double").alias("label"),
    )
    examples = stage(examples, "examples").withColumn(
        "features", array_to_vector(F.col("f"))
    )
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, seed=seed
    ).fit(examples)
    return SecretModel(
        dictionary,
        cues,
        [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        ],
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add `probability`, the fraction of trees that predict a secret, to the output of `find_candidates`."""
    with_features = candidates.withColumn(
        "f", _build_features(model.dictionary, model.cues)
    )
    votes = F.aggregate(
        F.array(*map(F.expr, model.trees)), F.lit(0.0), lambda acc, vote: acc + vote
    )
    return with_features.withColumn("probability", votes / len(model.trees)).drop("f")


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `find_candidates` rows whose `probability` is at least `threshold`. Clean documents yield no rows."""
    scored = stage(score_candidates(find_candidates(docs, path_col), model), "rated")
    return scored.filter(F.col("probability") >= threshold)


def _words(place: str) -> Column:
    """Tokenize column `place` into value prefixes, or lowercased path or same-line context words (nearest first)."""
    if place == "value":
        return F.array(*(F.left(place, F.lit(length)) for length in _PREFIX_LENGTHS))
    line = {
        "before": F.substring_index(place, "\n", -1),
        "after": F.substring_index(place, "\n", 1),
    }.get(place, place)
    normalized = F.lower(F.regexp_replace(line, "(?<=[a-z])(?=[A-Z])", " "))
    words = F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)
    return (
        words
        if place == "path"
        else F.slice(
            F.reverse(words) if place == "before" else words, 1, _CONTEXT_WORDS
        )
    )


def _select_cues(
    labelled: DataFrame, positive_rate: float, limit: int
) -> dict[tuple[str, bool], list[str]]:
    """Select the words whose positive rate deviates most from the overall rate, by absolute z-score."""
    words_by_col = F.map_from_arrays(
        F.lit(list(_CUE_COLUMNS)),
        F.array(*map(F.array_distinct, map(_words, _CUE_COLUMNS))),
    )
    words = labelled.select(
        "is_secret", F.explode(words_by_col).alias("place", "word")
    ).withColumn("word", F.explode("word"))
    n = F.count("*")
    z_score = (F.count_if("is_secret") - n * positive_rate) / F.sqrt(
        n * positive_rate * (1 - positive_rate)
    )
    significant_words = (
        words.groupBy("place", "word")
        .agg(z_score.alias("z"))
        .filter(F.abs("z") >= _CUE_Z_SCORE)
    )
    cues = {}
    for place, word, score in (
        significant_words.orderBy(F.abs("z").desc(), "place", "word")
        .limit(limit)
        .collect()
    ):
        cues.setdefault((place, score > 0), []).append(word)
    return cues


def _build_features(
    dictionary: Sequence[str], cues: Mapping[tuple[str, bool], Sequence[str]]
) -> Column:
    value, length = F.col("value"), F.length("value")

    def match_density(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def cue_proximity(place: str, is_positive: bool) -> Column:
        """Return the reciprocal rank of the nearest matching cue word, or 0 if there is none."""
        is_cue = F.transform(
            _words(place),
            lambda word: word.isin(list(cues.get((place, is_positive), ()))),
        )
        return F.coalesce(
            F.try_divide(F.lit(1), F.array_position(is_cue, True)), F.lit(0)
        )

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = [
        length,
        *map(match_density, _CHARACTER_CLASSES),
        # Character transitions: class changes, letter to digit, lowercase to uppercase, and repeats.
        *map(
            match_density,
            (
                "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+",
                "[a-zA-Z][0-9]",
                "[a-z][A-Z]",
                r"(.)(?=\1)",
            ),
        ),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        F.col("before").rlike(r"""[=:] ?["']?\z"""),
        *(
            cue_proximity(place, is_positive)
            for place in _CUE_COLUMNS
            for is_positive in (True, False)
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the If, Else and Predict lines of an MLlib tree's debug string to SQL over the feature array `f`."""
    match next(lines).replace("(", "").replace(")", "").split():
        case ["Predict:", prediction]:
            return f"{prediction}D"
        case ["If", "feature", index, "<=", threshold]:
            left_sql = _tree_to_sql(lines)
            _ = next(lines)
            right_sql = _tree_to_sql(lines)
            return f"CASE WHEN f[{index}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
        case unknown:
            raise ValueError(f"not a line of a tree: {unknown}")
