"""Queries that apply the corpus operators to the tables in a directory, as functions of `(spark, data_dir)`.

Where all or part of a result can be expressed in SQL, the function is followed by a DuckDB reference query for tests.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweave.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from wattweave.llm.language_id import fit_language_id_model, identify_languages
from wattweave.llm.lm_scoring import fit_word_model, score_texts
from wattweave.llm.mixing import plan_mix
from wattweave.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from wattweave.llm.packing import pack_pieces
from wattweave.llm.tokens import tokenize_into_pieces
from wattweave.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from wattweave.llm.vector_search import find_nearest_neighbours
from wattweave.llm.warc import Archive, resolve_revisits
from wattweave.operators.ordered import rank_large_groups
from wattweave.sources.scratch import allocate_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_DOCUMENT_WORDS_SQL = rf"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
) AS words FROM documents
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` ids as held out, by hash. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(False),
    )


def cyclic_weights(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    ranked = rank_large_groups(sources, [], F.monotonically_increasing_id(), "rank")
    return ranked.select(
        "source",
        F.lit(list(weights))[((F.col("rank") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the 2048-token sequences, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences using vector best-fit, returning one row per piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and maximum-entropy models, with a 10% holdout."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, fit_word_model(docs.filter(~_is_held_out(10))))
    return scores.select(
        "doc_id", _is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


BASE_SCORES_SQL = f"""
WITH RECURSIVE checksums AS (
    SELECT doc_id, 0 AS bit, 4294967295 AS crc FROM documents
    UNION ALL
    SELECT doc_id, bit + 1, xor(crc >> 1, (xor(crc, ascii((doc_id::TEXT)[bit // 8 + 1]) >> bit % 8) & 1) * 3988292384)
    FROM checksums WHERE bit < 8 * len(doc_id::TEXT)
),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out, unnest(list_append(words, ' ')) AS token
    FROM ({_DOCUMENT_WORDS_SQL}) JOIN checksums USING (doc_id) WHERE bit = 8 * len(doc_id::TEXT)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1e-1) / (n + 1e-1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in `URL_RULES`, falling back to a model learned from the rules."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


URL_RULES_SQL = f"""
SELECT page_id, host, path, (
    SELECT arg_max(domain || prefix, len(domain || prefix))
    FROM (VALUES {", ".join(str(rule[1:]) for rule in URL_RULES)}) rules(domain, prefix)
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}')
               AS host
    FROM pages
)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words drawn from each document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(5).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_id_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 80% Jaccard threshold on four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(shingle, ' ') AS shingle
    FROM (
        SELECT doc_id, unnest([words[n:n + 3] FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM ({_DOCUMENT_WORDS_SQL}) WHERE len(words) > 0
    )
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained after exact deduplication on whitespace-normalized text."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(collapsed) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS collapsed FROM documents)
WINDOW copies AS (PARTITION BY collapsed)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, and read them back."""
    archive = Archive.write(
        read_table(spark, data_dir, "pages"),
        allocate_scratch_folder(spark, "archive").path,
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = resolve_revisits(
        archive.read().withColumns(payload_cols).drop("payload", "url"),
        list(payload_cols),
    )
    return records.select("page_id", *payload_cols, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
