"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads ``documents`` or related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.llm import bpe, web_archives
from weekwatch.llm.divergence import source_divergence
from weekwatch.llm.frames import read_corpus_table
from weekwatch.llm.language import fit_language_model, identify_language
from weekwatch.llm.mixing import capped_mixture, mix_sources
from weekwatch.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from weekwatch.llm.neighbours import build_index, nearest_neighbours
from weekwatch.llm.repeats import remove_span_bytes, find_repeats
from weekwatch.llm.sharding import shuffle_into_shards
from weekwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from weekwatch.llm.url_rules import ALLOW, BLOCK, UrlRule, apply_url_rules
from weekwatch.storage.workspace import new_scratch_path

SITE_RULES = (
    UrlRule.site(ALLOW, "org/"),
    UrlRule.site(BLOCK, "example.org/es/"),
    UrlRule.site(BLOCK, "example.org/en/1"),
    UrlRule.site(ALLOW, "com/fr/"),
    UrlRule.site(BLOCK, "com/de/"),
)

# Reference SQL (DuckDB dialect) for two of the queries. Not optimized for scale.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM payloads
"""


def _documents(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "held_out", F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = _with_holdout_flag(_documents(spark, data_dir, "lang"))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a digest of the remainder."""
    return find_repeats(_documents(spark, data_dir), length=50).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.sha2(remove_span_bytes(F.col("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        _documents(spark, data_dir), SimilaritySettings(words=2, threshold=0.8)
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each text through BPE and return the token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary, text_col="decoded").selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count and return each document's shard, slot, size and checksum."""
    return shuffle_into_shards(_documents(spark, data_dir), shards=24).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mixture that caps source weights at twice the mean."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, capped_mixture(docs, cap=2.0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``SITE_RULES`` and allow/block verdict."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return verdicts.drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "web-archives")
    web_archives.write_packages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    records = web_archives.read_records(
        web_archives.package_index(spark, archive_dir)
    ).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return web_archives.resolve_revisits(records).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% marked ``held_out`` are excluded from training."""
    docs = _documents(spark, data_dir)
    labels = _with_holdout_flag(
        read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    ).filter("NOT held_out")
    scored = score_toxicity(_with_holdout_flag(docs), fit_toxicity_model(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted")


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in the same language and its 50 most overrepresented terms."""
    return source_divergence(_documents(spark, data_dir, "lang", "source"))
