"""Weekly email aggregates for investigations: recipients and watchlist term matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import COMPANY_DOMAIN, USER_WEEK_KEYS
from weekwatch.functions.literals import typed_literal
from weekwatch.functions.text import WHOLE_WORD, WORD_CHARACTER, body_length
from weekwatch.operators.joins import skew_safe_join
from weekwatch.sources.events import with_user_week
from weekwatch.storage.workspace import materialize

MOST_INLINE_WORDS = 500

_TOKEN_PATTERN = rf"(?s){WORD_CHARACTER}+|."
_TERMS_TYPE = "array<struct<word string, pattern string, topics array<string>>>"


def recipients_weekly(
    events: DataFrame, company_domain: str = COMPANY_DOMAIN
) -> DataFrame:
    """Compute distinct recipient counts and external email volume per user-week.

    Each message is exploded to one row per address and counted only on the first row. The shuffle key
    therefore includes the address, which spreads a bulk sender across all tasks.
    """
    internal_suffix = f"@{company_domain.lower()}"
    addresses = F.array_remove(F.split(F.trim(F.lower("recipients")), " *[,;] *"), "")
    messages = with_user_week(events).select(
        *USER_WEEK_KEYS, addresses.alias("addresses"), body_length().alias("chars")
    )
    return (
        messages.withColumn(
            "goes_outside",
            F.exists("addresses", lambda address: ~address.endswith(internal_suffix)),
        )
        .selectExpr(
            *USER_WEEK_KEYS,
            "chars",
            "goes_outside",
            "posexplode_outer(addresses) AS (nth, address)",
        )
        .groupBy(*USER_WEEK_KEYS, "address")
        .agg(
            F.expr("count_if(goes_outside AND nth = 0) AS outside_messages"),
            F.expr("sum(IF(goes_outside AND nth = 0, chars, 0)) AS outside_chars"),
        )
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            F.count("address").alias("addresses"),
            F.count_if(~F.col("address").endswith(internal_suffix)).alias(
                "outside_addresses"
            ),
            F.sum("outside_messages").alias("outside_messages"),
            F.sum("outside_chars").alias("outside_chars"),
        )
    )


def _build_terms(watch_words: DataFrame) -> DataFrame:
    """Return one row per distinct lowercased word, with its whole-word regex and its topics."""
    escaped_word = F.regexp_replace("word", r"\p{Punct}", r"\\$0")
    pattern = F.format_string(WHOLE_WORD, escaped_word, escaped_word)
    return (
        watch_words.filter("topic IS NOT NULL AND word != ''")
        .groupBy(F.lower("word").alias("word"))
        .agg(F.collect_set("topic").alias("topics"))
        .select("word", pattern.alias("pattern"), "topics")
    )


def _match_terms(messages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per message and ``term`` found in its ``text``.

    A short term list is inlined and checked in full. With a long list, each text is checked only against terms
    that start with one of its tokens. Either way, only the term list is sent to executors (if it is small enough
    to broadcast), and its size does not grow with email volume.
    """
    match_condition = "contains(text, term.word) AND text RLIKE term.pattern"
    term_rows = terms.take(MOST_INLINE_WORDS + 1)
    if len(term_rows) <= MOST_INLINE_WORDS:
        with_terms = messages.withColumn(
            "terms", typed_literal([term.asDict() for term in term_rows], _TERMS_TYPE)
        )
        return with_terms.withColumn(
            "term", F.expr(f"explode(filter(terms, term -> {match_condition}))")
        )

    first_token = F.regexp_extract("word", _TOKEN_PATTERN, 0)
    term_index = materialize(
        terms.select(first_token.alias("token"), F.struct("*").alias("term")), "terms"
    )
    message_tokens = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
    )
    return skew_safe_join(
        messages.withColumn("token", message_tokens), term_index, ["token"]
    ).filter(match_condition)


def watch_word_weekly(events: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Count the messages containing a watch word and list the matched words, per user-week and topic."""
    messages = (
        with_user_week(events)
        .filter("body IS NOT NULL")
        .select(*USER_WEEK_KEYS, F.lower("body").alias("text"))
    )
    topic_keys = [*USER_WEEK_KEYS, "topic"]
    return (
        _match_terms(messages, _build_terms(watch_words))
        .selectExpr(
            *USER_WEEK_KEYS,
            "explode(term.topics) AS topic",
            "unhex(sha2(text, 256)) AS digest",
            "term.word",
        )
        .groupBy(*topic_keys, "digest")
        .agg(
            F.expr("collect_set(word) AS words"),
            F.expr("count(*) div size(collect_set(word)) AS copies"),
        )
        .selectExpr(*topic_keys, "copies", "posexplode(words) AS (nth, word)")
        .groupBy(*topic_keys)
        .agg(
            F.expr("sum(IF(nth = 0, copies, 0)) AS messages"),
            F.expr("sort_array(collect_set(word)) AS words"),
        )
    )
