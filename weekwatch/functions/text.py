"""Column expressions for names, statuses, addresses and message bodies."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwatch.catalog import SUCCESS_STATUSES
from weekwatch.functions.literals import sql_list, sql_text

WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Java regex for a word with no adjacent letter, digit or underscore. The word comes first so
# that the matcher can skip through the text instead of testing a boundary at every position.
# The lookbehind spans up to two UTF-16 code units to cover letters beyond U+FFFF.
WHOLE_WORD = f"%s(?!{WORD_CHARACTER})(?<!{WORD_CHARACTER}{{1,2}}%s)"


def sender_user(sender: str = "sender") -> Column:
    """Extract the sender's prefix before the first '@', '>' or whitespace, or null if that prefix is empty."""
    return F.expr(rf"regexp_substr({sender}, r'(?U)^[^@\s>]+')")


def normalize_name(name: str) -> Column:
    """Trim and lowercase a name."""
    return F.expr(f"lower(trim({name}))")


def body_length(body: str = "body") -> Column:
    """Return the body length in code points, or 0 if the body is null."""
    return F.expr(f"coalesce(length({body}), 0L)")


def keyword_hit(words: Iterable[str], body: str = "body") -> Column:
    """Return 1 if the body contains any of ``words`` as a whole word, ignoring case, otherwise 0."""
    escaped_words = (re.escape(word.lower()) for word in words)
    predicate = " OR ".join(
        f"lower({body}) RLIKE {sql_text(WHOLE_WORD % (word, word))}"
        for word in escaped_words
    )
    return F.expr(f"IF({predicate or 'false'}, 1, 0)")


def is_one_of(value: str, words: Iterable[str]) -> Column:
    """Check whether the lowercased, untrimmed value is in ``words``."""
    return F.expr(f"lower({value}) IN {sql_list(words)}")


def auth_outcome(success: str, status: str, missing_fields: str) -> Column:
    """Derive a 1/0 success flag from ``success``, or from ``status`` if the log lacks that field.

    If the log has neither field, every event counts as a success. A non-boolean ``success``
    value yields null, whereas any unrecognized ``status`` counts as a failure.
    """
    return F.expr(f"""CASE WHEN NOT array_contains({missing_fields}, 'success')
                 THEN CASE WHEN lower({success}) IN ('1', 'true') THEN 1
                           WHEN lower({success}) IN ('0', 'false') THEN 0 END
                 WHEN NOT array_contains({missing_fields}, 'status')
                 THEN IF(lower({status}) IN {sql_list(SUCCESS_STATUSES)}, 1, 0)
                 ELSE 1 END""")


def parse_bigint(text: str) -> Column:
    """Parse a string as a 64-bit integer. Return null for invalid input, such as '12 kB'."""
    return F.expr(rf"IF({text} RLIKE r'^[+-]?\d+\z', try_cast({text} AS bigint), NULL)")
